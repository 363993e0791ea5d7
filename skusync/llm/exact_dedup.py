"""Exact duplicates of whole texts, found through a cuckoo-filter index of live digests."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.llm.batches import id_type, text_blocks
from skusync.session import ensure_checkpoint_dir

BUCKET_SLOTS = 4
MOST_MOVES = 64
#: Digests that a task's index holds at a time, about 240 bytes each.
MOST_LIVE = 1 << 18


class CuckooIndex:
    """Digests that are live now, each with a value.

    A small tag of each digest stands in one of two buckets. A lookup compares tags first and
    then, where one matches, the whole digest stored beside it, so a hit is never a false one.
    When an insertion finds no free slot after ``MOST_MOVES`` moves, the index doubles and is
    filled again from the digests it stores.
    """

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = array("H", bytes(2 * buckets * BUCKET_SLOTS))
        self.content: list[tuple[bytes, object] | None] = [None] * (buckets * BUCKET_SLOTS)

    def _tag(self, digest: bytes) -> int:
        return int.from_bytes(digest[-2:]) or 1

    def _bucket(self, digest: bytes) -> int:
        return int.from_bytes(digest[-10:-2]) & self.mask

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> int:
        """The slot that holds a digest, -1 if none does."""
        tag, bucket = self._tag(digest), self._bucket(digest)
        for b in (bucket, self._other(bucket, tag)):
            for slot in range(b * BUCKET_SLOTS, (b + 1) * BUCKET_SLOTS):
                if self.tags[slot] == tag and self.content[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> object | None:
        slot = self._slot(digest)
        return self.content[slot][1] if slot >= 0 else None

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot >= 0:
            self.tags[slot], self.content[slot] = 0, None
        return slot >= 0

    def insert(self, digest: bytes, value: object) -> None:
        """Add a digest that is not in the index."""
        entry, tag, bucket = (digest, value), self._tag(digest), self._bucket(digest)
        for move in range(MOST_MOVES):
            for b in (bucket, self._other(bucket, tag)):
                for slot in range(b * BUCKET_SLOTS, (b + 1) * BUCKET_SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.content[slot] = tag, entry
                        return
            # Both buckets are full: take the place of an entry, and find that one another.
            bucket = self._other(bucket, tag)
            slot = bucket * BUCKET_SLOTS + move % BUCKET_SLOTS
            entry, self.content[slot] = self.content[slot], entry
            tag, self.tags[slot] = self.tags[slot], tag
        stored = [*self, entry]
        self._clear(2 * (self.mask + 1))
        for key, old in stored:
            self.insert(key, old)

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        return (entry for entry in self.content if entry)


def text_digests(documents: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each whole text with A-Z in lower case; null counts as empty."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(data[a:b].tobytes().lower()).digest()
                     for _, data, ends in text_blocks(batch.column("text"))
                     for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "digest": pa.array(found, pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(digest, f"doc_id {id_type(documents)}, digest binary")


def live_digests(rows: DataFrame) -> DataFrame:
    """Merge rows (digest, keep_id, group_size) of equal digests within each partition.

    The row with the largest keep_id is the live one: when a larger one comes, the digest's
    entry is deleted and inserted again for it. A full index is given out and begun anew, so only rows
    that are sorted by digest are sure to give one row for each.
    """

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, held = CuckooIndex(), 0
        for batch in batches:
            for digest, keep_id, size in zip(*(batch.column(c).to_pylist() for c in ("digest", "keep_id", "group_size"))):
                if live := index.get(digest):
                    index.delete(digest)
                    keep_id = max((i for i in (live[0], keep_id) if i is not None), default=None)
                    size += live[1]
                elif held == MOST_LIVE:
                    yield from given_out(index)
                    index, held = CuckooIndex(index.mask + 1), 0
                held += not live
                index.insert(digest, (keep_id, size))
        yield from given_out(index)

    def given_out(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
        entries = list(index)
        for first in range(0, len(entries), 10_000):
            part = entries[first:first + 10_000]
            yield pa.RecordBatch.from_pydict({
                "digest": pa.array([d for d, _ in part], pa.binary()),
                "keep_id": pa.array([v[0] for _, v in part], pa.binary() if kind == "binary" else pa.int64()),
                "group_size": pa.array([v[1] for _, v in part], pa.int64())})

    kind = dict(rows.dtypes)["keep_id"]
    return rows.select("digest", "keep_id", "group_size").mapInArrow(merge, f"digest binary, keep_id {kind}, group_size bigint")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which documents have the same text, and which of them stays.

    ``documents`` needs doc_id (bigint or binary) and text; other columns are left aside. Texts are equal when they
    are identical after lower-casing A-Z only; null counts as empty. Returns one row for each row:
    doc_id, keep_id (the largest doc_id with that text), group_size, kept and digest. Repeated rows
    of one doc_id count each, and share their result. Rows without a doc_id give way to any other;
    where a text has only such rows, all are kept.

    Copies are merged within each task first, so a text that makes up much of the corpus reaches
    its shard of the index as one row from each task.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    digests = text_digests(documents).checkpoint()
    partial = live_digests(digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    groups = live_digests(partial.repartition("digest").sortWithinPartitions("digest"))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
