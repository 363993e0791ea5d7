"""Near duplicates by SimHash fingerprints, linked through an inverted index of their bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.llm.batches import id_type, text_blocks
from skusync.operators.graphs import connected_components
from skusync.session import ensure_checkpoint_dir

HASH_SEED = 42
FINGERPRINT_BYTES = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes.

    A-Z count as a-z, and words end at ASCII white space. A text with fewer words than a shingle
    is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", n)
    bits = np.zeros(64, np.int64)
    for first in range(0, n, 4096):
        block = hashes[first:first + 4096].view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the fingerprint of each whole text, as a signed 64-bit integer."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(data[a:b].tobytes(), shingle_words)
                     for _, data, ends in text_blocks(batch.column("text"))
                     for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "fingerprint": pa.array(np.array(found, np.uint64).view(np.int64))})

    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {id_type(documents)}, fingerprint bigint")


def near_links(members: list[int], most_bits: int) -> Iterator[tuple[int, int]]:
    """Pairs of one list that differ in at most ``most_bits`` bits, enough to connect all that do.

    Short lists are compared pair by pair. In long ones, each fingerprint is filed under all that
    lie within half the distance of it; those that meet there are chained, not paired.
    """
    if len(members) <= 32 or most_bits != 2:
        yield from ((a, b) for a, b in combinations(members, 2) if (a ^ b).bit_count() <= most_bits)
        return
    values = np.array(members, np.int64)
    varied = int(np.bitwise_or.reduce(values ^ values[0])) & (2**64 - 1)
    flips = np.array([0, *(1 << b for b in range(64) if varied >> b & 1)], np.uint64).view(np.int64)
    middle, source = (values[:, None] ^ flips).ravel(), np.repeat(values, len(flips))
    order = np.argsort(middle, kind="stable")
    middle, source = middle[order], source[order]
    met = np.flatnonzero(middle[1:] == middle[:-1])
    yield from {(min(p), max(p)) for p in zip(source[met].tolist(), source[met + 1].tolist())}


def fingerprint_links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``most_bits`` bits.

    Such pairs differ in at most ``most_bits`` of the eight bytes, so they share at least the rest
    at equal positions. The inverted index lists each fingerprint under every choice of that many
    positions with their bytes: two of them meet in a list just when they share enough bytes.
    Those are then compared bit by bit. A list's members differ in ``most_bits`` bytes only, so for
    2 bits no list holds more than 65,536 fingerprints, however many documents there are.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the index is made for distances of 0 to 3 bits")
    keys = []
    for free in combinations(range(FINGERPRINT_BYTES), most_bits):
        shared = ~sum(0xFF << 8 * p for p in free)
        shared = (shared & (2**64 - 1)) - (2**64 if shared & 1 << 63 else 0)
        keys.append(F.struct(F.lit(sum(1 << p for p in free)).alias("free"), F.col("fingerprint").bitwiseAND(F.lit(shared)).alias("bytes")))
    lists = (distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
             .groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                pairs = [p for members in batch.column("members").slice(first, 256).to_pylist() for p in near_links(members, most_bits)]
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return lists.select("members").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``most_bits`` differing bits.

    ``documents`` needs doc_id (bigint or binary) and text; other columns are left aside. Null counts as empty; texts
    without words have the fingerprint 0, which is linked like any other. Returns one row for each
    row: doc_id, fingerprint (a signed 64-bit integer) and component_id, the smallest doc_id that can
    be reached over links, its own included. Repeated rows share their result. Rows without a doc_id
    are linked too but never name a group; a group of only such rows has a null component_id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    found = fingerprints(documents, shingle_words).checkpoint()
    # Many rows follow from each fingerprint, so these few are spread over all tasks first.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).repartition(tasks, "fingerprint").checkpoint()
    links = fingerprint_links(distinct, most_bits).select(F.col("a").alias("u"), F.col("b").alias("v")).checkpoint()
    linked = connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component_id").alias("group"))
    named = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group", "fingerprint").alias("group"), "smallest")
    groups = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    labels = named.join(groups, "group").select("fingerprint", "component_id").checkpoint()
    return found.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
