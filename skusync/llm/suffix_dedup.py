"""Removal of passages that repeat anywhere in a corpus, found in suffix arrays.

Every string of ``length`` bytes holds one 48-byte piece whose hash is the smallest: its anchor.
Equal strings have equal anchors, so a string can repeat only where its anchor does. Neighbouring
strings with the same anchor overlap, and together make a segment of text. Segments are dealt to
shards by anchor, so that each shard holds all the places where its strings may occur, and the text
without repeated anchors is never moved. A shard's suffix array, with the common prefixes of
neighbours in it, then tells which strings repeat.

Anchors are counted first. Filters of bounded size then keep back what surely has no repeated anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.llm.batches import free_name, ragged, text_blocks
from skusync.llm.membership import KeyFilter
from skusync.llm.rolling import SubstringHashes
from skusync.session import ensure_checkpoint_dir

ANCHOR_BYTES = 48
#: Texts are searched for anchors in blocks of this size, which fit a processor's cache, and the longest in parts.
BLOCK_BYTES = 1 << 18
LONG_TEXT_BYTES = 4 << 20
#: Text that is put in one suffix array, whose ranks then fit the cache, and text of one anchor that is.
SHARD_BYTES = 1 << 18
PART_BYTES = 1 << 20


# -- suffix arrays ---------------------------------------------------------------------------


KEY_BYTES = 7


def word_keys(text: np.ndarray) -> np.ndarray:
    """Seven bytes from each position on as one number, nine bits each; past the end they are 0."""
    key = np.zeros(len(text) + KEY_BYTES + 1, np.int64)
    key[:len(text)] = text
    key[:len(text)] += 1
    for size in (1, 2):
        key[:-size] = key[:-size] << 9 * size | key[size:]
    key[:-4] = key[:-4] << 27 | key[4:] >> 9
    return key[:len(text) + 1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by Larsson and Sadakane's refinement.

    Suffixes are sorted by their first bytes. Each round then sorts those that are still tied by
    the rank of what follows, which doubles the length they are sorted by.
    """
    n = len(text)
    keys = word_keys(text)[:n]
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    head = np.ones(n + 1, bool)
    head[1:n] = keys[1:] != keys[:-1]
    # A rank is the first place of all that are tied, from 1 on; 0 is the end of the text.
    rank = np.zeros(n + 1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(head[:n], np.arange(1, n + 1), 0))
    tied = np.flatnonzero(~(head[:-1] & head[1:]))
    length = KEY_BYTES
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[np.minimum(suffixes + length, n)]
        by = np.argsort(keys)
        suffixes, keys = suffixes[by], keys[by]
        order[tied] = suffixes
        first = np.ones(len(tied), bool)
        first[1:] = keys[1:] != keys[:-1]
        head[tied] = first
        rank[suffixes] = np.maximum.accumulate(np.where(first, tied + 1, 0))
        tied = tied[~(head[tied] & head[tied + 1])]
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``.

    By Kasai's rule, a suffix shares one byte less than the suffix one place to its left in the
    text, where the bytes before it and before its neighbour are equal. Only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    compared = np.ones(n, bool)
    inner = np.flatnonzero(before[1:] > 0) + 1
    compared[inner] = text[inner - 1] != text[before[inner] - 1]
    shared = np.zeros(n, np.int64)
    left = np.flatnonzero(compared & (before >= 0))
    right, offset, keys = before[left], 0, word_keys(text)
    scale = 1 << 9 * np.arange(KEY_BYTES)
    while len(left):
        differ = keys[left + offset] ^ keys[right + offset]
        shared[left] = offset + KEY_BYTES - np.searchsorted(scale, differ, "right")
        more = differ == 0
        left, right, offset = left[more], right[more], offset + KEY_BYTES
    place = np.arange(n)
    return (np.maximum.accumulate(np.where(compared, shared + place, 0)) - place)[order]


def repeated_starts(text: np.ndarray, starts: np.ndarray, copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the strings ``text[s:s + length]`` occur more than once, ``copies`` counting for each.

    Also returns a number for each, the same where the strings are equal.
    """
    order = suffix_array(text)
    group = np.zeros(len(text), np.int64)
    group[order] = np.cumsum(common_prefixes(text, order) < length)
    group = group[starts]
    return np.bincount(group, weights=copies)[group] > 1 if len(starts) else np.zeros(0, bool), group


# -- anchors and segments --------------------------------------------------------------------


def leftmost_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of each ``width`` neighbours, and where it stands first."""
    where = np.arange(len(values), dtype=np.int32)
    size = 1
    while size < width:
        step = min(size, width - size)
        later = values[step:] < values[:-step]
        values = np.where(later, values[step:], values[:-step])
        where = np.where(later, where[step:], where[:-step])
        size += step
    return values, where


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """All segments of a block of texts: row, start and end in the text, anchor, content and inner.

    ``content`` is a hash of the whole segment; ``inner`` tells that its anchor occurs in it twice.
    """
    width = length - ANCHOR_BYTES + 1
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "end", "anchor", "content", "inner")}
    hashes = SubstringHashes(data)
    least, where = leftmost_minima(hashes.at(slice(0, len(data) - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, None)), width)
    # Strings must not cross from one text to the next.
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:len(least)] == row[length - 1:]
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (row[1:len(least)] != row[:len(least) - 1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    kept = inside[first]
    first, last = first[kept], last[kept]
    begin = offsets[row[first]]
    return {"row": row[first], "start": first - begin, "end": last + length - begin, "anchor": least[first].view(np.int64),
            "content": hashes.at(first, last + length).view(np.int64), "inner": where[first] != where[last]}


def block_segments(texts: pa.Array, length: int) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """First row and segments of each block of texts; very long texts are searched in overlapping parts."""
    for first, data, ends in text_blocks(texts, BLOCK_BYTES):
        if len(data) <= LONG_TEXT_BYTES:
            yield first, segments(data, ends, length)
            continue
        for begin in range(0, len(data), LONG_TEXT_BYTES):
            part = data[begin:begin + LONG_TEXT_BYTES + length - 1]
            found = segments(part, np.array([0, len(part)]), length)
            yield first, found | {"start": found["start"] + begin, "end": found["end"] + begin}


def count_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Anchors that occur more than once, and how many parts their segments are dealt to: anchor, parts."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in block_segments(batch.column("text"), length):
                yield pa.RecordBatch.from_pydict({"anchor": found["anchor"], "size": found["end"] - found["start"], "inner": found["inner"].astype(bool)})

    found = texts.select("text").mapInArrow(find, "anchor bigint, size bigint, inner boolean")
    return (found.groupBy("anchor").agg(F.count("*").alias("times"), F.sum("size").alias("size"), F.max("inner").alias("inner"))
            .where("times > 1 or inner").select("anchor", F.ceil(F.col("size") / PART_BYTES).alias("parts")))


def corpus_segments(texts: DataFrame, length: int, wanted: KeyFilter) -> DataFrame:
    """The segments of all texts whose anchor may be among those ``wanted``: key, start, end, anchor, content."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in block_segments(batch.column("text"), length):
                kept = wanted.may_hold(found["anchor"])
                key = batch.column("key").take(pa.array(first + found["row"][kept]))
                yield pa.RecordBatch.from_pydict({"key": key, **{k: pa.array(found[k][kept], pa.int64()) for k in ("start", "end", "anchor", "content")}})

    return texts.mapInArrow(find, "key binary, start bigint, end bigint, anchor bigint, content bigint")


def segment_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the bytes of segments from their texts: anchor, part, parts, content, copies, bytes."""
    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "end", "anchor", "part", "parts", "content", "copies")).alias("wanted"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("anchor", "part", "parts", "content", "copies")
        for batch in batches:
            wanted = batch.column("wanted")
            counts = np.diff(np.array(wanted.offsets))
            fields = wanted.flatten()
            start, end = (np.array(fields.field(k)) for k in ("start", "end"))
            done = np.concatenate([[0], np.cumsum(counts)])
            for first, data, ends in text_blocks(batch.column("text")):
                a, b = done[first], done[first + len(ends) - 1]
                begin = start[a:b] + np.repeat(ends[:-1], counts[first:first + len(ends) - 1])
                size = end[a:b] - start[a:b]
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(data[ragged(begin, size)])])
                yield pa.RecordBatch.from_arrays([*[fields.field(k).slice(a, b - a) for k in names], text], [*names, "bytes"])

    return texts.join(by_text, "key").select("text", "wanted").mapInArrow(
        cut, "anchor bigint, part bigint, parts bigint, content bigint, copies bigint, bytes binary")


# -- shards ----------------------------------------------------------------------------------


def shard_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about SHARD_BYTES that never divide the rows of one anchor and part."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        group = np.stack([np.array(batch.column(c)) for c in ("anchor", "part")], axis=1)
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]).any(axis=1)
        new[0] = last is not None and (group[0] != last).any()
        sizes = np.concatenate([[0], np.cumsum(np.array(pc.binary_length(batch.column("bytes"))))])
        begin = 0
        for cut in np.flatnonzero(new).tolist():
            if size + sizes[cut] - sizes[begin] >= SHARD_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(begin, cut - begin)])
                held, size, begin = [], 0, cut
        held.append(batch.slice(begin))
        size += sizes[-1] - sizes[begin]
        last = group[-1]
    if held:
        yield pa.Table.from_batches(held)


def repeats_in_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Search each shard: anchor, content, start, end, digest, found.

    A row with ``found`` is a stretch of a segment that repeated strings cover. Where an anchor has
    several parts, each distinct string gives one row with its digest too, for the merge: if it occurs
    again in this shard, all its places are found already.
    """
    names = ("anchor", "content", "start", "end", "digest", "found")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in shard_blocks(b for b in batches if b.num_rows):
            column = {c: block.column(c).to_numpy() for c in ("anchor", "content", "copies", "parts")}
            texts = block.column("bytes").to_pylist()
            text = np.frombuffer(b"".join(texts), np.uint8)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            begin = np.cumsum(sizes) - sizes
            counts = sizes - length + 1
            starts, segment = ragged(begin, counts), np.repeat(np.arange(len(texts)), counts)
            repeated, string = repeated_starts(text, starts, column["copies"][segment], length)
            hit, owner = starts[repeated], segment[repeated]
            new = np.ones(len(hit) + 1, bool)
            new[1:-1] = (hit[1:] != hit[:-1] + 1) | (owner[1:] != owner[:-1])
            edges = np.flatnonzero(new)
            first, last = edges[:-1], edges[1:] - 1
            owner = owner[first]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
                column["anchor"][owner], column["content"][owner], hit[first] - begin[owner],
                hit[last] - begin[owner] + length, np.zeros(len(owner), np.int64), np.ones(len(owner), bool))], names)
            open_ = np.flatnonzero(column["parts"][segment] > 1)
            if len(open_):
                open_ = open_[np.unique(string[open_], return_index=True)[1]]
                at, owner = starts[open_], segment[open_]
                digest = SubstringHashes(text).at(at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
                    column["anchor"][owner], column["content"][owner], at - begin[owner], at - begin[owner] + length,
                    digest, np.zeros(len(at), bool))], names)

    shards = pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return shards.mapInArrow(search, "anchor bigint, content bigint, start bigint, end bigint, digest bigint, found boolean")


def merge_shards(strings: DataFrame) -> DataFrame:
    """The strings that occur in several shards of one anchor: anchor, content, start, end.

    Strings meet by digest; each is looked up in the sorted digests of its partition by binary search.
    """

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        digests = np.concatenate([np.array(b.column("digest")) ^ np.array(b.column("anchor")) for b in held])
        ordered = np.sort(digests)
        for batch in held:
            own = np.array(batch.column("digest")) ^ np.array(batch.column("anchor"))
            times = np.searchsorted(ordered, own, "right") - np.searchsorted(ordered, own, "left")
            yield batch.filter(pa.array(times > 1)).select(["anchor", "content", "start", "end"])

    return strings.repartition("anchor", "digest").mapInArrow(merge, "anchor bigint, content bigint, start bigint, end bigint")


def mark_repeats(documents: DataFrame, length: int = 200, column: str = "repeats") -> DataFrame:
    """Add to each document the stretches that strings of ``length`` bytes cover which occur elsewhere.

    ``documents`` needs doc_id and text. All its columns are returned, and ``column`` with an array of start
    and end, in bytes of the UTF-8 text, null if there are none (a column of that name is replaced).
    Stretches may overlap and come in any order. A string repeats if it starts at any other place of any
    row, the same row included; repeated rows count as different places. Null texts and those under
    ``length`` bytes have no repeats.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"repeats must have at least {2 * ANCHOR_BYTES} bytes")
    ensure_checkpoint_dir(documents.sparkSession)
    # Rows with the same id and text have the same repeats, so they may share a key; others never do.
    parts = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\0"), F.coalesce("text", F.lit(""))
    documents = documents.drop(column)
    name = free_name(documents, "_text_key")
    keyed = documents.withColumn(name, F.unhex(F.md5(F.concat(*parts))))
    texts = keyed.select(F.col(name).alias("key"), "text").where(F.octet_length("text") >= length)
    anchors = count_anchors(texts, length).checkpoint()
    places = corpus_segments(texts, length, KeyFilter.of(anchors, F.col("anchor"))).join(anchors, "anchor").checkpoint()
    wanted = places.groupBy("anchor", "parts", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "end")).alias("place")).select(
        "anchor", "parts", "content", "copies", "place.*", F.expr("pmod(content, parts)").alias("part")).checkpoint()
    holders = KeyFilter.of(wanted, F.xxhash64("key"))
    searched = repeats_in_shards(segment_texts(wanted, texts.where(holders.test(F.xxhash64("key")))), length).checkpoint()
    stretches = searched.where("found").select("anchor", "content", "start", "end").unionByName(
        merge_shards(searched.where("not found")))
    repeats = (places.select("key", "anchor", "content", F.col("start").alias("at"))
               .join(stretches, ["anchor", "content"])
               .groupBy(F.col("key").alias(name)).agg(F.collect_set(F.struct(
                   (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))).alias(column))).checkpoint()
    # Texts without repeats stay where they are.
    may_repeat = KeyFilter.of(repeats, F.xxhash64(name)).test(F.xxhash64(name))
    none = F.lit(None).cast(repeats.schema[column].dataType)
    return keyed.where(may_repeat).join(repeats, name, "left").unionByName(keyed.where(~may_repeat).withColumn(column, none)).drop(name)


def without_stretches(text: bytes, stretches: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text, and how many separate runs were removed from it."""
    kept, runs, at = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in stretches or []):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """All rows and columns of ``documents``, with the repeats that ``mark_repeats`` finds cut out of text.

    Characters of which a cut takes only some bytes go too. Null texts stay null.
    """
    repeats = free_name(documents, "_repeats")
    marked = mark_repeats(documents, length, repeats)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t and without_stretches(t.encode(), s)[0].decode(errors="ignore")
                     for t, s in zip(batch.column("text").to_pylist(), batch.column(repeats).to_pylist())]
            texts = pa.array(texts, batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts).drop_columns([repeats])

    return marked.mapInArrow(cut, marked.drop(repeats).schema)
