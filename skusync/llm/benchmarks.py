"""Passages of benchmark items in documents, found by Wu and Manber's search for many strings.

Texts are reduced to lower-case words with one space between them. The strings searched for are all
windows of consecutive words of an item. A table tells for each block of bytes how far it stands from
the end of the nearest string's beginning, so the search skips most positions. Where it can't skip, a
bucket is chosen by the block's hash, and the string found there is compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.llm.batches import ragged, text_blocks
from skusync.session import run_folder

#: Text of benchmark items that one pass over the documents searches for; more items take more passes.
PASS_BYTES = 4 << 20
#: Bytes that the shift table looks at together.
BLOCK = 8
#: A search moves on in many places of a text at once, this many bytes apart.
STRIDE = 512
SPACE, TEXT_END = 32, 10

_LOWER = np.zeros(256, np.uint8)
for _c in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _LOWER[_c] = _c
_LOWER[65:91] = _LOWER[97:123]
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """The words of some texts: where each stands in its block, and all of them joined by single spaces.

    ``text`` has a line break behind the last word of each text, so no string reaches into the next one.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    begin: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        lower = _LOWER[data]
        inside = lower > 0
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets] = True
        start = np.flatnonzero(edge[:-1] & inside)
        end = np.flatnonzero(edge[1:] & inside) + 1
        row = np.searchsorted(offsets, start, "right") - 1
        after = np.cumsum(end - start + 1)
        text = np.full(after[-1] if len(after) else 0, SPACE, np.uint8)
        letters = np.ones(len(text), bool)
        letters[after - 1] = False
        text[letters] = lower[inside]
        last = np.ones(len(row), bool)
        last[:-1] = row[1:] != row[:-1]
        text[after[last] - 1] = TEXT_END
        return cls(row, start, end, np.concatenate([text, np.zeros(BLOCK, np.uint8)]), after - (end - start + 1))

    def windows(self, size: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings of ``size`` words from each of the words ``first`` on begin and end in ``text``."""
        last = first + size - 1
        return self.begin[first], self.begin[last] + self.end[last] - self.start[last]


def blocks_at(text: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """``size`` bytes from each place on, as one number."""
    numbers = np.ndarray(len(text) - BLOCK + 1, "<u8", text, strides=(1,))
    return numbers[places] & np.uint64((1 << 8 * size) - 1)


class WindowSearch:
    """Finds strings of one number of words. ``strings`` are distinct large binaries."""

    def __init__(self, size: int, strings: pa.Array):
        self.size = size
        self.ends = np.frombuffer(strings.buffers()[1], np.int64)[:len(strings) + 1]
        self.text = np.frombuffer(strings.buffers()[2], np.uint8)[:self.ends[-1]]
        lengths = np.diff(self.ends)
        # The shift table covers the first bytes of each string, as many as the shortest one has.
        self.least = int(min(lengths.min(), 255))
        self.block = min(BLOCK, self.least)
        self.bits = np.uint64(64 - min(24, max(16, int(8 * len(self.text)).bit_length())))
        furthest = self.least - self.block
        self.shift = np.full(1 << 64 - int(self.bits), furthest + 1, np.uint8)
        padded = np.concatenate([self.text, np.zeros(BLOCK, np.uint8)])
        for place in range(furthest + 1):
            found = blocks_at(padded, self.ends[:-1] + place, self.block)
            self.shift[found * _ODD >> self.bits] = furthest - place
        keys = self.bucket_keys(padded, self.ends[:-1], self.ends[1:])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def bucket_keys(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The bucket of each string, by the block that stopped the search, and its place in that bucket.

        Buckets are ranges of one sorted array: their number is in the high bits, a hash of the whole
        string in the low ones. So a bucket that thousands of similar strings share is searched quickly.
        """
        bucket = blocks_at(text, begin + self.least - self.block, self.block) * _ODD
        size = end - begin
        first = np.cumsum(size) - size
        at = ragged(begin, size)
        weight = (2 * (np.arange(len(at)) - np.repeat(first, size)) + 1).astype(np.uint64) * _ODD
        whole = np.add.reduceat(_BYTES[text[at]] * (weight ^ weight >> np.uint64(31)), first) if len(at) else np.zeros(0, np.uint64)
        return bucket >> np.uint64(40) << np.uint64(40) | whole >> np.uint64(24)

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Places of ``text`` that the shift table can't rule out."""
        count = len(text) - BLOCK - self.least + 1
        at = np.arange(0, max(count, 0), STRIDE)
        limit = np.minimum(at + STRIDE, count)
        found = []
        while len(at):
            step = self.shift[blocks_at(text, at + (self.least - self.block), self.block) * _ODD >> self.bits]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            more = at < limit
            at, limit = at[more], limit[more]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each occurrence, and which string it is."""
        stops = np.sort(self.stops(words.text))
        first = np.searchsorted(words.begin, stops)
        first = first[(first + self.size <= len(words.begin)) & (words.begin[np.minimum(first, len(words.begin) - 1)] == stops)]
        first = first[words.row[first] == words.row[first + self.size - 1]]
        begin, end = words.windows(self.size, first)
        long_enough = end - begin >= self.least
        first, begin, end = first[long_enough], begin[long_enough], end[long_enough]
        keys = self.bucket_keys(words.text, begin, end)
        at, until = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        found, strings = [], []
        while len(open_ := np.flatnonzero(at < until)):
            first, begin, end, at, until = first[open_], begin[open_], end[open_], at[open_], until[open_]
            string = self.order[at]
            size = end - begin
            equal = size == self.ends[string + 1] - self.ends[string]
            checked = np.flatnonzero(equal)
            size = size[checked]
            same = words.text[ragged(begin[checked], size)] == self.text[ragged(self.ends[string[checked]], size)]
            equal[checked] = np.logical_and.reduceat(same, np.cumsum(size) - size) if len(size) else False
            found.append(first[equal])
            strings.append(string[equal])
            at = at + 1
        return (np.concatenate(found), np.concatenate(strings)) if found else (np.zeros(0, np.int64),) * 2


class ItemSearch:
    """Finds windows of ``window`` words of items, or whole items that have fewer words."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        self.ids = sorted({i for i in item_ids if i is not None})
        number = {name: i for i, name in enumerate(self.ids)}
        numbers = np.array([number.get(i, -1) for i in item_ids], np.int64)
        self.searches: list[tuple[WindowSearch, np.ndarray, np.ndarray]] = []
        by_size: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        for first_row, data, offsets in text_blocks(texts):
            words = Words.of(data, offsets)
            counts = np.bincount(words.row, minlength=len(offsets) - 1)
            first_word = np.cumsum(counts) - counts
            for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
                rows = np.flatnonzero(np.minimum(counts, window) == size)
                first = ragged(first_word[rows], counts[rows] - size + 1)
                begin, end = words.windows(size, first)
                strings, items = by_size.setdefault(size, ([], []))
                strings += [words.text[b:e].tobytes() for b, e in zip(begin.tolist(), end.tolist())]
                items.append(numbers[first_row + words.row[first]])
        for size, (strings, items) in by_size.items():
            coded = pa.array(strings, pa.large_binary()).dictionary_encode()
            pairs = np.unique(np.stack([np.array(coded.indices), np.concatenate(items)]), axis=1)
            pairs = pairs[:, pairs[1] >= 0]
            bounds = np.searchsorted(pairs[0], np.arange(len(coded.dictionary) + 1))
            self.searches.append((WindowSearch(size, coded.dictionary), bounds, pairs[1]))

    def search(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of a block, which of them an item's window covers, and (row, item) of every item found."""
        words = Words.of(data, offsets)
        cover = np.zeros(len(words.row) + 1, np.int64)
        pairs = []
        for search, bounds, items in self.searches:
            first, string = search.find(words)
            cover += np.bincount(first, minlength=len(cover)) - np.bincount(first + search.size, minlength=len(cover))
            row, string = np.unique(np.stack([words.row[first], string]), axis=1)
            counts = bounds[string + 1] - bounds[string]
            pairs.append(np.stack([np.repeat(row, counts), items[ragged(bounds[string], counts)]]))
        pairs = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        return words, np.cumsum(cover)[:-1] > 0, pairs


def lists(rows: np.ndarray, count: int, values: pa.Array) -> pa.ListArray:
    """Values as one list for each of ``count`` rows; ``rows``, in order, tells which row each belongs to."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64())])
FOUND_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint, words: bigint>>, item_ids array<string>"


def search_texts(texts: pa.Array, items: ItemSearch) -> Iterator[pa.RecordBatch]:
    """n_words, spans and item_ids of each text, in order."""
    for _, data, offsets in text_blocks(texts):
        count = len(offsets) - 1
        words, hit, (row, item) = items.search(data, offsets)
        new = np.ones(len(hit) + 1, bool)
        new[1:-1] = (hit[1:] != hit[:-1]) | (words.row[1:] != words.row[:-1])
        edges = np.flatnonzero(new)
        first, last = edges[:-1], edges[1:] - 1
        first, last = first[hit[first]], last[hit[first]]
        owner = words.row[first]
        spans = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (
            words.start[first] - offsets[owner], words.end[last] - offsets[owner], last - first + 1)], fields=list(SPAN))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.bincount(words.row, minlength=count), pa.int64()), lists(owner, count, spans),
            lists(row, count, pa.array(items.ids, pa.string()).take(pa.array(item)))], ["n_words", "spans", "item_ids"])


def find_items(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document stand in ``items``, in runs of at least ``window`` words.

    ``documents`` needs doc_id and text, ``items`` item_id and text; other columns are left aside. Words are
    runs of letters, digits and characters outside ASCII; only A to Z lose their case. An item with fewer
    words is searched for whole. Returns for each row doc_id, n_words, spans (start and end in bytes of the
    UTF-8 text, and words) and item_ids (as strings, in order). Null and empty texts have no words, and items
    without any are found nowhere. Items that share an id count as one; those without an id have spans only.

    Items are searched for in passes of at most PASS_BYTES of their text, so memory is bounded however many
    there are. Documents are never shuffled; between passes they are stored with what was found.
    """
    spark = documents.sparkSession
    asked = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.length("text") > 0).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))
    rows = documents.select("doc_id", "text")
    doc_id = dict(rows.dtypes)["doc_id"]
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).toArrow()
        search = ItemSearch(part.column("item_id").to_pylist(), part.column("text").combine_chunks(), window)
        final = turn == passes - 1

        def find(batches: Iterable[pa.RecordBatch], search=search, turn=turn, final=final) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for found in search_texts(batch.column("text"), search):
                    own = batch.slice(at, len(found))
                    at += len(found)
                    if turn:
                        found = merged(own, found)
                    kept = ["doc_id"] if final else ["doc_id", "text"]
                    yield pa.RecordBatch.from_arrays([*[own.column(c) for c in kept], *found.columns], [*kept, *found.schema.names])

        rows = rows.mapInArrow(find, f"doc_id {doc_id}, {'' if final else 'text string, '}{FOUND_SCHEMA}")
        if not final:
            stored = f"{run_folder(spark, 'items')}/pass"
            rows.write.parquet(stored)
            rows = spark.read.parquet(stored)
    return rows


def merged(own: pa.RecordBatch, found: pa.RecordBatch) -> pa.RecordBatch:
    """What an earlier pass and this one found. Spans that overlap become one, whose words are counted anew."""
    spans, ids = [], []
    for text, *both in zip(own.column("text").to_pylist(), own.column("spans").to_pylist(), found.column("spans").to_pylist()):
        runs: list[dict] = []
        data = (text or "").encode() if all(both) else b""
        for span in sorted(both[0] + both[1], key=lambda s: s["start"]):
            if runs and span["start"] < runs[-1]["end"]:
                runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                part = np.frombuffer(data[runs[-1]["start"]:runs[-1]["end"]], np.uint8)
                runs[-1]["words"] = len(Words.of(part, np.array([0, len(part)])).row)
            else:
                runs.append(dict(span))
        spans.append(runs)
    for both in zip(own.column("item_ids").to_pylist(), found.column("item_ids").to_pylist()):
        ids.append(sorted({*both[0], *both[1]}))
    return pa.RecordBatch.from_arrays([found.column("n_words"), pa.array(spans, pa.list_(SPAN)), pa.array(ids, pa.list_(pa.string()))], found.schema.names)
