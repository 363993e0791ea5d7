"""Spelling variants: words of a corpus that are one letter away from a much more common word.

Two words within one edit agree in their first or their last half, so words meet by halves. Those that
share a half lie next to each other in a sorted list, and one banded edit matrix is computed down the list
for all of them: a row belongs to a shared beginning, and is used for every word that begins so. Where a
beginning is already more than one edit away, all words that share it are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.llm.batches import ragged, text_blocks
from skusync.operators.graphs import resolve_chains
from skusync.session import ensure_checkpoint_dir

#: Words whose neighbours are searched for together; the list they are searched in never divides a shared half.
LIST_WORDS = 1 << 16
ASKED_WORDS = 1 << 14
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]
#: In UTF-8, the letters from U+00C0 to U+00FF are this byte and one more.
ACCENTED = 0xC3


# -- words and their counts ------------------------------------------------------------------


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of letters (A to Z, and U+00C0 to U+00FF), and which bytes are in one."""
    inside = _LETTER[data]
    first = data == ACCENTED
    inside |= first
    inside[1:] |= first[:-1]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    return np.flatnonzero(edge[:-1] & inside), np.flatnonzero(edge[1:] & inside) + 1, inside


def count_words(documents: DataFrame, letters: int, occurrences: int) -> DataFrame:
    """Every word of at least so many letters that occurs at least so often: word, n."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                start, end, inside = letter_runs(data, offsets)
                ends = np.concatenate([[0], np.cumsum(end - start)])
                kept = _LOWER[data[inside]]
                words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(kept))
                words = words.filter(pc.greater_equal(pc.utf8_length(words), letters))
                found = pc.value_counts(words)
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    counts = documents.select("text").where(F.length("text") >= letters).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


# -- the sorted list -------------------------------------------------------------------------


class SortedWords:
    """A sorted list of words with what each shares with the one before it. Letters are bytes, as in Latin-1."""

    def __init__(self, words: list[str]):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.letters = np.frombuffer("".join(words).encode("latin-1") + b"\0", np.uint8)
        self.begin = np.cumsum(self.size) - self.size
        self.shared = np.zeros(len(words) + 1, np.int64)
        least = np.minimum(self.size[1:], self.size[:-1])
        same, depth = np.flatnonzero(least > 0) + 1, 0
        while len(same):
            same = same[self.letters[self.begin[same] + depth] == self.letters[self.begin[same - 1] + depth]]
            depth += 1
            self.shared[same] = depth
            same = same[least[same - 1] > depth]

    def letter(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The letter of each word at a place, 0 where it has none there."""
        inside = (place >= 0) & (place < self.size[word])
        return np.where(inside, self.letters[np.where(inside, self.begin[word] + place, -1)], 0)

    def within_one_edit(self, asked: np.ndarray, first: np.ndarray, end: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked, word) one edit apart, the words taken from the range [first, end) of each word asked for.

        ``depth`` letters are the same in the whole range and in the word asked for. A state is a range whose words
        share their first ``depth`` letters, with the row of the edit matrix for them: the distances to the asked
        word's first depth - 1, depth and depth + 1 letters. All states move down by one letter at a time.
        """
        # Ranges are divided where neighbours share no more than the letters read so far.
        where = np.lexsort((np.arange(len(self.size)), self.shared[:-1]))
        divisions = self.shared[where] * len(self.size) + where
        rows = np.stack([np.ones_like(asked), np.zeros_like(asked), np.where(self.size[asked] > depth, 1, 2)])
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        while len(asked):
            # A word that ends here comes first in its range.
            over = self.size[first] == depth
            by = self.size[asked] - depth
            near = np.flatnonzero(over & (np.abs(by) <= 1))
            near = near[rows[by[near] + 1, near] == 1]
            pairs.append((asked[near], first[near]))
            first = first + over
            # One state for each letter that comes next.
            low = np.searchsorted(divisions, depth * len(self.size) + first, "right")
            inner = np.maximum(np.searchsorted(divisions, depth * len(self.size) + end, "left") - low, 0)
            children = np.where(first < end, inner + 1, 0)
            parent = np.repeat(np.arange(len(asked)), children)
            turn = ragged(np.zeros_like(children), children)
            at = low[parent] + turn
            starts = np.where(turn == 0, first[parent], where[np.maximum(at - 1, 0)])
            ends = np.where(turn == inner[parent], end[parent], where[np.minimum(at, len(where) - 1)])
            asked, depth, old = asked[parent], depth[parent], rows[:, parent]
            letter = self.letter(starts, depth)
            rows = np.empty_like(old)
            for i in range(3):
                length = depth + i  # of the asked word's beginning, with the new letter
                cost = old[i] + (self.letter(asked, length - 1) != letter)
                if i < 2:
                    cost = np.minimum(cost, old[i + 1] + 1)
                if i > 0:
                    cost = np.minimum(cost, rows[i - 1] + 1)
                rows[i] = np.where(length <= self.size[asked], np.minimum(cost, 2), 2)
            left = np.flatnonzero(rows.min(axis=0) <= 1)
            asked, first, end, depth, rows = asked[left], starts[left], ends[left], depth[left] + 1, rows[:, left]
        found = [np.concatenate(side) for side in zip(*pairs)] if pairs else [np.zeros(0, np.int64)] * 2
        return found[0], found[1]


def list_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, SortedWords, np.ndarray]]:
    """Sorted rows with their list and the bounds of its groups, in tables that never divide a group.

    A group has one ``longest`` and ``backwards``, and its words share their first half.
    """
    held: list[pa.RecordBatch] = []

    def grouped() -> tuple[pa.Table, SortedWords, np.ndarray]:
        rows = pa.Table.from_batches(held)
        words = SortedWords(rows.column("text").to_pylist())
        kind = np.array(rows.column("longest")) * 2 + np.array(rows.column("backwards")).astype(np.int64)
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = (kind[1:] != kind[:-1]) | (words.shared[1:-1] < kind[1:] // 4)
        return rows, words, np.flatnonzero(new)

    wanted = LIST_WORDS
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < wanted:
            continue
        rows, _, bounds = grouped()
        last = int(bounds[-2])
        held = rows.slice(last).to_batches()
        if not last:
            wanted *= 2  # one group fills the table, and goes on
            continue
        whole, rest = rows.slice(0, last).to_batches(), held
        held = whole
        yield grouped()
        held, wanted = rest, LIST_WORDS
    if held and sum(map(len, held)):
        yield grouped()


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter: word, near, near_n. Both orders are given.

    Of two such words the longer one has M letters, and they agree in their first or last M // 2. Each word is listed
    under both halves for M equal to its length and to one more, the last half backwards.
    """
    size = F.length("word")
    listed = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest")).select(
        "word", "n", "longest", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")).select(
        F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("text"), "n", "longest", "backwards")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, bounds in list_blocks(b for b in batches if len(b)):
            size = np.diff(bounds)
            group = np.repeat(np.arange(len(size)), size)
            longest, backwards = np.array(rows.column("longest")), np.array(rows.column("backwards"))
            text, n = rows.column("text").combine_chunks(), rows.column("n").combine_chunks()
            asked = np.flatnonzero(size[group] > 1)
            for begin in range(0, len(asked), ASKED_WORDS):
                part = asked[begin:begin + ASKED_WORDS]
                own, near = words.within_one_edit(part, bounds[group[part]], bounds[group[part] + 1], longest[part] // 2)
                kept = np.maximum(words.size[own], words.size[near]) == longest[own]
                # Pairs that share their first half too are found there.
                same = np.flatnonzero(backwards[own])
                for place in range(int(longest.max()) // 2):
                    same = same[(place >= longest[own[same]] // 2) | (words.letter(own[same], words.size[own[same]] - 1 - place)
                                                                     == words.letter(near[same], words.size[near[same]] - 1 - place))]
                kept[same] = False
                own, near = own[kept], near[kept]
                yield pa.RecordBatch.from_arrays([text.take(pa.array(own)), text.take(pa.array(near)), n.take(pa.array(near)),
                                                  pa.array(backwards[own])], ["text", "near", "near_n", "backwards"])

    half = F.substring("text", F.lit(1), F.floor(F.col("longest") / 2).cast("int"))
    found = listed.repartition("longest", "backwards", half).sortWithinPartitions("longest", "backwards", "text").mapInArrow(
        search, "text string, near string, near_n bigint, backwards boolean")

    def forwards(word: str):
        return F.when(F.col("backwards"), F.reverse(word)).otherwise(F.col(word))

    return found.select(forwards("text").alias("word"), forwards("near").alias("near"), "near_n")


def spelling_variants(documents: DataFrame, letters: int = 6, occurrences: int = 5, times: int = 5) -> DataFrame:
    """The words of a corpus, and for each the more common word that it is a variant of.

    ``documents`` needs text. Words are runs of letters (A to Z, and U+00C0 to U+00FF) with at least ``letters`` of
    them and at least ``occurrences`` in all texts; only A to Z lose their case. A word's form is its most common
    neighbour (ties: the first in code-point order) among the words one inserted, deleted or replaced letter away, if
    that occurs ``times`` as often; else null. Returns word, form, root (the last of the forms from word on), n, n_near
    (how many neighbours) and form_n. Null and empty texts have no words; repeated rows count each time.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = count_words(documents, letters, occurrences).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    common = F.col("best.near_n") >= times * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, F.col("best.near_n")).alias("form_n")).checkpoint()
    links = formed.where("form IS NOT NULL").select(F.col("word").alias("node"), F.col("form").alias("target"))
    roots = resolve_chains(links, links.select(F.col("target").alias("node"))).select(F.col("node").alias("word"), F.col("final_item").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
