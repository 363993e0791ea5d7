"""Language identification by n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skusync.llm.batches import text_blocks

UNDETERMINED = "und"
GRAM_BYTES = 5
#: An n-gram is taken for a language's own if it makes up this share of its n-grams, which bounds the
#: model at 1 / LEAST_SHARE n-grams for each language, and at least this part of its largest share in any.
LEAST_SHARE = 2e-5
LEAST_PART = 0.3
#: Bits of a filter for each n-gram in it, and the slots that each n-gram sets.
SLOTS_PER_GRAM = 12
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def _letters() -> np.ndarray:
    """ASCII letters in lower case and all bytes of other characters; the rest becomes a blank."""
    return np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


LETTERS = _letters()


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of texts in lower case, as numbers, and how many each text has.

    Runs of blanks are one blank, and each text has one before and after it.
    """
    blank, text = np.uint8(0x20), LETTERS[data]
    text, offsets = np.insert(text, offsets, blank), offsets + np.arange(len(offsets))
    kept = np.ones(len(text), bool)
    kept[1:] = (text[1:] != blank) | (text[:-1] != blank)
    kept[offsets[:-1]] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    text, edges = text[kept], place[np.append(offsets[:-1], len(kept))]
    n = max(len(text) - GRAM_BYTES + 1, 0)
    keys = np.zeros(n, np.uint64)
    for i in range(GRAM_BYTES):
        keys = keys << np.uint64(8) | text[i:n + i]
    # Those that reach into the next text's characters belong to none; its first blank is shared.
    sizes = np.diff(edges)
    sizes[:-1] += 1
    counts = np.maximum(sizes - GRAM_BYTES + 1, 0)
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, np.minimum(edges[:-1], n), counts > 0)
    np.add.at(inside, np.minimum(edges[:-1] + counts, n), -(counts > 0).astype(np.int64))
    return keys[np.cumsum(inside[:-1]) > 0], counts


def lowered(texts: pa.Array) -> pa.Array:
    return pa.array([(t or "").lower() for t in texts.to_pylist()], pa.large_string())


@dataclass(frozen=True)
class LanguageFilters:
    """A Bloom filter for each language, stored side by side.

    ``slots[w, s]`` holds bit s of the filters of 64 languages, so the masks that an n-gram's slots
    have in common name all languages that contain it, or seem to.
    """

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def build(cls, languages: list[str], keys: np.ndarray, owners: np.ndarray) -> LanguageFilters:
        most = max(np.bincount(owners, minlength=1).max(), 1)
        bits = int(most * SLOTS_PER_GRAM - 1).bit_length()
        slots = np.zeros((len(languages) // 64 + 1, 1 << bits), np.uint64)
        for positions in cls.positions(keys, bits):
            np.bitwise_or.at(slots, (owners // 64, positions), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = [(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** len(MULTIPLIERS))

    @staticmethod
    def positions(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        for m in MULTIPLIERS:
            yield (keys * np.uint64(m) >> np.uint64(64 - bits)).astype(np.int64)

    def hits(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each text and language, about how many of the text's n-grams the language contains.

        Of the n-grams that a language does not contain, its filter accepts a known share; what that
        adds is taken off.
        """
        bits = self.slots.shape[1].bit_length() - 1
        masks = np.full((len(self.slots), len(keys)), ~np.uint64(0))
        for positions in self.positions(keys, bits):
            masks &= self.slots[:, positions]
        edges = np.concatenate([[0], np.cumsum(counts)])
        found = np.empty((len(counts), len(self.languages)))
        for i, rate in enumerate(self.false_rates):
            bit = (masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.uint8)
            total = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
            found[:, i] = (np.diff(total[edges]) - counts * rate) / (1 - rate)
        return np.maximum(found, 0)


def gram_counts(documents: DataFrame) -> DataFrame:
    """How often each language's texts have each n-gram: lang, gram, n, in parts that are to be added."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            owner = np.array(names.indices)
            parts = []
            for first, data, ends in text_blocks(lowered(batch.column("text"))):
                keys, counts = grams(data, ends)
                # Five bytes leave room for the language beside them.
                keys |= np.repeat(owner[first:first + len(counts)], counts).astype(np.uint64) << np.uint64(8 * GRAM_BYTES)
                parts.append(np.unique(keys, return_counts=True))
            keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            total = np.bincount(inverse, weights=np.concatenate([c for _, c in parts]), minlength=len(keys)).astype(np.int64)
            lang = names.dictionary.take(pa.array((keys >> np.uint64(8 * GRAM_BYTES)).astype(np.int64)))
            gram = (keys & np.uint64((1 << 8 * GRAM_BYTES) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([lang, pa.array(gram), pa.array(total)], ["lang", "gram", "n"])

    return documents.select("lang", "text").where("lang is not null and text is not null").mapInArrow(
        count, "lang string, gram bigint, n bigint")


def fit_language_filters(documents: DataFrame) -> LanguageFilters:
    """Learn from all rows with a text and a lang which n-grams each language has."""
    counts = gram_counts(documents).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("lang", "gram", "total", (F.col("n") / F.col("total")).alias("share"))
    largest = F.max("share").over(Window.partitionBy("gram"))
    own = (shares.where(F.col("share") >= LEAST_SHARE * LEAST_PART).withColumn("largest", largest)
           .where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_PART * F.col("largest"))))
    found = own.select("lang", "gram", "total").toArrow()
    names = found.column("lang").to_pylist()
    # The most frequent language comes first, and so wins ties.
    sizes = dict(zip(names, found.column("total").to_pylist()))
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    number = {name: i for i, name in enumerate(languages)}
    return LanguageFilters.build(languages, found.column("gram").to_numpy().astype(np.uint64),
                                 np.fromiter((number[n] for n in names), np.int64, len(names)))


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The language of each whole text.

    ``documents`` needs doc_id and text; other columns are left aside. Returns one row for each row:
    doc_id, lang_pred and score, the share that the language has in all languages' hits (0 to 1). Null
    texts and those without a letter are ``und`` with score 0, as is all if no language was learned. A
    text whose n-grams no language has gets the most frequent language and score 0.
    """

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*filters.languages, UNDETERMINED]
        for batch in batches:
            texts = lowered(batch.column("text"))
            best, scores = [], []
            for first, data, ends in text_blocks(texts):
                lettered = np.diff(np.concatenate([[0], np.cumsum((data >= 0x61) & (data <= 0x7A))])[ends]) > 0
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, texts[first + int(i)].as_py()))
                if not filters.languages:
                    lettered[:] = False
                    hits = np.zeros((len(lettered), 1))
                else:
                    hits = filters.hits(*grams(data, ends))
                top = hits.argmax(axis=1)
                share = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
                best.append(np.where(lettered, top, len(names) - 1))
                scores.append(np.where(lettered, share, 0.0))
            best = np.concatenate([np.zeros(0, np.int64), *best])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names).take(pa.array(best)), pa.array(np.concatenate([np.zeros(0), *scores]))],
                ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double")
