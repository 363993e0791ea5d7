from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from skusync.llm import suffix_dedup
from skusync.llm.membership import KeyFilter
from skusync.llm.suffix_dedup import common_prefixes, mark_repeats, remove_repeats, suffix_array, without_stretches
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.mark.parametrize("size,letters", [(0, 2), (1, 2), (60, 2), (500, 3), (2000, 256), (900, 1)])
def test_suffix_array_and_common_prefixes(size, letters):
    text = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
    order, raw = suffix_array(text).tolist(), text.tobytes()
    assert order == sorted(range(size), key=lambda i: raw[i:])
    if size:
        shared = common_prefixes(text, np.array(order)).tolist()
        assert shared[1:] == [len(commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:])]


def covered(texts, length):
    """The bytes that remain of each text, by counting every string of that length."""
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    left = []
    for t in raw:
        gone = set()
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        left.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return left


@pytest.mark.parametrize("part_bytes", [1 << 20, 800])
def test_repeats_equal_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", part_bytes)
    passage = prose(99, 60)
    texts = [*ODD_TEXTS, *[prose(i) for i in range(12)], *[prose(50)] * 5]
    texts += [f"{prose(i, 30)} {passage} {prose(i + 1000, 30)}" for i in range(200, 220)]
    texts += [passage[:199], "é" * 300, "ab " * 200, prose(300) + " " + prose(300)]
    rows = mark_repeats(documents(spark, texts)).select("doc_id", "text", "repeats").collect()
    got = {r.doc_id: without_stretches((r.text or "").encode(), r.repeats)[0] for r in rows}
    assert [got[i] for i in range(len(texts))] == covered(texts, 200)


def test_long_texts_are_searched_in_parts(monkeypatch):
    text = pa.array([prose(3, 900) + prose(4, 300) + prose(3, 900)])

    def strings(found):
        return {(a, i) for _, f in found for a, s, e in zip(f["anchor"].tolist(), f["start"].tolist(), f["end"].tolist()) for i in range(s, e - 199)}

    whole = strings(suffix_dedup.block_segments(text, 200))
    monkeypatch.setattr(suffix_dedup, "LONG_TEXT_BYTES", 1000)
    assert strings(suffix_dedup.block_segments(text, 200)) == whole


def test_other_columns_stay(spark):
    docs = documents(spark, [None, "", prose(1), prose(1), "é" * 150, "é" * 150 + "x"])
    cut = remove_repeats(docs)
    assert cut.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.key, r["count"], r.repeats) for r in cut.collect()) == [
        (0, None, "key0", 0, "x"), (1, "", "key1", 1, "x"), *[(i, "", f"key{i}", i, "x") for i in (2, 3, 4)], (5, "x", "key5", 5, "x")]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_names_of_its_own_columns_may_be_taken(spark):
    docs = documents(spark, [prose(1), prose(1)]).withColumnsRenamed({"key": "_text_key", "repeats": "_repeats"})
    assert sorted(map(tuple, remove_repeats(docs).collect())) == [(0, "", "key0", 0, "x"), (1, "", "key1", 1, "x")]


def test_a_passage_of_many_texts_is_merged_once_a_shard(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 4000)
    merged = []
    monkeypatch.setattr(suffix_dedup, "merge_shards", lambda strings: merged.append(strings.count()) or strings.select("anchor", "content", "start", "end"))
    passage = prose(99, 60)
    mark_repeats(documents(spark, [f"{prose(i, 30)} {passage} {prose(i + 1000, 30)}" for i in range(400)])).count()
    assert merged[0] < 400 * 200


def test_full_filters_lose_nothing(spark):
    rows = spark.range(0, 3_000_000, 7).checkpoint()
    held = KeyFilter.of(rows, F.col("id"))
    assert held.may_hold(np.arange(0, 3_000_000, 7)).all() and held.may_hold(np.arange(1, 3_000_000, 7)).mean() < 0.2
    assert rows.where(held.test(F.col("id"))).count() == rows.count()
    held.bits = held.bits[:16] | -1
    assert held.may_hold(np.arange(100)).all()


def test_runs_are_counted_once():
    stretches = [{"start": 2, "end": 4}, {"start": 3, "end": 6}, {"start": 6, "end": 7}, {"start": 9, "end": 10}]
    assert without_stretches(b"0123456789", stretches) == (b"0178", 2)
    assert without_stretches(b"0123", [{"start": 0, "end": 2}]) == (b"23", 1)
    assert without_stretches(b"0123", None) == (b"0123", 0)
