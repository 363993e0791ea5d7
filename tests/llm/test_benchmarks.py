import hashlib
import re

import pytest

from skusync.llm import benchmarks
from skusync.llm.benchmarks import find_items
from skusync.llm.jobs import contaminated_documents
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(texts, items, window=10):
    """(number of words, number of words hit, item ids) of each text."""
    strings = {}
    for item, text in items:
        item_words = words(text)
        size = min(window, len(item_words))
        for at in range(len(item_words) - size + 1) if size else ():
            strings.setdefault(tuple(item_words[at:at + size]), set()).add(item)
    found = []
    for text in texts:
        own, hit, ids = words(text), set(), set()
        for size in {len(s) for s in strings}:
            for at in range(len(own) - size + 1):
                if (string := tuple(own[at:at + size])) in strings:
                    hit |= set(range(at, at + size))
                    ids |= strings[string]
        found.append((len(own), len(hit), sorted(str(i) for i in ids if i is not None)))
    return found


def table(spark, items):
    return spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, spans string")


@pytest.mark.parametrize("pass_bytes", [4 << 20, 300])
def test_every_window_is_found(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(benchmarks, "PASS_BYTES", pass_bytes)
    items = [(i, prose(i, 30)) for i in range(8)] + [(8, "Silver, music"), (9, "été"), (10, prose(3, 30)), (10, "x y z"), (None, prose(20, 12)),
                                                     (11, None), (12, ""), (13, " .,!"), (14, "a"), (14, "a")]
    start = " ".join(words(items[0][1])[:9])
    texts = [f"{prose(50)} {items[0][1].upper()} {prose(51)}", f"{start} no", f"{start}\n{words(items[0][1])[9]}", items[3][1] + items[4][1],
             "the silver-music of été", "ÉTÉ silver", "silver", prose(20, 12), f"{prose(60, 9000)} {items[5][1]}", *ODD_TEXTS, " ".join(["music silver"] * 40)]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in find_items(docs, table(spark, items)).collect()}
    got = [(found[i].n_words, sum(s.words for s in found[i].spans), found[i].item_ids) for i in range(len(texts))]
    assert got == brute_force(texts, items)
    for i, text in enumerate(texts):
        for span in found[i].spans:
            assert len(words((text or "").encode()[span.start:span.end].decode())) == span.words


def test_similar_strings_share_buckets(spark):
    items = [(i, f"what is the sum of these two very large numbers {i} and {i * 7}") for i in range(3000)]
    texts = [f"So: What is the sum of these two very large numbers {i} and {j}?" for i, j in ((5, 35), (5, 36), (2999, 20993), (3000, 1))]
    found = find_items(documents(spark, texts), table(spark, items)).orderBy("doc_id").collect()
    assert [(r.n_words, sum(s.words for s in r.spans), r.item_ids) for r in found] == brute_force(texts, items)


def test_empty_tables(spark):
    assert find_items(documents(spark, []), table(spark, [(1, "a b")])).count() == 0
    assert [tuple(r) for r in find_items(documents(spark, ["a b"]), table(spark, [])).collect()] == [(0, 2, [], [])]


def test_contaminated_documents(spark, odd):
    rows = {name: spark.read.parquet(f"{odd}/{name}.parquet").collect() for name in ("documents", "benchmark")}
    want = brute_force([r.text for r in rows["documents"]], [(r.item_id, r.text) for r in rows["benchmark"]])
    want = sorted((str(d.doc_id), n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
                  for d, (n, hit, ids) in zip(rows["documents"], want))
    assert sorted((str(r[0]), *r[1:]) for r in contaminated_documents(spark, odd).collect()) == want
