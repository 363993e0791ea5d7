import hashlib
import random
from collections import defaultdict

import numpy as np
import xxhash

from skusync.llm import exact_dedup
from skusync.llm.exact_dedup import CuckooIndex, exact_duplicates, live_digests
from skusync.llm.simhash import near_duplicates, near_links
from tests.llm.rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_cuckoo_index_behaves_as_a_dictionary():
    rng, index, want = random.Random(5), CuckooIndex(buckets=2), {}
    for step in range(6000):
        digest = hashlib.sha256(str(rng.randrange(2000)).encode()).digest()
        if digest in want:
            assert index.get(digest) == want.pop(digest)
            assert index.delete(digest)
        else:
            assert index.get(digest) is None and not index.delete(digest)
            index.insert(digest, step)
            want[digest] = step
    assert dict(index) == want


def test_exact_duplicates(spark):
    texts = [*ODD_TEXTS, *[prose(i % 7) for i in range(40)]]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(LOWER)].append(i)
    want = sorted((i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids)
    rows = exact_duplicates(documents(spark, texts)).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, rows)) == want
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_full_indexes_are_given_out(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_LIVE", 5)
    keys = [bytes([i % 40]) * 32 for i in range(400)]
    rows = spark.createDataFrame([(k, i, 1) for i, k in enumerate(keys)], "digest binary, keep_id long, group_size long").repartition(3)
    parts = live_digests(rows)
    assert parts.count() > 3 * 40
    merged = live_digests(parts.repartition(2, "digest").sortWithinPartitions("digest")).collect()
    assert sorted((bytes(r.digest), r.keep_id, r.group_size) for r in merged) == [(bytes([i]) * 32, 360 + i, 10) for i in range(40)]


def test_rows_without_an_id_give_way(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.keep_id or 0, r.kept) for r in exact_duplicates(docs).collect()) == [(0, True), (3, False), (3, True)]
    assert near_duplicates(docs).count() == 3


def simhash(text):
    words = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD_TEXTS)
    for seed in range(12):
        words = prose(seed, 400).split()
        for i in range(8):
            texts.append(" ".join([*words[:40 * i], "changed", *words[40 * i + 1:]]))
    prints = dict(enumerate(map(simhash, texts)))
    groups = components(prints, [(a, b) for a in prints for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2])
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == groups
    assert len(set(groups.values())) < len(texts) - 10
    assert near_duplicates(documents(spark, [])).count() == 0


def test_long_lists_are_connected_without_all_pairs():
    rng = np.random.default_rng(2)
    members = [int(v) for v in {*rng.integers(0, 2**12, 600).tolist()}]
    links = list(near_links(members, 2))
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    assert components(members, links) == components(members, [(a, b) for a in members for b in members if (a ^ b).bit_count() <= 2])
    assert len(links) < len(members) ** 2 / 20
