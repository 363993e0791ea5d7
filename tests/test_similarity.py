"""Near-duplicate titles: exact similarity on every pair returned, high recall."""

from __future__ import annotations

import re
from itertools import combinations

import pyarrow.parquet as pq

from skusync.plans import graphs_jobs


def shingles(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def brute(rows, threshold=0.8):
    sets = [(k, shingles(t)) for k, t in rows if k is not None and t is not None]
    sets = [(k, s) for k, s in sets if s]
    best = {}
    for (a, sa), (b, sb) in combinations(sets, 2):
        if a == b:
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            key = (min(a, b), max(a, b))
            best[key] = max(best.get(key, 0.0), j)
    return best


def check(spark, rows, df):
    want = brute(rows)
    got = {(r["item_a"], r["item_b"]): r["similarity"] for r in df.collect()}
    for pair, sim in got.items():
        assert pair in want and abs(sim - want[pair]) < 1e-12, pair
    assert len(got) >= 0.9 * len(want)


def test_near_duplicates_on_tables(spark, tiny, odd):
    for root in (tiny, odd):
        t = pq.read_table(f"{root}/product_info.parquet", columns=["ItemCode", "Title150"])
        rows = list(zip(t.column(0).to_pylist(), t.column(1).to_pylist()))
        check(spark, rows, graphs_jobs.near_duplicate_titles(spark, root))


def test_near_duplicates_made_up_titles(spark):
    from skusync.operators.similarity import near_duplicates

    # Made-up titles: copies, one-word edits, short titles and a repeated key.
    base = "compact digital multimeter with test leads and carry case for field work"
    rows = [("A", base), ("B", base), ("C", base.replace("field", "bench")),
            ("D", "completely different words in this other title here"),
            ("E", "two words"), ("A", "another title for the same item key here"),
            ("F", base.upper()), (None, base), ("G", None)]
    df = spark.createDataFrame(rows, "ItemCode string, Title150 string")
    check(spark, rows, near_duplicates(df, "ItemCode", "Title150"))


def test_titles_with_common_wording_meet_by_what_is_rare(spark):
    from skusync.operators.similarity import near_duplicates, rare_shingles, shingle_sets

    # Made-up titles: all share most of their words, and each has one near copy.
    rows = [(f"{i}{side}", f"heavy duty model{i} part{i} cable tester with field data and carry case for {place} work")
            for i in range(60) for side, place in (("a", "outdoor"), ("b", "outdoor today"))]
    df = spark.createDataFrame(rows, "ItemCode string, Title150 string")
    sets = shingle_sets(df, "ItemCode", "Title150").withColumnRenamed("ItemCode", "set_id")
    assert max(r["count"] for r in rare_shingles(sets, 0.8).groupBy("shingle").count().collect()) == 2
    got = {(r["item_a"], r["item_b"]): r["similarity"] for r in near_duplicates(df, "ItemCode", "Title150", 0.8).collect()}
    assert got == brute(rows, 0.8)
