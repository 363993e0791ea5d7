"""Reports without reference SQL, checked against the documents and rows they describe."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from skusync.operators import changes as ch
from skusync.operators import documents as docs
from skusync.plans import jobs
from skusync.plans.catalog import CatalogRun
from skusync.spec import CATALOG_COLUMNS


def test_attribute_rows_flatten_the_documents(spark, odd):
    run = CatalogRun.from_folder(spark, odd)
    want = set()
    for r in docs.product_documents(run.changed_rows).collect():
        for name, env in json.loads(r["values_json"]).items():
            data = env[0]["data"]
            if isinstance(data, list):
                want.add((r["identifier"], name, data[0]["amount"], None, data[0]["currency"]))
            elif isinstance(data, dict):
                want.add((r["identifier"], name, data["amount"], data["unit"], None))
            else:
                want.add((r["identifier"], name, data, None, None))
    got = {tuple(r) for r in jobs.document_attribute_values(spark, odd).collect()}
    assert got == want


def test_changed_columns_explain_every_update(spark, odd):
    run = CatalogRun.from_folder(spark, odd)
    cur = {}
    for r in run.catalog.distinct().collect():
        cur.setdefault(r["ItemCode"], []).append(r)
    prev = {}
    for r in run.snapshot.distinct().collect():
        prev.setdefault(r["ItemCode"], []).append(r)
    want = set()
    for k, t in {r[0]: r[1] for r in run.changes.collect()}.items():
        if t == "update" and len(cur[k]) == 1 and len(prev[k]) == 1:
            diffs = {c for c in CATALOG_COLUMNS[1:] if cur[k][0][c] != prev[k][0][c]}
            assert diffs
            want |= {(k, c) for c in diffs}
    got = {tuple(r) for r in jobs.changed_attribute_columns(spark, odd).collect()}
    assert got == want


def test_invalid_utf8_cells_are_listed(spark):
    # Made-up rows; the second holds a byte sequence that is not UTF-8.
    df = spark.createDataFrame([("K1", "ok"), ("K2", "x")], "ItemCode string, Title70 string")
    df = df.withColumn("Title70", F.when(F.col("ItemCode") == "K2",
                                         F.unhex(F.lit("C328")).cast("string"))
                       .otherwise(F.col("Title70")))
    got = [tuple(r) for r in docs.invalid_utf8_cells(df, "product_info", "ItemCode").collect()]
    assert got == [("product_info", "K2", "Title70")]


def test_digest_separates_rows_that_concatenate_alike(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a|", ""), ("a", "|")],
                               "x string, y string")
    digests = [r[0] for r in df.select(ch.row_digest(["x", "y"])).collect()]
    assert len(set(digests)) == 4
