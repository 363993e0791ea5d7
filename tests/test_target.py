"""What the catalog service holds: merging documents, drift, and removed items."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from skusync.operators import target as tg
from skusync.plans import jobs, sync_jobs
from skusync.plans.catalog import CatalogRun
from skusync.sources.parts import latest_parts, write_parts
from skusync.sources.snapshots import SnapshotConflict
from skusync.sources.tables import read_table

SCHEMA = tg.SCHEMA
VALUES = ["data", "unit", "currency", "products"]


def as_dict(df):
    rows = df.collect()
    found = {(r["identifier"], r["field"]): tuple(r[c] for c in VALUES) for r in rows}
    assert len(found) == len(rows)
    return found


def sent_by_documents(run):
    """Every field of the run's documents, read from their JSON text."""
    sent = {}

    def add(item, field, data=None, unit=None, currency=None, products=None):
        best = sent.get((item, field))
        new = (data, unit, currency, products)
        sent[item, field] = new if best is None else max(best, new, key=lambda v: (v[0] or "").encode() if v[3] is None else v[3])

    for r in run.product_documents().collect():
        add(r["identifier"], "enabled", str(r["enabled"]))
        for name, (value,) in json.loads(r["values_json"]).items():
            data = value["data"]
            if isinstance(data, list):
                add(r["identifier"], name, data[0]["amount"], currency=data[0]["currency"])
            elif isinstance(data, dict):
                add(r["identifier"], name, data["amount"], unit=data["unit"])
            else:
                add(r["identifier"], name, data)
    for r in run.association_documents().collect():
        for kind in ("related", "accessory", "mainUnit"):
            add(r["identifier"], kind, products=r[kind])
    return sent


def test_documents_replace_fields_and_keep_the_rest(spark, odd):
    want = as_dict(read_table(spark, odd, "pim_values"))
    want.update(sent_by_documents(CatalogRun.from_folder(spark, odd)))
    assert as_dict(sync_jobs.apply_upserts(spark, odd)) == want


def test_applying_twice_changes_nothing(spark):
    target = spark.createDataFrame([("a", "Title70", "old", None, None, None), ("a", "shelf_label", None, None, None, None)], SCHEMA)
    sent = spark.createDataFrame([("a", "Title70", "new", None, None, None), ("b", "related", None, None, None, ["x"])], SCHEMA)
    once = tg.apply_upserts(target, sent)
    assert as_dict(once) == as_dict(tg.apply_upserts(once, sent)) == {
        ("a", "Title70"): ("new", None, None, None), ("a", "shelf_label"): (None,) * 4, ("b", "related"): (None, None, None, ["x"])}


def test_only_parts_with_new_values_are_written(spark, tmp_path):
    root = str(tmp_path / "target")
    held = [(f"i{i}", "Title70", "old", None, None, None) for i in range(200)] + [(None, "Title70", "none", None, None, None)]
    first = spark.createDataFrame(held, SCHEMA)

    def merge(name, rows):
        return as_dict(sync_jobs.merge_target(spark, root, spark.createDataFrame(rows, SCHEMA), first, 16, str(tmp_path / name)))

    want = {(r[0], r[1]): r[2:] for r in held}
    assert merge("a", []) == want
    before = latest_parts(spark, root)
    sent = [("i7", "Title70", "new", None, None, None), ("i7", "related", None, None, None, ["x"]), ("i8", "Title70", "old", None, None, None),
            (None, "Title70", "none", None, None, None)]
    want |= {(r[0], r[1]): r[2:] for r in sent}
    assert merge("b", sent) == want
    after = latest_parts(spark, root)
    assert after.version == 2 and sum(a != b for a, b in zip(before.folders, after.folders)) == 1
    assert merge("c", sent) == want and latest_parts(spark, root) == after
    with pytest.raises(SnapshotConflict):
        write_parts(first, root, "identifier", before)


def test_a_second_run_finds_the_target_of_the_first(spark, odd, tmp_path):
    root = str(tmp_path / "target")
    once = as_dict(sync_jobs.apply_upserts(spark, odd, root))
    assert as_dict(sync_jobs.apply_upserts(spark, odd, root)) == once and latest_parts(spark, root).version == 1


def test_drift_outcomes(spark):
    held = [("a", "Title70", "x", None, None, None), ("a", "Title100", None, None, None, None), ("a", "related", None, None, None, []),
            ("a", "accessory", None, None, None, ["k"]), ("a", "shelf_label", "by hand", None, None, None), ("b", "enabled", "True", None, None, None),
            ("c", "Title70", None, None, None, None), ("a", "enabled", "True", None, None, None)]
    sent = [("a", "Title70", "y", None, None, None), ("a", "Title100", "t", None, None, None), ("a", "related", None, None, None, []),
            ("a", "accessory", None, None, None, []), ("a", "Keywords", "unknown there", None, None, None), ("c", "Title70", "z", None, None, None),
            ("a", "enabled", "True", None, None, None)]
    got = tg.drift(spark.createDataFrame(held, SCHEMA), spark.createDataFrame(sent, SCHEMA))
    assert {tuple(r[:3]) for r in got.collect()} == {
        ("a", "Title70", "different"), ("a", "Title100", "missing"), ("a", "accessory", "stale"), ("b", None, "not_in_catalog"), ("c", None, "not_in_target")}


def test_nothing_is_missing_once_the_catalog_is_applied(spark, odd):
    assert {"missing", "different"} <= {r.outcome for r in jobs.target_drift_audit(spark, odd).select("outcome").distinct().collect()}
    sent = tg.sent_fields(jobs.extract_catalog(spark, odd).distinct())
    applied = tg.apply_upserts(read_table(spark, odd, "pim_values"), sent)
    left = {r.outcome for r in tg.drift(applied, sent).select("outcome").distinct().collect()}
    assert left <= {"stale", "not_in_catalog"}


def test_removed_items(spark, odd):
    run = CatalogRun.from_folder(spark, odd)
    deleted = {r.ItemCode for r in run.changes.where("change_type = 'delete'").collect()}
    rows = jobs.removed_item_documents(spark, odd).collect()
    disabled = [r for r in rows if r.on_delete == "disable"]
    resent = [r for r in rows if r.on_delete == "resend"]
    assert {r.identifier for r in disabled} == {r.identifier for r in resent} == deleted and len(disabled) == len(deleted)
    assert all((r.enabled, r.values_json) == (False, "{}") for r in disabled) and len(rows) == len(disabled) + len(resent)
    old = run.snapshot.where(F.col("ItemCode").isin(list(deleted))).distinct().count()
    assert len(resent) == old and all(json.loads(r.values_json) for r in resent)
