"""Jobs that write: exports read back, first load, resume, alerts, model quality."""

from __future__ import annotations

import json

from pyspark.sql import Observation
from pyspark.sql import functions as F

from skusync.operators import responses as rs
from skusync.operators.risk import FEATURES, train_and_score
from skusync.plans import jobs, ml_jobs, sync_jobs
from skusync.plans.catalog import CatalogRun
from skusync.sources.tables import read_table


def test_first_load_then_empty_delta(spark, tiny):
    changes = sync_jobs.first_load_catalog(spark, tiny)
    catalog = jobs.extract_catalog(spark, tiny)
    assert changes.where(F.col("change_type") != "insert").count() == 0
    assert changes.count() == catalog.select("ItemCode").distinct().count()
    run = CatalogRun(CatalogRun.from_folder(spark, tiny).sources, catalog)
    assert run.changes.count() == 0


def test_error_report_csv_round_trip(spark, odd):
    last = read_table(spark, odd, "sync_runs").agg(F.max("run_id")).first()[0]
    report = sync_jobs.reconcile_sync_errors(spark, odd).where(F.col("run_id") == last).drop("run_id")
    back = sync_jobs.export_error_report(spark, odd)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_document_audit_lines_parse(spark, tiny):
    lines = sync_jobs.export_document_audit(spark, tiny).collect()
    docs = jobs.build_product_documents(spark, tiny).collect()
    assert len(lines) == len(docs)
    for r in lines:
        d = json.loads(r["line"])
        assert set(d) == {"identifier", "enabled", "values"} and d["identifier"] == r["identifier"]


def test_resume_skips_acknowledged(spark, odd):
    last = read_table(spark, odd, "sync_runs").agg(F.max("run_id")).first()[0]
    todo = sync_jobs.resume_interrupted_run(spark, odd)
    acked = rs.acknowledged(rs.parse_responses(read_table(spark, odd, "pim_responses")), last)
    overlap = todo.join(acked, (todo["ItemCode"] == acked["identifier"])
                        & (todo["phase"] == acked["phase"]))
    assert overlap.count() == 0
    changed = CatalogRun.from_folder(spark, odd).changes.where("change_type <> 'delete'").count()
    assert todo.count() <= 2 * changed


def test_alerts_titles_and_routes(spark, odd):
    alerts = sync_jobs.raise_sync_alerts(spark, odd).collect()
    routes = {r["kind"]: r for r in read_table(spark, odd, "alert_routes").collect()}
    runs = {r["run_id"]: r["run_date"] for r in read_table(spark, odd, "sync_runs").collect()}
    assert alerts
    for a in alerts:
        prefix = routes[a["kind"]]["title_prefix"] + runs[a["run_id"]].strftime("%y/%m/%d")
        want = prefix + (f"({a['item_count']})" if a["kind"] == "validation" else "")
        assert a["title"] == want and a["folder"] == routes[a["kind"]]["folder"]


def auc(scores):
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_failure_model_auc_on_later_runs(spark):
    from tests.conftest import data_dir

    root = str(data_dir() / "sf0.01")
    scores = ml_jobs.predict_validation_failure(spark, root)
    parsed = rs.parse_responses(read_table(spark, root, "pim_responses"))
    from skusync.operators.risk import validation_labels

    held = validation_labels(parsed).where(F.col("first_run").between(31, 40))
    joined = scores.join(held, scores["ItemCode"] == held["identifier"]).collect()
    assert scores.count() == read_table(spark, root, "erp_item").count()
    assert auc([(r["p_fail"], int(r["label"])) for r in joined]) >= 0.6


def test_failure_model_scores_in_a_session_that_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    items = spark.range(40).select(F.col("id").cast("string").alias("ItemCode"), *[
        ((F.col("id") % (i + 2)) == 0).cast("double").alias(c) for i, c in enumerate(FEATURES)])
    labels = items.select(F.col("ItemCode").alias("identifier"), F.col(FEATURES[0]).alias("label"), F.lit(1).alias("first_run"))
    scores = {int(r["ItemCode"]): r["p_fail"] for r in train_and_score(items, labels, (1, 1)).collect()}
    assert len(scores) == 40 and all((p > 0.5) == (i % 2 == 0) for i, p in scores.items())
