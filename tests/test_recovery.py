"""Runs that stop, fail or retry, and logs with unusual text."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skusync.operators import changes as ch
from skusync.operators import quality as q
from skusync.operators import responses as rs
from skusync.plans import jobs, sync, sync_jobs
from skusync.plans.catalog import CatalogRun
from skusync.session import checkpoint_root
from skusync.sources.snapshots import latest_snapshot_version, read_snapshot
from skusync.sources.tables import read_table
from tests.test_delivery import AcceptAll, DownFor, RejectSome

RESPONSES = "response_id bigint, run_id bigint, phase string, batch_no int, received_at timestamp_ntz, body string, transport_error string"


def log(spark, bodies, **fields):
    """A made-up response log with one record per body."""
    base = {"run_id": 1, "phase": "products", "batch_no": 0, "received_at": dt.datetime(2026, 9, 1), "transport_error": None} | fields
    return spark.createDataFrame([(i, base["run_id"], base["phase"], base["batch_no"], base["received_at"], b, base["transport_error"])
                                  for i, b in enumerate(bodies)], RESPONSES)


def state_folder(spark):
    return f"{checkpoint_root(spark)}/tests/state-{uuid.uuid4().hex[:8]}"


def test_first_load_is_the_next_runs_snapshot(spark, tiny):
    state = state_folder(spark)
    assert {r.change_type for r in sync_jobs.first_load_catalog(spark, tiny, state).collect()} == {"insert"}
    # What a write that died left behind is in nobody's way.
    spark.range(1).write.parquet(f"{state}/version=2")
    counts = sync_jobs.sync_catalog_run(spark, tiny, state).first()
    assert counts.n_catalog_rows > 0 and (counts.n_insert, counts.n_update, counts.n_delete) == (0, 0, 0)
    assert latest_snapshot_version(spark, state)[0] == 2


def test_resuming_sends_what_is_left_and_then_commits(spark, tiny):
    state = state_folder(spark)
    left = sync_jobs.resume_interrupted_run(spark, tiny, state_root=state, transport=DownFor("associations"))
    assert left.count() > 0 and latest_snapshot_version(spark, state) is None
    sync_jobs.resume_interrupted_run(spark, tiny, state_root=state, transport=AcceptAll())
    current = jobs.extract_catalog(spark, tiny)
    assert ch.detect_changes(current, read_snapshot(spark, state, current.schema)).isEmpty()


def test_rejected_items_stay_changed_until_accepted(spark, odd):
    state = state_folder(spark)
    sent = sync_jobs.sync_with_retries(spark, odd, state, RejectSome()).select("identifier", "reason").distinct().collect()
    run = CatalogRun.from_folder(spark, odd)
    changed = {r.ItemCode for r in run.changes.where("change_type <> 'delete'").collect()}
    assert {r.identifier for r in sent if r.reason == "changed"} == changed
    last = {}
    for r in sorted(rs.parse_responses(read_table(spark, odd, "pim_responses")).where("status_code is not null").collect(),
                    key=lambda r: (r.run_id, r.response_id)):
        last[r.phase, r.identifier] = r.status_code
    failed = {i for (_, i), status in last.items() if not 200 <= status <= 299}
    catalog = {r.ItemCode for r in run.catalog.select("ItemCode").distinct().collect()}
    assert {r.identifier for r in sent if r.reason == "retry"} == (failed & catalog) - changed != set()
    again = ch.detect_changes(run.catalog, read_snapshot(spark, state, run.catalog.schema)).where("change_type <> 'delete'")
    assert {r.ItemCode for r in again.collect()} == {i for i in changed if i[-1:] in "02468"}


def test_failure_history(spark, odd):
    dates = {r.run_id: r.run_date for r in read_table(spark, odd, "sync_runs").collect()}
    runs = defaultdict(lambda: defaultdict(set))
    for r in rs.parse_responses(read_table(spark, odd, "pim_responses")).where("status_code is not null and identifier is not null").collect():
        runs[r.identifier][r.run_id].add((r.phase, not 200 <= r.status_code <= 299))
    want = set()
    for item, by_run in runs.items():
        streak = []
        for run_id in sorted(by_run):
            bad = {phase for phase, failed in by_run[run_id] if failed}
            streak = [*streak, run_id] if bad else []
            if bad:
                days = (dates[run_id] - dates[streak[0]]).days if {run_id, streak[0]} <= dates.keys() else None
                want.add((run_id, item, "products" in bad, "associations" in bad, streak[0], len(streak), days))
    assert {tuple(r) for r in jobs.error_report_history(spark, odd).collect()} == want


@pytest.mark.parametrize("body,parsed", [
    ('{"status_code": 1}', True), ('{"a": 1, "a": 2}', True), ('{"a": 1} junk', False), ('{"a": 1} {"b": 2}', False), ("[1]", False), ("1, 2", False),
    ('{"a": 1}]', False), ("", False), ("nul", False), (None, False), (' {"a": [1, {"b": null}]} ', True), ('{"a": 1}, "b": 2', False)])
def test_json_is_checked_to_its_end(spark, body, parsed):
    assert rs.parse_responses(log(spark, [body])).first().parsed is parsed


def test_reports_keep_their_texts(spark, tmp_path):
    # Invented messages.
    texts = [" spaces ", "", None, "line\nbreak", "return\rhere", 'a "quote", and a comma', "back\\slash", "#x", "\\N", '""', "é"]
    failed = rs.parse_responses(log(spark, [json.dumps({"identifier": f"i{i}", "status_code": 422, "message": t}) for i, t in enumerate(texts)]))
    report = rs.reconcile_errors(failed).select(*rs.REPORT_COLUMNS)
    assert sync.write_error_report(report, str(tmp_path / "report"), by_run=False)
    back = sync.read_error_report(spark, str(tmp_path / "report"), sync_jobs.REPORT_SCHEMA)
    assert {r.identifier: r.message_data_sync_error for r in back.collect()} == {f"i{i}": t for i, t in enumerate(texts)}
    assert not sync.write_error_report(report.where("false"), str(tmp_path / "none"))


def test_nameless_failures_each_have_a_row(spark):
    bodies = ['{"status_code": 500}'] * 3 + ['{"status_code": 500, "identifier": "a"}']
    other = log(spark, bodies, phase="associations").withColumn("response_id", F.col("response_id") + 10)
    report = rs.reconcile_errors(rs.parse_responses(log(spark, bodies).union(other)))
    rows = sorted((r.identifier or "", r.status_code_data_sync_error or 0, r.status_code_associations_sync_error or 0) for r in report.collect())
    assert rows == [("", 0, 500)] * 3 + [("", 500, 0)] * 3 + [("a", 500, 500)]


def test_clean_logs_give_empty_tables(spark, tiny, tmp_path):
    log(spark, ['{"status_code": 200}']).write.parquet(str(tmp_path / "pim_responses.parquet"))
    assert sync_jobs.dead_letter_transport_failures(spark, str(tmp_path)).isEmpty()
    assert sync_jobs.reconcile_sync_errors(spark, str(tmp_path)).isEmpty()


def test_late_minutes_ignore_the_session_time_zone(spark):
    runs = spark.createDataFrame([(1, dt.datetime(2026, 11, 1, 0, 30))], "run_id bigint, ended_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            late = rs.late_responses(log(spark, [None], received_at=dt.datetime(2026, 11, 1, 6, 30, 59)), runs)
            assert late.first().minutes_late == 360
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_alerts_without_a_route_are_raised(spark, odd):
    alerts = rs.build_alerts(rs.parse_responses(log(spark, [None], transport_error="timeout")), rs.reconcile_errors(rs.parse_responses(log(spark, []))),
                             read_table(spark, odd, "sync_runs"), read_table(spark, odd, "alert_routes").where("false"))
    assert [(r.kind, r.title, r.item_count) for r in alerts.collect()] == [("product_transport", "26/09/01", 1)]


def test_rows_that_differ_anywhere_list_their_targets_twice(spark):
    rows = [("a", "x|y", None, None, title) for title in ("one", "two", "two")]
    info = spark.createDataFrame(rows, "ItemCode string, RelatedProducts string, Accessories string, MainUnits string, Title70 string")
    assert q.association_edges(info).count() == 4
