"""Items stay open until the service accepts them, whatever its answers look like."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from skusync.operators import changes as ch
from skusync.operators import responses as rs
from skusync.plans import jobs, sync, sync_jobs
from skusync.plans.catalog import CatalogRun
from skusync.session import run_folder
from skusync.sources.commits import ResponseNumbers
from skusync.sources.snapshots import SnapshotConflict, latest_snapshot_version, read_snapshot, register_snapshot
from skusync.sources.tables import read_table
from tests.test_delivery import AcceptAll, DownFor, run_sync, seeded_state
from tests.test_recovery import log, state_folder


class Answering:
    """Fake service that answers every line with the same made-up text."""

    def __init__(self, body):
        self.body = body

    def send(self, phase, lines, batch_key):
        return [self.body] * len(lines)


def test_only_a_clear_yes_accepts(spark):
    # Made-up answers; each belongs to the item that was sent.
    bodies = ['{"status_code": 413}', "<html>Bad gateway</html>", "{}", '{"status_code": "204"}', None, '{"status_code": 204}', '{"status_code": 201, "identifier": "x"}']
    sent = log(spark, bodies).withColumn("identifier", F.concat(F.lit("item"), "response_id"))
    assert {r.identifier: r.accepted for r in rs.answers(sent).collect()} == {f"item{i}": i > 4 for i in range(7)}
    assert rs.open_items(sent.unionByName(sent)).count() == 5


@pytest.mark.parametrize("body", ['{"line": 1, "status_code": 413}', "<html>Bad gateway</html>"])
def test_items_without_a_clear_yes_stay_open(spark, tiny, body):
    state = state_folder(spark)
    sent = {r.identifier for r in sync_jobs.sync_with_retries(spark, tiny, state, Answering(body)).collect()}
    again = {r.identifier: r.reason for r in sync_jobs.sync_with_retries(spark, tiny, state, AcceptAll()).collect()}
    assert again.keys() == sent and "changed" in again.values() and "retry" in again.values()
    assert sync_jobs.sync_with_retries(spark, tiny, state, AcceptAll()).count() == 0
    current = jobs.extract_catalog(spark, tiny)
    assert ch.detect_changes(current, read_snapshot(spark, state, current.schema)).isEmpty()


def test_reports_name_the_item_that_was_sent(spark, tiny):
    state = seeded_state(spark, tiny)
    _, out = run_sync(spark, tiny, Answering('{"line": 1, "status_code": 422, "message": "no"}'), state)
    named = {r.identifier for r in spark.read.option("header", True).csv(f"{out}/error_report").collect()}
    assert named == {r.ItemCode for r in spark.read.parquet(f"{out}/rows").collect()}


def test_response_numbers_differ_between_runs_and_attempts(spark, tiny):
    state = seeded_state(spark, tiny)
    outs = [run_sync(spark, tiny, DownFor("products"), state, run_id=20270110)[1] for _ in range(2)]
    log = spark.read.parquet(*[f"{o}/responses_{p}" for o in outs for p in ("products", "associations")])
    assert {r.run_id for r in log.select("run_id").distinct().collect()} == {20270110}
    assert rs.parse_responses(log).count() == log.count() > 0


def test_number_ranges(spark):
    folder = run_folder(spark, "tests-numbers")
    first, second = ResponseNumbers(spark, folder), ResponseNumbers(spark, folder)
    got = [(n.take(count), count) for n, count in ((first, 3), (second, 5), (first, 2), (second, 1 << 33), (first, 0), (first, 1 << 32))]
    spans = sorted((start, start + count) for start, count in got if count)
    assert all(end <= start for (_, end), (start, _) in zip(spans, spans[1:])) and spans[0][0] >= 1 << 32


def test_one_of_two_writers_commits(spark):
    state = state_folder(spark)
    register_snapshot(spark, state, "first")

    def commit(name):
        try:
            return register_snapshot(spark, state, name, after=1)
        except SnapshotConflict as conflict:
            return str(conflict)

    with ThreadPoolExecutor(8) as pool:
        results = list(pool.map(commit, "abcdefgh"))
    assert results.count(2) == 1 and all("version 2" in r for r in results if r != 2)
    assert latest_snapshot_version(spark, state) == (2, "abcdefgh"[results.index(2)])


def test_resumed_answers_stay_beside_those_of_the_first_attempt(spark, tiny):
    state = state_folder(spark)
    for transport in (DownFor("associations"), AcceptAll()):
        sync_jobs.resume_interrupted_run(spark, tiny, state_root=state, transport=transport)
    numbers = spark.read.json(f"{state}/_response_numbers")
    assert numbers.count() == numbers.select("until").distinct().count() == 2


class RejectingOnce:
    """Fake service that rejects the named items in the first run and takes everything after it."""

    def __init__(self, items, first_run):
        self.items, self.first_run = items, first_run

    def send_table(self, lines, phase, run_id):
        status = F.when(F.col("identifier").isin(self.items) & F.lit(run_id == self.first_run), 422).otherwise(204)
        return lines.select(
            F.spark_partition_id().alias("partition_id"), (F.monotonically_increasing_id() % (1 << 33)).alias("place"),
            F.lit(run_id).cast("bigint").alias("run_id"), F.lit(phase).alias("phase"), F.lit(0).alias("batch_no"),
            F.localtimestamp().alias("received_at"), F.to_json(F.struct(status.alias("status_code"))).alias("body"),
            F.lit(None).cast("string").alias("transport_error"), "identifier")


def changed_items(spark, root):
    rows = jobs.detect_catalog_changes(spark, root).where("change_type <> 'delete'").orderBy("change_type", "ItemCode").collect()
    return [rows[0].ItemCode, rows[-1].ItemCode], {r.ItemCode for r in rows}


def test_a_repeated_sync_writes_only_open_items(spark, tiny):
    folder, (few, changed) = run_folder(spark, "tests-repeated"), changed_items(spark, tiny)
    catalog = CatalogRun.from_folder(spark, tiny).catalog_path
    state = sync_jobs.state_folder(spark, tiny, None, folder)
    sent = sync.sync_until_accepted(spark, catalog, state, RejectingOnce(few, 7), sync.SyncSettings(7, dt.date(2027, 1, 1)), folder)
    assert {r.identifier: r.n_runs for r in sent.collect()} == {item: 1 + (item in few) for item in changed}
    written = spark.read.option("recursiveFileLookup", True).format("binaryFile").load
    tables = {f.path.rsplit("/", 1)[0] for f in written(f"{folder}/run-0001").where("path LIKE '%.parquet'").select("path").collect()}
    assert tables and all(spark.read.parquet(table).count() <= len(few) for table in tables)
    assert written(state).where("path LIKE '%.parquet'").isEmpty()


def test_a_snapshot_keeps_previous_rows_of_open_items_only(spark, tiny):
    state, (few, changed) = state_folder(spark), changed_items(spark, tiny)
    run_id, _ = sync_jobs.next_run(spark, tiny)
    sync_jobs.sync_with_retries(spark, tiny, state, RejectingOnce(few, run_id))
    current = jobs.extract_catalog(spark, tiny)
    snapshot = read_snapshot(spark, state, current.schema)
    assert {r.ItemCode for r in ch.detect_changes(current, snapshot).collect()} == set(few)
    before = read_table(spark, tiny, "catalog_snapshot").where(F.col("ItemCode").isin(few))
    assert ch.detect_changes(snapshot.where(F.col("ItemCode").isin(few)), before).isEmpty()
    assert {r.identifier for r in sync_jobs.sync_with_retries(spark, tiny, state, AcceptAll()).collect()} == set(few)
    assert ch.detect_changes(current, read_snapshot(spark, state, current.schema)).isEmpty()
