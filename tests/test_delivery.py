"""The sync run with in-process fake transports: order, dead letters, snapshot commits."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skusync.operators import delivery as dl
from skusync.plans import sync
from skusync.session import checkpoint_root
from skusync.sources.snapshots import latest_snapshot_version, read_snapshot, write_snapshot
from skusync.sources.tables import load_sources, read_table


class AcceptAll:
    """Fake service: accepts every line (created)."""

    def send(self, phase, lines, batch_key):
        return [json.dumps({"line": i + 1, "identifier": json.loads(x)["identifier"],
                            "status_code": 201}) for i, x in enumerate(lines)]


class RejectSome:
    """Fake service: rejects items whose code ends in an even digit, with one error each."""

    def send(self, phase, lines, batch_key):
        out = []
        for i, x in enumerate(lines):
            ident = json.loads(x)["identifier"]
            if ident[-1:] in "02468":
                out.append(json.dumps({"line": i + 1, "identifier": ident, "status_code": 422,
                                       "message": "Validation failed.",
                                       "errors": [{"property": "Title70", "message": "too long"}]}))
            else:
                out.append(json.dumps({"line": i + 1, "identifier": ident, "status_code": 204}))
        return out


class DownFor:
    """Fake service whose product endpoint is down (raises like a timeout)."""

    def __init__(self, phase):
        self.phase = phase

    def send(self, phase, lines, batch_key):
        if phase == self.phase:
            raise ConnectionError("read timed out")
        return AcceptAll().send(phase, lines, batch_key)


def folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def run_sync(spark, root, transport, state, run_id=41):
    out = folder(spark, "run")
    result = sync.sync_catalog(load_sources(spark, root), state, transport,
                               read_table(spark, root, "alert_routes"),
                               sync.SyncSettings(run_id=run_id, run_date=dt.date(2026, 10, 11),
                                                 batch_size=7), out)
    return result, out


def seeded_state(spark, root):
    state = folder(spark, "state")
    write_snapshot(read_table(spark, root, "catalog_snapshot"), state, note="seed")
    return state


def test_accepted_run_advances_and_second_run_is_empty(spark, tiny):
    state = seeded_state(spark, tiny)
    first, out = run_sync(spark, tiny, AcceptAll(), state)
    assert first.n_insert + first.n_update > 0
    assert first.n_product_documents == first.n_insert + first.n_update
    assert first.n_association_documents == first.n_product_documents
    assert first.snapshot_version == 2 and not first.transport_failed
    assert spark.read.parquet(f"{out}/alerts").count() == 0
    second, _ = run_sync(spark, tiny, AcceptAll(), state, run_id=42)
    assert (second.n_insert, second.n_update, second.n_delete) == (0, 0, 0)
    assert second.n_product_documents == 0 and second.snapshot_version == 3


def test_products_are_all_sent_before_associations(spark, tiny):
    state = seeded_state(spark, tiny)
    _, out = run_sync(spark, tiny, AcceptAll(), state)
    prod = spark.read.parquet(f"{out}/responses_products").agg(F.max("received_at")).first()[0]
    assoc = spark.read.parquet(f"{out}/responses_associations").agg(
        F.min("received_at")).first()[0]
    assert prod <= assoc


def test_validation_errors_give_report_and_alert(spark, tiny):
    state = seeded_state(spark, tiny)
    result, out = run_sync(spark, tiny, RejectSome(), state)
    report = spark.read.option("header", True).csv(f"{out}/error_report")
    alerts = spark.read.parquet(f"{out}/alerts").collect()
    assert [a["kind"] for a in alerts] == ["validation"]
    assert alerts[0]["item_count"] == report.count() > 0
    assert alerts[0]["title"].endswith(f"26/10/11({report.count()})")
    assert result.snapshot_version == 2


@pytest.mark.parametrize("phase", ["products", "associations"])
def test_transport_failure_holds_snapshot(spark, tiny, phase):
    state = seeded_state(spark, tiny)
    result, out = run_sync(spark, tiny, DownFor(phase), state)
    assert result.transport_failed and result.snapshot_version is None
    assert latest_snapshot_version(spark, state)[0] == 1
    dead = spark.read.parquet(f"{out}/dead_letters")
    assert dead.where(F.col("phase") != phase).count() == 0
    assert dead.count() == result.n_product_documents
    other = "associations" if phase == "products" else "products"
    sent = spark.read.parquet(f"{out}/responses_{other}")
    assert sent.where(F.col("transport_error").isNull()).count() == sent.count() > 0
    kinds = {a["kind"] for a in spark.read.parquet(f"{out}/alerts").collect()}
    assert kinds == {"product_transport" if phase == "products" else "association_transport"}


def test_first_run_without_snapshot_inserts_everything(spark, tiny):
    state = folder(spark, "empty-state")
    empty = read_snapshot(spark, state, read_table(spark, tiny, "catalog_snapshot").schema)
    assert empty.count() == 0
    result, _ = run_sync(spark, tiny, AcceptAll(), state)
    assert result.n_update == 0 and result.n_delete == 0 and result.n_insert > 0
    assert result.snapshot_version == 1


def test_invalid_text_quarantines_the_run(spark, tiny):
    from dataclasses import replace

    from skusync.plans.extraction import QuarantinedRun

    sources = load_sources(spark, tiny)
    # Made-up corruption: one title becomes a byte sequence that is not UTF-8.
    bad_info = sources.product_info.withColumn(
        "Title70", F.when(F.col("ItemCode") == F.lit(sources.product_info.first()["ItemCode"]),
                          F.unhex(F.lit("C328")).cast("string")).otherwise(F.col("Title70")))
    state = seeded_state(spark, tiny)
    out = folder(spark, "quarantine")
    with pytest.raises(QuarantinedRun):
        sync.sync_catalog(replace(sources, product_info=bad_info), state, AcceptAll(),
                          read_table(spark, tiny, "alert_routes"),
                          sync.SyncSettings(run_id=41, run_date=dt.date(2026, 10, 11)), out)
    assert spark.read.parquet(f"{out}/quarantine").count() >= 1
    assert latest_snapshot_version(spark, state)[0] == 1


def test_lines_become_strings_one_request_at_a_time():
    class Counter:
        def send(self, phase, lines, batch_key):
            return ["{}"] * len(lines)

    # Made-up lines of 4,000 characters: 40 MB together.
    table = pa.RecordBatch.from_pydict({"identifier": [str(i) for i in range(10_000)], "line": ["x" * 4000] * 10_000})
    tracemalloc.start()
    try:
        sizes = [answers.num_rows for answers in dl._send_partition("products", Counter(), 300)(iter([table]))]
        assert tracemalloc.get_traced_memory()[1] < 5e6
    finally:
        tracemalloc.stop()
    assert sizes == [300] * 33 + [100]
