"""Streams over the response log: same rows as the batch job, restart-safe."""

from __future__ import annotations

import shutil
import uuid

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skusync.operators import responses as rs
from skusync.session import STATE_STORE, checkpoint_root
from skusync.operators import delivery as dl
from skusync.sources.tables import SOURCE_TABLES, load_sources, read_batches, read_table, stream_table
from skusync.streaming import catalog as sc
from skusync.streaming import jobs as stream_jobs
from skusync.streaming import responses as sr


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_restart_equals_batch(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/pim_responses.parquet")
    n = table.num_rows
    # Arrivals out of order and repeated: the second half first, then the first half
    # together with the last rows again.
    parts = [table.slice(n // 2), table.slice(0, n // 2 + 1), table.slice(n - 50)]
    incoming = tmp_path / "pim_responses.parquet"
    incoming.mkdir()
    base = f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex[:8]}"
    for i, part in enumerate(parts):
        pq.write_table(part, incoming / f"part-{i}.parquet")
        # Each arrival is processed by a fresh start from the same checkpoint.
        q = sr.start_parse_stream(stream_table(spark, str(tmp_path), "pim_responses"),
                                  f"{base}/sink", f"{base}/checkpoint")
        q.awaitTermination()
    got = sr.read_parsed(spark, f"{base}/sink")
    want = rs.parsed_view(rs.parse_responses(read_table(spark, odd, "pim_responses")))
    assert got.count() == got.select("response_id").distinct().count()
    cols = ["response_id", "identifier", "status_code", "message", "parsed", "transport_error"]
    assert rows(got, cols) == rows(want, cols)
    quarantine = sr.read_parsed(spark, f"{base}/sink", "quarantine")
    assert quarantine.count() == want.where(F.col("raw").isNull() | ~F.col("parsed")).count()


def test_failure_counts_ignore_arrival_order(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/pim_responses.parquet")
    shuffled = table.take(pa.array(list(range(table.num_rows))[::-1]))
    incoming = tmp_path / "pim_responses.parquet"
    incoming.mkdir()
    base = f"{checkpoint_root(spark)}/tests/counts-{uuid.uuid4().hex[:8]}"
    runs = read_table(spark, odd, "sync_runs")
    for i, part in enumerate([shuffled.slice(0, 1000), shuffled.slice(1000)]):
        pq.write_table(part, incoming / f"p{i}.parquet")
        q = sr.start_failure_counts(stream_table(spark, str(tmp_path), "pim_responses"), runs,
                                    f"{base}/sink", f"{base}/checkpoint")
        q.awaitTermination()
    got = sr.read_failure_counts(spark, f"{base}/sink")
    parsed = rs.parse_responses(read_table(spark, odd, "pim_responses"))
    timely = parsed.join(runs, "run_id").where(
        F.col("received_at") <= F.col("ended_at") + F.expr("INTERVAL 24 HOURS"))
    want = timely.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(rs.not_2xx()).alias("n_failed"),
        F.count_if(F.col("transport_error").isNotNull()).alias("n_transport_errors"))
    cols = ["run_id", "phase", "n_records", "n_failed", "n_transport_errors"]
    assert rows(got, cols) == rows(want, cols)
    # Every run but the last few is over a day old by then, and its counts are emitted.
    closed = sr.read_failure_counts(spark, f"{base}/sink", closed=True)
    assert closed.count() > 0 and set(rows(closed, cols)) < set(rows(want, cols))


def test_single_file_and_folder_tables_give_the_same(spark, odd, tmp_path):
    for name in ("pim_responses", "sync_runs"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    for job in (stream_jobs.stream_parse_responses, stream_jobs.stream_failure_counts):
        one, other = job(spark, odd), job(spark, str(tmp_path))
        assert one.count() > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_counts_need_no_session_setting(spark, tiny):
    before = spark.conf.get(STATE_STORE)
    other = before.replace("RocksDB", "HDFSBacked")
    spark.conf.set(STATE_STORE, other)
    try:
        assert stream_jobs.stream_failure_counts(spark, tiny).count() > 0
        assert spark.conf.get(STATE_STORE) == other
    finally:
        spark.conf.set(STATE_STORE, before)


class Unreachable:
    """A service that is down."""

    def send(self, phase, lines, batch_key):
        raise ConnectionError("no route")


def test_continuous_sync_survives_an_outage(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(sc, "COMPACT_EVERY", 2)
    for name in SOURCE_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{tiny}/{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    root, base = str(tmp_path), f"{checkpoint_root(spark)}/tests/continuous-{uuid.uuid4().hex[:8]}"

    def run(transport):
        sc.start_continuous_sync(sc.change_feed(spark, root), lambda: load_sources(spark, root), read_table(spark, tiny, "catalog_snapshot"),
                                 transport, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
        sent = read_batches(spark, f"{base}/sink/responses", sc.RESPONSE_SCHEMA)
        last = sent.agg(F.max("batch_id")).first()[0]
        return {r.identifier for r in sent.where(F.col("batch_id") == last).collect()}, last

    def retitle(item, title, part):
        info = pq.read_table(f"{tiny}/product_info.parquet")
        row = info.filter(pa.compute.equal(info["ItemCode"], item)).slice(0, 1)
        at = row.schema.get_field_index("Title70")
        pq.write_table(row.set_column(at, "Title70", pa.array([title])), tmp_path / "product_info.parquet" / f"part-{part}.parquet")

    unsent, first = run(Unreachable())
    same = spark.read.parquet(f"{base}/sink/rows").where("batch_id = 0 and change_type = 'update'").select("ItemCode").first()[0]
    assert unsent and read_batches(spark, f"{base}/sink/state", "ItemCode string").isEmpty()
    retitle(same, "A new title", 1)
    accepted = dl.OutboxTransport(f"{base}/outbox")
    resent, second = run(accepted)
    assert resent == unsent and second > first
    known = spark.read.parquet(f"{tiny}/product_info.parquet").join(spark.read.parquet(f"{base}/sink/current").select("ItemCode"), "ItemCode")
    other = known.where(~F.col("ItemCode").isin(list(unsent))).select("ItemCode").first()[0]
    retitle(other, "Another title", 2)
    assert run(accepted)[0] == {other}
    assert spark.read.parquet(f"{base}/sink/compacted").where("batch_id = 1").select("ItemCode").distinct().count() == len(unsent)
