"""Structured Streaming over the catalog service's response log.

Both streams read the log as files arrive, in any order and with repeats.
Redeliveries are removed by streaming de-duplication on ``response_id``
(its state lives in the checkpoint). Output goes through ``foreachBatch``
into one folder per micro-batch id, overwritten when a batch is replayed
after a restart, so the tables hold every record exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from skusync.operators import responses as rs
from skusync.session import rocksdb_state
from skusync.sources.tables import read_batches


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def start_parse_stream(stream: DataFrame, sink: str, checkpoint: str, available_now=True):
    """Parse distinct records into ``sink/parsed``; bad bodies also go to ``sink/quarantine``."""
    distinct = stream.dropDuplicates(["response_id"])
    parsed = rs.parse_bodies(distinct).select(*rs.PARSED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{sink}/parsed", batch_id))
        (rs.quarantined(batch).write.mode("overwrite")
         .parquet(_batch_path(f"{sink}/quarantine", batch_id)))

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_parsed(spark: SparkSession, sink: str, table: str = "parsed") -> DataFrame:
    return read_batches(spark, f"{sink}/{table}", rs.PARSED_SCHEMA).drop("batch_id")


CLOSE_AFTER_HOURS = 24
COUNTS = ["n_records", "n_failed", "n_transport_errors"]
COUNTS_SCHEMA = "run_id bigint, phase string, n_records bigint, n_failed bigint, n_transport_errors bigint, closed boolean"


def count_row(key: tuple, totals: Iterable[int], closed: bool) -> Row:
    run_id, phase = key
    return Row(run_id=run_id, phase=phase, **dict(zip(COUNTS, totals)), closed=closed)


class RunCounts(StatefulProcessor):
    """Counts of one run and phase, with a timer for the moment when the run closes.

    Emits the counts whenever they change, and once more, as closed, when the timer goes off. The state
    stays after that: a record that was received in time may still arrive, and then both happen again.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getValueState("counts", "n_records bigint, n_failed bigint, n_transport_errors bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        totals = list(self.counts.get()) if self.counts.exists() else [0, 0, 0]
        for row in rows:
            totals = [total + row[name] for total, name in zip(totals, COUNTS)]
            closes_at = row["closes_at"]
        self.counts.update(tuple(totals))
        self.handle.registerTimer(closes_at)
        yield count_row(key, totals, closed=False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield count_row(key, self.counts.get(), closed=True)

    def close(self) -> None:
        pass


def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per run and phase of each batch, so a run with very many records sends few rows to its state."""
    for batch in batches:
        keys = [name for name in batch.schema.names if name not in COUNTS]
        sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([(name, "sum") for name in COUNTS])
        yield from sums.select(keys + [f"{name}_sum" for name in COUNTS]).rename_columns(keys + COUNTS).to_batches()


def start_failure_counts(stream: DataFrame, runs: DataFrame, sink: str, checkpoint: str,
                         close_after_hours: int = CLOSE_AFTER_HOURS, available_now=True):
    """Running per-run, per-phase counts of records received before the run closed.

    A record counts when it arrives at most ``close_after_hours`` after its
    run ended, whatever the arrival order; later records are dropped. Each
    micro-batch writes the groups it changed to ``sink/counts``, and reads nothing of
    earlier ones. Once a record has come in that is younger than a run's closing time,
    the run's timer goes off and its counts are also emitted as closed.
    """
    closes = runs.select(
        "run_id", (F.col("ended_at") + F.make_interval(hours=F.lit(close_after_hours))).alias("closes_at"))
    # The watermark is the timers' clock. Its column goes no further, so Spark drops no record as late.
    clocked = stream.withColumn("_clock", F.col("received_at").cast("timestamp")).withWatermark("_clock", "0 seconds").drop("_clock")
    # Bodies are parsed first: only flags are shuffled.
    flags = rs.parse_bodies(clocked).select(
        "response_id", "run_id", "phase", "received_at", F.lit(1).cast("bigint").alias("n_records"),
        F.when(rs.not_2xx(), 1).otherwise(0).cast("bigint").alias("n_failed"),
        F.col("transport_error").isNotNull().cast("bigint").alias("n_transport_errors"))
    timely = flags.join(closes, "run_id").where(F.col("received_at") <= F.col("closes_at")).dropDuplicates(["response_id"])
    partial = timely.select("run_id", "phase", F.unix_millis(F.col("closes_at").cast("timestamp")).alias("closes_at"), *COUNTS)
    counts = partial.mapInArrow(add_up, partial.schema).groupBy("run_id", "phase").transformWithState(
        RunCounts(), COUNTS_SCHEMA, "Update", "EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{sink}/counts", batch_id))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with rocksdb_state(stream.sparkSession):
        return writer.start()


def read_failure_counts(spark: SparkSession, sink: str, closed: bool = False) -> DataFrame:
    """Latest counts per run and phase; with ``closed``, those of closed runs only, as last emitted."""
    written = read_batches(spark, f"{sink}/counts", COUNTS_SCHEMA)
    written = written.where("closed") if closed else written
    return written.groupBy("run_id", "phase").agg(F.max_by(F.struct(COUNTS), "batch_id").alias("_c")).select("run_id", "phase", "_c.*")
