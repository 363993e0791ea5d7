"""Streaming jobs over a folder of tables, run to completion with ``availableNow``.

Each job streams the files of one table from the folder (so new files are
picked up on the next run), writes under a fresh folder below
``spark.checkpoint.dir`` and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.operators import delivery as dl
from skusync.session import run_folder
from skusync.sources.tables import load_sources, read_batches, read_table, stream_table
from skusync.streaming import catalog as sc
from skusync.streaming import responses as sr


def stream_parse_responses(spark: SparkSession, root: str) -> DataFrame:
    """Parse the response log as a stream into parsed and quarantine tables."""
    folder = run_folder(spark, "stream-parse")
    stream = stream_table(spark, root, "pim_responses")
    query = sr.start_parse_stream(stream, f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return sr.read_parsed(spark, f"{folder}/sink")


def stream_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-run, per-phase failure counts from the response stream."""
    folder = run_folder(spark, "stream-counts")
    stream = stream_table(spark, root, "pim_responses")
    runs = read_table(spark, root, "sync_runs")
    query = sr.start_failure_counts(stream, runs, f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return sr.read_failure_counts(spark, f"{folder}/sink")


def continuous_catalog_sync(spark: SparkSession, root: str) -> DataFrame:
    """Send each change of the seven source tables as it arrives; returns the responses."""
    folder = run_folder(spark, "continuous-sync")
    query = sc.start_continuous_sync(
        sc.change_feed(spark, root), lambda: load_sources(spark, root), read_table(spark, root, "catalog_snapshot"),
        dl.OutboxTransport(f"{folder}/outbox"), f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    responses = read_batches(spark, f"{folder}/sink/responses", sc.RESPONSE_SCHEMA)
    return responses.select("batch_id", "run_id", "phase", "identifier", "response_id",
                            F.get_json_object("body", "$.status_code").cast("int")
                            .alias("status_code"), "transport_error")
