"""Continuous sync: send catalog changes as the source tables change.

The feed names the items of every row that arrives in one of the seven source tables. Each
micro-batch

1. builds today's catalog rows of those items, and of items that an earlier batch failed to send;
2. compares them with what the service last accepted, else with the stored snapshot;
3. delivers the product documents, then the association documents, and stores the responses;
4. records the rows that were accepted, and the items that were not.

State is recorded after delivery, so a dead service or a lost driver costs a repeated request,
never a missing one. A batch reads only what earlier batches recorded, so it can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.operators import changes as ch
from skusync.operators import delivery as dl
from skusync.operators import documents as docs
from skusync.operators import responses as rs
from skusync.operators.extract import extract_catalog
from skusync.sources.commits import ResponseNumbers
from skusync.sources.tables import SOURCE_TABLES, CatalogSources, read_batches, stream_table
from skusync.spec import CATALOG_COLUMNS, KEY, TABLE_SCHEMAS

RESPONSE_SCHEMA = ("response_id bigint, run_id bigint, phase string, partition_id int, batch_no int, "
                   "received_at timestamp_ntz, body string, transport_error string, identifier string")
LINE = "ProductLine"
#: After so many batches, the rows accepted so far are gathered in one table with one state for each item.
COMPACT_EVERY = 50


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The item (or the product line) of every source row that arrives."""
    feeds = [stream_table(spark, root, name).select(
        F.lit(None).cast("string").alias(KEY) if name == "product_line" else F.rtrim(KEY).alias(KEY),
        F.col(LINE) if name == "product_line" else F.lit(None).cast("string").alias(LINE)) for name in SOURCE_TABLES]
    return ch.union_all(feeds)


def _of_items(sources: CatalogSources, items: DataFrame) -> CatalogSources:
    """The source rows of some items; ERP keys may end in spaces. Product lines are few and all stay."""
    keys = items.select(F.col(KEY).alias("_item"))
    return CatalogSources(**{
        name: table if name == "product_line" else table.join(keys, F.rtrim(table[KEY]) == F.col("_item"), "left_semi")
        for name, table in sources.tables().items()})


def _latest(rows: DataFrame) -> DataFrame:
    """The rows that each item has in its last batch."""
    last = rows.groupBy(KEY).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [KEY, "batch_id"], "left_semi")


def _recorded(spark: SparkSession, sink: str, before: int) -> DataFrame:
    """Accepted rows of the batches ahead of ``before``: the last compacted table and what came after it."""
    compacted, state = (read_batches(spark, f"{sink}/{table}", TABLE_SCHEMAS["catalog_snapshot"], before)
                        for table in ("compacted", "state"))
    last = compacted.agg(F.max("batch_id")).first()[0]
    if last is None:
        return state
    return compacted.where(F.col("batch_id") == last).unionByName(state.where(F.col("batch_id") > last))


def _accepted(snapshot: DataFrame, sink: str, batch_id: int, items: DataFrame) -> DataFrame:
    """Rows of ``items`` as an earlier batch last got them accepted, else as in the snapshot."""
    latest = _latest(_recorded(items.sparkSession, sink, batch_id).join(items, KEY, "left_semi")).select(*CATALOG_COLUMNS)
    older = snapshot.join(items, KEY, "left_semi").join(latest.select(KEY), KEY, "left_anti").select(*CATALOG_COLUMNS)
    return older.unionByName(latest)


def start_continuous_sync(feed: DataFrame, load: Callable[[], CatalogSources], snapshot: DataFrame,
                          transport: dl.Transport, sink: str, checkpoint: str, available_now: bool = True,
                          batch_size: int = 100):
    """Start the stream; ``load`` reads the source tables as they are when a batch runs."""
    numbers = ResponseNumbers(snapshot.sparkSession, sink)

    def sync_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession

        def store(df: DataFrame, table: str) -> DataFrame:
            path = f"{sink}/{table}/batch_id={batch_id}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        sources = load()
        lines = changed.where(F.col(LINE).isNotNull()).select(LINE).distinct()
        failed = read_batches(spark, f"{sink}/failed", f"{KEY} string", before=batch_id)
        # Each batch takes up what earlier ones left, so the last list has all that may still be open.
        last = failed.agg(F.max("batch_id")).first()[0]
        items = store(changed.select(KEY)
                      .unionByName(sources.content_general.join(lines, LINE, "left_semi").select(KEY))
                      .unionByName(failed.where(F.col("batch_id") == F.lit(last)).select(KEY))
                      .where(F.col(KEY).isNotNull()).distinct(), "items")
        current = store(extract_catalog(_of_items(sources, items)), "current")
        changes = store(ch.detect_changes(current, _accepted(snapshot, sink, batch_id, items)), "changes")
        rows = store(current.join(changes.where(F.col("change_type") != ch.DELETE), KEY).distinct(), "rows")

        def send(documents: DataFrame, phase: str) -> DataFrame:
            sent = store(dl.deliver(documents, phase, transport, batch_id, batch_size), f"answers_{phase}")
            path = f"{sink}/responses/batch_id={batch_id}/part={phase}"
            dl.number_answers(sent, numbers).write.mode("overwrite").parquet(path)
            return spark.read.schema(RESPONSE_SCHEMA).parquet(path)

        responses = send(dl.product_lines(docs.product_documents(rows)), rs.PRODUCTS)
        responses = responses.unionByName(send(dl.association_lines(docs.association_documents(rows)), rs.ASSOCIATIONS))
        open_items = store(rs.open_items(responses).select(F.col("identifier").alias(KEY)), "failed")
        store(rows.join(open_items, KEY, "left_anti").select(*CATALOG_COLUMNS), "state")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            store(_latest(_recorded(spark, sink, batch_id + 1)).select(*CATALOG_COLUMNS), "compacted")

    writer = feed.writeStream.foreachBatch(sync_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
