"""Source tables: Parquet folders for the ERP, content, response and run tables.

Each table is read lazily; filters and column selections made later reach the
Parquet scan. ``read_jdbc`` reads the same tables straight from a database,
split into parallel range queries on a numeric column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.spec import TABLE_SCHEMAS

SOURCE_TABLES = (
    "erp_item", "item_vendor", "item_warehouse", "product_line",
    "content_general", "content_google", "product_info",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet`` (a file or a folder).

    Known tables are read with their declared schema.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of one table (a single file, or all in its folder) as a stream, new ones as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern, the path may be a file or a folder; a plain one must be a folder.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What micro-batches wrote to ``path/batch_id=N``, those ahead of ``before`` only; empty at first."""
    schema = f"{schema}, batch_id bigint"
    try:
        written = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return written if before is None else written.where(F.col("batch_id") < before)


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a database table or ``(SELECT ...) t`` subquery over JDBC.

    With a partition column and bounds the read is split into parallel range
    queries; filters on the result are pushed into each query's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


@dataclass(frozen=True)
class CatalogSources:
    """The seven source tables that make up the catalog."""

    erp_item: DataFrame
    item_vendor: DataFrame
    item_warehouse: DataFrame
    product_line: DataFrame
    content_general: DataFrame
    content_google: DataFrame
    product_info: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_TABLES}


def load_sources(spark: SparkSession, root: str) -> CatalogSources:
    """Read the seven catalog source tables from one folder."""
    return CatalogSources(**{name: read_table(spark, root, name) for name in SOURCE_TABLES})
