"""Versioned catalog snapshots.

Each sync writes the whole catalog as a new Parquet version folder and only
then adds the version to a small commit log. Readers take the latest
committed version, so a run that dies half-way through a write leaves the
previous snapshot in force, and nothing is ever overwritten in place. Of two
runs that commit the same version, one wins.

Items that the service hasn't accepted yet keep their previous rows. Only these
few rows are written beside the catalog, and stand in for its own when it is read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from skusync.sources.commits import claim, entries
from skusync.spec import CATALOG_COLUMNS, KEY

_LOG_SCHEMA = "version bigint, path string, committed_at string, note string, open_items string, row_sets string, open_rows string"
_KEPT = "_kept"
_ROW_SETS_SCHEMA = f"{KEY} STRING, n_rows BIGINT, digest_0 BIGINT, digest_1 BIGINT, digest_2 BIGINT, digest_3 BIGINT"


class SnapshotConflict(RuntimeError):
    """Another run has committed a snapshot since this one read the last."""


class Snapshot(NamedTuple):
    """A committed catalog: its folder, the items that the service hasn't accepted yet, its row sets, and rows of open items.

    ``open_rows`` holds both the catalog's rows of open items and those that the snapshot keeps for them.
    """

    version: int
    path: str
    open_items: str | None = None
    row_sets: str | None = None
    open_rows: str | None = None


def latest_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """The newest committed snapshot, or None before the first."""
    log = entries(spark, f"{root.rstrip('/')}/_commits", _LOG_SCHEMA)
    row = None if log is None else log.where("version IS NOT NULL").orderBy(F.col("version").desc()).first()
    return None if row is None else Snapshot(int(row["version"]), *[row[c] for c in Snapshot._fields[1:]])


def latest_snapshot_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, path of the catalog) of the newest committed snapshot, or None before the first.

    ``read_snapshot`` gives its rows, with the previous ones of open items.
    """
    latest = latest_snapshot(spark, root)
    return None if latest is None else (latest.version, latest.path)


def read_snapshot(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The latest committed snapshot; an empty DataFrame when there is none.

    A missing snapshot is a first run, not an error: every item is then an insert.
    """
    return snapshot_rows(spark, latest_snapshot(spark, root), schema)


def snapshot_rows(spark: SparkSession, snapshot: Snapshot | None, schema: StructType) -> DataFrame:
    """The rows of a snapshot: its catalog's, but for open items those that it keeps."""
    if snapshot is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(snapshot.path)
    if snapshot.open_rows is None:
        return rows
    return rows.join(open_keys(spark, snapshot), KEY, "left_anti").unionByName(read_open_rows(spark, snapshot, schema)[1])


def open_keys(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """The keys of a snapshot's open items."""
    return spark.read.parquet(snapshot.open_items).select(F.col("identifier").alias(KEY))


def write_open_rows(current: DataFrame, previous: DataFrame, path: str) -> str:
    """Store the rows of open items: the catalog's, and those that the snapshot keeps for them."""
    current.withColumn(_KEPT, F.lit(False)).unionByName(previous.withColumn(_KEPT, F.lit(True))).write.parquet(path)
    return path


def read_open_rows(spark: SparkSession, snapshot: Snapshot, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of a snapshot's open items: the catalog's, and those that the snapshot keeps for them."""
    if snapshot.open_rows is None:
        return spark.createDataFrame([], schema), spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField(_KEPT, BooleanType())])).parquet(snapshot.open_rows)
    return rows.where(~F.col(_KEPT)).drop(_KEPT), rows.where(_KEPT).drop(_KEPT)


def _buckets_table(path: str) -> tuple[str, int]:
    """The name of a folder's table, and its number of buckets, which stands at the end of the folder's name."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name, int(name.rsplit("_", 1)[-1])


def write_row_sets(row_sets: DataFrame, folder: str) -> str:
    """Store what ``changes.row_sets`` gives for a catalog, in buckets by item; returns the path.

    There are as many buckets as shuffles have partitions, so comparing them with new ones moves only the new.
    """
    buckets = int(row_sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = f"{folder.rstrip('/')}/row_sets_{uuid.uuid4().hex}_{buckets}"
    (row_sets.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY).option("path", path)
     .saveAsTable(_buckets_table(path)[0]))
    return path


def read_row_sets(spark: SparkSession, path: str) -> DataFrame:
    """Row sets of an earlier run, as a bucketed table of this session."""
    name, buckets = _buckets_table(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ROW_SETS_SCHEMA}) USING parquet "
              f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def register_snapshot(spark: SparkSession, root: str, path: str, note: str = "", after: int | None = None,
                      open_items: str | None = None, row_sets: str | None = None, open_rows: str | None = None) -> int:
    """Commit an existing catalog folder as the next version, without copying it; returns the version.

    ``after`` is the version that the run started from (0 for none), by default the latest. Of two runs that started
    from the same version, one commits and the other gets a SnapshotConflict.
    """
    if after is None:
        latest = latest_snapshot(spark, root)
        after = latest.version if latest else 0
    entry = {"version": after + 1, "path": path, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), "note": note,
             "open_items": open_items, "row_sets": row_sets, "open_rows": open_rows}
    if not claim(spark, f"{root.rstrip('/')}/_commits/{after + 1:010d}.json", entry):
        raise SnapshotConflict(f"version {after + 1} of {root} was committed by another run")
    return after + 1


def write_snapshot(catalog: DataFrame, root: str, note: str = "", after: int | None = None) -> int:
    """Write the catalog as the next version and commit it like ``register_snapshot``."""
    # Each attempt has a folder of its own, so what a dead one left behind is in nobody's way.
    path = f"{root.rstrip('/')}/catalog-{uuid.uuid4().hex}"
    cols = [c for c in CATALOG_COLUMNS if c in catalog.columns] or catalog.columns
    catalog.select(*cols).write.mode("errorifexists").parquet(path)
    return register_snapshot(catalog.sparkSession, root, path, note, after)
