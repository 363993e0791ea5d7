"""Tables stored in parts by a hash of their key, so that a new version writes only the parts that change.

A version is one entry of a commit log, which names the folder of every part. Parts that a version doesn't
change stay where an earlier one wrote them. Nothing is overwritten, so readers of an older version go on
undisturbed, and of two writers that started from the same version one commits.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.sources.commits import claim, entries
from skusync.sources.snapshots import SnapshotConflict

PART = "_part"


class PartedVersion(NamedTuple):
    """A committed version: the folder of each part, None for parts without rows."""

    version: int
    folders: list[str | None]


def part_of(key: str, parts: int) -> Column:
    """The part that a row's key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def latest_parts(spark: SparkSession, root: str) -> PartedVersion | None:
    """The newest committed version, None before the first."""
    log = entries(spark, f"{root.rstrip('/')}/_commits", "version bigint, folders array<string>")
    row = None if log is None else log.where("version IS NOT NULL").orderBy(F.col("version").desc()).first()
    return None if row is None else PartedVersion(row["version"], row["folders"])


def read_parts(spark: SparkSession, version: PartedVersion, schema: str, only: list[int] | None = None) -> DataFrame:
    """The rows of all parts, or of some."""
    chosen = version.folders if only is None else [version.folders[p] for p in only]
    folders = [f for f in chosen if f]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, root: str, key: str, before: PartedVersion) -> PartedVersion:
    """Write whole parts and commit them with the unchanged ones of ``before``.

    ``rows`` are all rows of the parts that they belong to. Large parts are split over several files.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    folder = f"{root}/rows-{uuid.uuid4().hex}"
    rows.withColumn(PART, part_of(key, len(before.folders))).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
    written = [r[PART] for r in spark.read.schema(f"{PART} int").parquet(folder).distinct().collect()]
    folders = list(before.folders)
    for part in written:
        folders[part] = f"{folder}/{PART}={part}"
    version = before.version + 1
    if not claim(spark, f"{root}/_commits/{version:010d}.json", {"version": version, "folders": folders}):
        raise SnapshotConflict(f"version {version} of {root} was committed by another run")
    return PartedVersion(version, folders)
