"""Numbered entries that only one of several writers can add, and response numbers reserved through them."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession


def claim(spark: SparkSession, path: str, entry: dict) -> bool:
    """Create a JSON file, unless it exists: of several writers only one gets True.

    Local disks and HDFS create files exclusively. For an object store, its connector must do so too.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(conf)
    text = json.dumps(entry) + "\n"
    if system.getUri().getScheme() == "file":
        local = target.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x", encoding="utf-8") as out:
                out.write(text)
        except FileExistsError:
            return False
        return True
    if system.exists(target):
        return False
    try:
        out = system.create(target, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
    except Exception as exc:
        if "AlreadyExists" in str(exc):
            return False
        raise
    return True


def entries(spark: SparkSession, folder: str, schema) -> DataFrame | None:
    """All entries of a folder, None before the first."""
    try:
        return spark.read.schema(schema).json(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


class ResponseNumbers:
    """Numbers for response records that no other run, attempt or stream with the same state folder gets.

    Numbers are reserved in large ranges, one small file each, so a stream that sends for years needs few.
    Those below the first range are left to logs from elsewhere.
    """

    RANGE = 1 << 32

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark, self.folder = spark, f"{state_root.rstrip('/')}/_response_numbers"
        self.next, self.end = 0, 0

    def take(self, count: int) -> int:
        """The first of ``count`` numbers in a row."""
        while self.end - self.next < count:
            log = entries(self.spark, self.folder, "number bigint, until bigint")
            last = log.orderBy(log["number"].desc()).first() if log is not None else None
            number, first = (last["number"] + 1, last["until"]) if last else (1, self.RANGE)
            until = first + max(self.RANGE, count)
            if claim(self.spark, f"{self.folder}/{number:010d}.json", {"number": number, "until": until}):
                self.next, self.end = first, until
        self.next += count
        return self.next - count
