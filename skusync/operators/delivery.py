"""Delivery of documents to the catalog service, as a parallel batched sink.

``deliver`` sends the JSON lines of a DataFrame through a caller-supplied
transport from the executors (``mapInArrow``): each task cuts its rows into
request batches and yields one response row per item, shaped like the
service's response log (so the same parsing, failure and reconciliation
operators read both). A batch that fails in transport yields one row per
item with the error text instead of a body; nothing escapes as an exception,
so the other batches and the second phase still run.

Spark may run a task again after a failure, so delivery is at least once.
Create-or-patch requests are idempotent, and the caller writes each phase's
responses to storage before starting the next phase.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.sources.commits import ResponseNumbers

SINK_SCHEMA = ("phase string, partition_id int, batch_no int, line_no int, identifier string, "
               "received_at timestamp_ntz, body string, transport_error string")
SINK_TYPES = pa.schema({"phase": pa.string(), "partition_id": pa.int32(), "batch_no": pa.int32(), "line_no": pa.int32(),
                        "identifier": pa.string(), "received_at": pa.timestamp("us"), "body": pa.string(), "transport_error": pa.string()})


class Transport(Protocol):
    """Sends one batch of JSON lines; returns one JSON response body per line."""

    def send(self, phase: str, lines: Sequence[str], batch_key: str) -> Sequence[str]:
        ...


class TableTransport(Protocol):
    """Takes all lines of a phase as one table, like a service with a bulk import.

    Returns one answer per line with the columns that ``deliver`` returns.
    """

    def send_table(self, lines: DataFrame, phase: str, run_id: int) -> DataFrame:
        ...


class OutboxTransport:
    """Stages each request batch as a JSON Lines file for another system to send.

    Files are named by phase, task partition and batch, so a retried task
    overwrites its own files instead of adding copies. Every line is
    acknowledged with status 202 (accepted for delivery). ``root`` is any
    folder pyarrow can write (local, HDFS, S3, GCS).
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def send(self, phase: str, lines: Sequence[str], batch_key: str) -> Sequence[str]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.root)
        folder = f"{base}/{phase}"
        filesystem.create_dir(folder, recursive=True)
        with filesystem.open_output_stream(f"{folder}/{batch_key}.jsonl") as out:
            out.write(("\n".join(lines) + "\n").encode("utf-8"))
        answers = []
        for i, line in enumerate(lines, start=1):
            ident = json.loads(line).get("identifier")
            answers.append(json.dumps({"line": i, "identifier": ident, "status_code": 202}))
        return answers


class HttpTransport:
    """PATCHes a batch of JSON lines to a bulk create-or-update endpoint.

    The endpoint answers with one JSON object per line, in request order
    (``{"line": n, "identifier": ..., "status_code": ...}``).
    """

    def __init__(self, url: str, token: str, timeout: float = 60.0,
                 content_type: str = "application/json"):
        self.url, self.token, self.timeout, self.content_type = url, token, timeout, content_type

    def send(self, phase: str, lines: Sequence[str], batch_key: str) -> Sequence[str]:
        import urllib.request

        request = urllib.request.Request(
            self.url, data=("\n".join(lines)).encode("utf-8"), method="PATCH",
            headers={"Authorization": f"Bearer {self.token}", "Content-Type": self.content_type})
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            text = response.read().decode("utf-8")
        return [t for t in text.splitlines() if t.strip()]


def _batches(tables: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple[str, str]]]:
    """Request batches of ``size`` lines. Only one batch at a time is turned into Python strings."""
    buf: list[tuple[str, str]] = []
    for table in tables:
        at = 0
        while at < table.num_rows:
            part = table.slice(at, size - len(buf))
            buf.extend(zip(part.column("identifier").to_pylist(), part.column("line").to_pylist()))
            at += part.num_rows
            if len(buf) >= size:
                yield buf
                buf = []
    if buf:
        yield buf


def _send_partition(phase: str, transport: Transport, batch_size: int):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx is not None else 0
        for batch_no, batch in enumerate(_batches(tables, batch_size)):
            idents = [i for i, _ in batch]
            lines = [line for _, line in batch]
            key = f"part-{pid:05d}-batch-{batch_no:06d}"
            error = None
            try:
                bodies = list(transport.send(phase, lines, key))
                if len(bodies) != len(lines):
                    raise ValueError(f"{len(bodies)} responses for {len(lines)} lines")
            except Exception as exc:  # a failed batch becomes dead letters, not a failed job
                bodies = [None] * len(lines)
                error = f"{type(exc).__name__}: {exc}"
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield pa.RecordBatch.from_pydict({
                "phase": [phase] * len(lines), "partition_id": [pid] * len(lines), "batch_no": [batch_no] * len(lines),
                "line_no": list(range(1, len(lines) + 1)), "identifier": idents,
                "received_at": [now] * len(lines), "body": bodies,
                "transport_error": [error] * len(lines),
            }, schema=SINK_TYPES)
    return run


def _ship_by_value(obj) -> None:
    """Pickle this module (and a transport's module) by value for the Python workers.

    The sink's code then reaches executors with the task itself, so they
    need no installed copy of this package.
    """
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    module = sys.modules.get(type(obj).__module__)
    if module is not None and module.__name__ not in ("builtins", "__main__"):
        cloudpickle.register_pickle_by_value(module)


def deliver(lines: DataFrame, phase: str, transport: Transport | TableTransport, run_id: int,
            batch_size: int = 100, parallelism: int | None = None) -> DataFrame:
    """Send ``lines(identifier, line)``; one answer per line, which ``number_answers`` turns into response records.

    ``parallelism`` caps concurrent requests by repartitioning the documents
    (by identifier, so a rerun regroups them the same way). Each answer keeps the identifier of
    the line that was sent, whether or not the service names it.
    """
    if hasattr(transport, "send_table"):
        return transport.send_table(lines, phase, run_id)
    _ship_by_value(transport)
    docs = lines.select("identifier", "line")
    if parallelism is not None:
        docs = docs.repartition(parallelism, "identifier")
    sent = docs.mapInArrow(_send_partition(phase, transport, batch_size), SINK_SCHEMA)
    return sent.select(
        "partition_id", (F.col("batch_no").cast("bigint") * batch_size + F.col("line_no") - 1).alias("place"),
        F.lit(run_id).cast("bigint").alias("run_id"), "phase", "batch_no",
        "received_at", "body", "transport_error", "identifier")


def number_answers(answers: DataFrame, numbers: ResponseNumbers) -> DataFrame:
    """Give each stored answer a response_id of its own, without gaps. Only line counts per task reach the driver."""
    counts = answers.groupBy("partition_id").agg((F.max("place") + 1).alias("n")).orderBy("partition_id").collect()
    first = numbers.take(sum(r["n"] for r in counts))
    offsets = []
    for r in counts:
        offsets.append((r["partition_id"], first))
        first += r["n"]
    offsets = answers.sparkSession.createDataFrame(offsets, "partition_id int, first bigint")
    return answers.join(offsets, "partition_id").select(
        (F.col("first") + F.col("place")).alias("response_id"), "run_id", "phase", "partition_id", "batch_no",
        "received_at", "body", "transport_error", "identifier")


def product_lines(documents: DataFrame) -> DataFrame:
    """(identifier, line) JSON lines of product documents (identifier, enabled, values_json)."""
    from skusync.operators.documents import document_text

    return documents.select("identifier", document_text().alias("line"))


def association_lines(documents: DataFrame) -> DataFrame:
    """(identifier, line) JSON lines of association documents."""
    from skusync.operators.documents import association_text

    return documents.select("identifier", association_text(documents).alias("line"))
