"""The scheduled sync: extract, diff, shape, deliver, reconcile, alert, commit.

Order of effects:

1. The catalog is materialised once (written to the run folder), so the
   rows diffed, sent and committed are the same rows.
2. Source text that is not valid UTF-8, found in the same pass, quarantines
   the run before anything is sent.
3. An empty delta sends nothing; the snapshot still advances. Items that left the
   catalog are skipped, disabled or sent once more, as ``on_delete`` says.
4. All product documents are sent, and their responses written, before any
   association document is sent; associations are sent even when the
   product phase failed.
5. Dead letters, the error report (only when it has rows) and alerts are
   written from the stored responses.
6. The snapshot is committed last, and held when a phase failed in
   transport, so the next run sends the same delta again.

With ``retries``, every item stays open until all its documents were accepted: the snapshot is committed
with its previous rows, and lists it, so the next run sends it again and all others are done. A run over
the catalog that was committed last looks at open items only, as nothing else can differ.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.operators import changes as ch
from skusync.operators import delivery as dl
from skusync.operators import documents as docs
from skusync.operators import responses as rs
from skusync.plans.extraction import store_catalog
from skusync.sources.commits import ResponseNumbers
from skusync.sources.snapshots import (
    Snapshot, latest_snapshot, open_keys, read_open_rows, read_row_sets, register_snapshot, snapshot_rows, write_open_rows,
    write_row_sets,
)
from skusync.sources.tables import CatalogSources
from skusync.spec import CATALOG_COLUMNS, KEY, PRODUCT_ATTRIBUTES


@dataclass
class SyncSettings:
    run_id: int
    run_date: dt.date
    batch_size: int = 100
    parallelism: int | None = None
    base_url: str = docs.DEFAULT_STORE_URL
    attributes: tuple = PRODUCT_ATTRIBUTES
    validate_text: bool = True
    on_delete: str = "skip"
    retries: bool = False


@dataclass
class SyncResult:
    n_catalog_rows: int = 0
    n_insert: int = 0
    n_update: int = 0
    n_delete: int = 0
    n_product_documents: int = 0
    n_association_documents: int = 0
    n_retried: int = 0
    n_open: int = 0
    transport_failed: bool = False
    snapshot_version: int | None = None
    outputs: dict[str, str] = field(default_factory=dict)

    SUMMARY_SCHEMA = ("n_catalog_rows bigint, n_insert bigint, n_update bigint, "
                      "n_delete bigint, n_product_documents bigint, "
                      "n_association_documents bigint")

    def summary(self, spark: SparkSession) -> DataFrame:
        row = (self.n_catalog_rows, self.n_insert, self.n_update, self.n_delete,
               self.n_product_documents, self.n_association_documents)
        return spark.createDataFrame([row], self.SUMMARY_SCHEMA)


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def send_phase(lines: DataFrame, phase: str, transport, settings: SyncSettings, numbers: ResponseNumbers, folder: str) -> DataFrame:
    """Send one phase and store its response records, each with a number of its own."""
    sent = dl.deliver(lines, phase, transport, settings.run_id, settings.batch_size, settings.parallelism)
    answers = _write(sent, f"{folder}/answers_{phase}")
    return _write(dl.number_answers(answers, numbers), f"{folder}/responses_{phase}")


def send_phases(product_docs: DataFrame, association_docs: DataFrame, transport,
                settings: SyncSettings, numbers: ResponseNumbers, folder: str) -> DataFrame:
    """Products first, then associations; each phase's responses are stored before the next."""
    prod = send_phase(dl.product_lines(product_docs), rs.PRODUCTS, transport, settings, numbers, folder)
    assoc = send_phase(dl.association_lines(association_docs), rs.ASSOCIATIONS, transport, settings, numbers, folder)
    return prod.unionByName(assoc)


def report_run(responses: DataFrame, runs: DataFrame, routes: DataFrame,
               folder: str) -> dict[str, DataFrame]:
    """Dead letters, the error report (when not empty) and alerts of stored responses."""
    parsed = rs.parse_responses(responses.select(
        "response_id", "run_id", "phase", "batch_no", "received_at", "body", "transport_error", "identifier"))
    dead = rs.dead_letters(parsed)
    dead_path = f"{folder}/dead_letters"
    # The CSV files and the alerts come from the same stored rows.
    report = _write(rs.reconcile_errors(rs.failed_responses(parsed)), f"{folder}/error_rows")
    report_path = f"{folder}/error_report"
    out = {}
    if not dead.isEmpty():
        # Dead letters keep the identifier of each unsent item for a resend.
        dead_rows = responses.where(F.col("transport_error").isNotNull())
        out["dead_letters"] = _write(dead_rows, dead_path, "run_id")
    if write_error_report(report, report_path):
        out["error_report"] = report
    alerts = rs.build_alerts(parsed, report, runs, routes,
                             {"product_transport": dead_path,
                              "association_transport": dead_path,
                              "validation": report_path})
    out["alerts"] = _write(alerts, f"{folder}/alerts")
    return out


#: Texts come back as they were: with spaces at their ends, line breaks and quotes.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_error_report(report: DataFrame, path: str, by_run: bool = True) -> bool:
    """CSV files with a header, in a folder per run; nothing is written for an empty report.

    Nulls are empty fields, and empty texts are quoted.
    """
    if report.isEmpty():
        return False
    writer = report.write.mode("errorifexists").options(**CSV_OPTIONS)
    (writer.partitionBy("run_id") if by_run else writer).csv(path)
    return True


def read_error_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """An error report with its texts, empty texts and nulls as written."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, nullValue="\0", emptyValue="").csv(path)


def commit_accepted(spark: SparkSession, state_root: str, catalog_path: str, rows: DataFrame, previous: DataFrame,
                    open_items: DataFrame, folder: str, note: str, after: int, row_sets: str) -> int:
    """Commit the catalog with the previous rows of items that are still open, and the list of them.

    ``rows`` are the catalog's rows that were sent. Only rows of open items are written.
    """
    open_path, open_rows = f"{folder}/open_items", None
    if not open_items.isEmpty():
        keys = open_items.select(F.col("identifier").alias(KEY))
        open_rows = write_open_rows(rows.join(keys, KEY, "left_semi"), previous.join(keys, KEY, "left_semi"), f"{folder}/open_rows")
    return register_snapshot(spark, state_root, catalog_path, note, after, open_path, row_sets, open_rows)


def changes_since(spark: SparkSession, latest: Snapshot | None, previous: DataFrame, row_sets: str) -> DataFrame:
    """What differs between a catalog, given by its stored row sets, and the snapshot committed last, whose rows are ``previous``."""
    current = read_row_sets(spark, row_sets)
    if latest is None or latest.row_sets is None:
        return ch.compare_row_sets(current, ch.row_sets(previous))
    # The last run left its catalog's row sets in buckets, so of the old catalog only these few columns are read.
    stored = read_row_sets(spark, latest.row_sets)
    if latest.open_rows is None:
        return ch.compare_row_sets(current, stored)
    keys = open_keys(spark, latest)
    kept = ch.row_sets(read_open_rows(spark, latest, previous.schema)[1])
    return ch.compare_row_sets(current.join(keys, KEY, "left_anti"), stored.join(keys, KEY, "left_anti")).unionByName(
        ch.compare_row_sets(current.join(keys, KEY, "left_semi"), kept))


def sync_catalog(sources: CatalogSources, state_root: str, transport, routes: DataFrame | None,
                 settings: SyncSettings, folder: str, failed: DataFrame | None = None) -> SyncResult:
    """Run one sync end to end and return its counts; see ``sync_stored_catalog``."""
    store_catalog(sources, f"{folder}/catalog", f"{folder}/quarantine" if settings.validate_text else None)
    return sync_stored_catalog(sources.erp_item.sparkSession, f"{folder}/catalog", state_root, transport, routes, settings, folder, failed)


def sync_stored_catalog(spark: SparkSession, catalog_path: str, state_root: str, transport, routes: DataFrame | None,
                        settings: SyncSettings, folder: str, failed: DataFrame | None = None) -> SyncResult:
    """Compare a stored catalog with the last snapshot, send what changed, report and commit.

    With ``settings.retries``, items that the last run left open are sent too. Where no run with retries has committed
    yet, ``failed`` (identifier) lists them. ``{folder}/rows`` holds the catalog rows sent, with the reason.
    Without ``routes``, no reports and alerts are written.
    """
    result = SyncResult()
    catalog = spark.read.parquet(catalog_path)
    latest = latest_snapshot(spark, state_root)
    result.n_catalog_rows = catalog.count()
    if latest and latest.path == catalog_path and latest.row_sets and latest.open_items:
        # This very catalog was committed last, so it differs from the snapshot in open items only.
        row_sets = latest.row_sets
        catalog, previous = read_open_rows(spark, latest, catalog.schema)
        changes = ch.detect_changes(catalog, previous)
    else:
        previous = snapshot_rows(spark, latest, catalog.schema)
        row_sets = write_row_sets(ch.row_sets(catalog), folder)
        changes = changes_since(spark, latest, previous, row_sets)
    changes = _write(changes, f"{folder}/changes")
    counts = {r["change_type"]: r["n"] for r in
              changes.groupBy("change_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    result.n_insert = counts.get(ch.INSERT, 0)
    result.n_update = counts.get(ch.UPDATE, 0)
    result.n_delete = counts.get(ch.DELETE, 0)

    reasons = changes.where(F.col("change_type") != ch.DELETE).select(KEY, F.lit("changed").alias("reason"))
    if settings.retries:
        if latest and latest.open_items:
            failed = spark.read.parquet(latest.open_items)
        if failed is not None:
            retried = failed.select(F.col("identifier").alias(KEY)).distinct().join(reasons, KEY, "left_anti")
            reasons = reasons.unionByName(retried.withColumn("reason", F.lit("retry")))
    # Both phases send the same stored rows.
    rows = _write(catalog.join(reasons, KEY).distinct(), f"{folder}/rows")
    result.n_retried = rows.where("reason = 'retry'").select(KEY).distinct().count() if settings.retries else 0
    open_items = spark.createDataFrame([], "identifier string")
    if result.n_insert + result.n_update + result.n_retried > 0 or settings.on_delete != "skip" and result.n_delete > 0:
        product_docs = docs.product_documents(rows, settings.attributes, settings.base_url)
        if settings.on_delete != "skip":
            product_docs = product_docs.unionByName(docs.removed_documents(
                changes, ch.conform_columns(previous, CATALOG_COLUMNS, like=catalog), settings.on_delete, settings.attributes, settings.base_url))
        responses = send_phases(product_docs, docs.association_documents(rows), transport, settings,
                                ResponseNumbers(spark, state_root), folder)
        sent = {r["phase"]: r["n"] for r in
                responses.groupBy("phase").agg(F.count(F.lit(1)).alias("n")).collect()}
        result.n_product_documents = sent.get(rs.PRODUCTS, 0)
        result.n_association_documents = sent.get(rs.ASSOCIATIONS, 0)
        open_items = rs.open_items(responses)
        if routes is not None:
            runs = spark.createDataFrame([(settings.run_id, settings.run_date)],
                                         "run_id bigint, run_date date")
            reports = report_run(responses, runs, routes, folder)
            result.outputs.update({k: folder for k in reports})
        result.transport_failed = not responses.where("transport_error IS NOT NULL").isEmpty()

    note, after = f"run {settings.run_id}", latest.version if latest else 0
    if settings.retries:
        open_items = _write(open_items, f"{folder}/open_items")
        result.n_open = open_items.count()
        result.snapshot_version = commit_accepted(spark, state_root, catalog_path, rows.drop("reason"), previous, open_items, folder,
                                                  note, after, row_sets)
    elif not result.transport_failed:
        # The catalog is stored already; committing names it, without another copy.
        result.snapshot_version = register_snapshot(spark, state_root, catalog_path, note, after, row_sets=row_sets)
    return result


def sync_until_accepted(spark: SparkSession, catalog_path: str, state_root: str, transport, settings: SyncSettings,
                        folder: str, most_runs: int = 100) -> DataFrame:
    """Sync a stored catalog again and again until a run has nothing to send, and tell how that went for each item.

    Runs are numbered on from ``settings.run_id``; each keeps its answers in a folder of its own. If the service still
    rejects items after ``most_runs``, they stay open. Returns identifier, change_type, n_runs that sent the item, and
    in how many of them its product and its association documents were rejected.
    """
    settings = replace(settings, retries=True)
    folders: list[str] = []
    while len(folders) < most_runs:
        folders.append(f"{folder}/run-{len(folders):04d}")
        result = sync_stored_catalog(spark, catalog_path, state_root, transport, None, settings, folders[-1])
        if not result.n_product_documents + result.n_association_documents:
            break
        settings = replace(settings, run_id=settings.run_id + 1)
    paths = [f"{f}/responses_{phase}" for f in folders[:-1] for phase in (rs.PRODUCTS, rs.ASSOCIATIONS)]
    changes = spark.read.parquet(f"{folders[0]}/changes").where(F.col("change_type") != ch.DELETE)
    if not paths:
        return changes.select(F.col(KEY).alias("identifier"), "change_type", *[F.lit(0).alias(c) for c in (
            "n_runs", "n_product_rejections", "n_association_rejections")])

    def rejections(phase: str):
        runs = F.count_distinct(F.when(~F.col("accepted") & (F.col("phase") == phase), F.col("run_id")))
        return runs.cast("int")

    history = rs.answers(spark.read.parquet(*paths)).groupBy("identifier").agg(
        F.count_distinct("run_id").cast("int").alias("n_runs"), rejections(rs.PRODUCTS).alias("n_product_rejections"),
        rejections(rs.ASSOCIATIONS).alias("n_association_rejections"))
    return changes.select(F.col(KEY).alias("identifier"), "change_type").join(history, "identifier")
