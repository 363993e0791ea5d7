"""Jobs that deliver, write reports or commit state, over a folder of tables.

Each job writes under a fresh folder below ``spark.checkpoint.dir`` and
returns what it wrote, read back. Documents are staged through the outbox
transport, which writes each request batch as a JSON Lines file; a real
deployment passes an HTTP transport to ``sync.sync_catalog`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.operators import changes as ch
from skusync.operators import delivery as dl
from skusync.operators import documents as docs
from skusync.operators import responses as rs
from skusync.operators import target as tg
from skusync.plans import sync
from skusync.plans.catalog import CatalogRun
from skusync.plans.extraction import invalid_text
from skusync.session import run_folder
from skusync.sources.commits import ResponseNumbers
from skusync.sources.parts import PartedVersion, latest_parts, part_of, read_parts, write_parts
from skusync.sources.snapshots import latest_snapshot_version, register_snapshot
from skusync.sources.tables import load_sources, read_table
from skusync.spec import KEY

REPORT_SCHEMA = ("identifier string, status_code_data_sync_error int, "
                 "message_data_sync_error string, status_code_associations_sync_error int, "
                 "message_associations_sync_error string")


def next_run(spark: SparkSession, root: str) -> tuple[int, dt.date]:
    """The run after the last one logged in sync_runs (id and date)."""
    last = read_table(spark, root, "sync_runs").agg(
        F.max("run_id").alias("r"), F.max("run_date").alias("d")).first()
    run_id = (last["r"] or 0) + 1
    run_date = (last["d"] + dt.timedelta(days=1)) if last["d"] else dt.date.today()
    return run_id, run_date


def _last_run(spark: SparkSession, root: str) -> int:
    return read_table(spark, root, "sync_runs").agg(F.max("run_id")).first()[0]


def validate_source_text(spark: SparkSession, root: str) -> DataFrame:
    """Source cells that are not valid UTF-8, as written to the run's quarantine."""
    folder = run_folder(spark, "validate-text")
    invalid_text(load_sources(spark, root)).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def _checked_run(spark: SparkSession, root: str, folder: str) -> CatalogRun:
    """The catalog run of a folder. Storing its catalog fails if source text is invalid, so nothing is sent then."""
    return CatalogRun.from_folder(spark, root, quarantine=f"{folder}/quarantine")


def deliver_product_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Send the run's product documents in batches; one response per item."""
    folder = run_folder(spark, "deliver-products")
    run = _checked_run(spark, root, folder)
    run_id, run_date = next_run(spark, root)
    return sync.send_phase(dl.product_lines(run.product_documents()), rs.PRODUCTS, dl.OutboxTransport(f"{folder}/outbox"),
                           sync.SyncSettings(run_id=run_id, run_date=run_date), ResponseNumbers(spark, f"{folder}/state"), folder)


def deliver_association_upserts(spark: SparkSession, root: str) -> DataFrame:
    """After the product phase, send the association documents; one response per item."""
    folder = run_folder(spark, "deliver-associations")
    run = _checked_run(spark, root, folder)
    run_id, run_date = next_run(spark, root)
    run.changed_rows.write.parquet(f"{folder}/changed_rows")
    rows = spark.read.parquet(f"{folder}/changed_rows")
    responses = sync.send_phases(docs.product_documents(rows), docs.association_documents(rows),
                                 dl.OutboxTransport(f"{folder}/outbox"), sync.SyncSettings(run_id=run_id, run_date=run_date),
                                 ResponseNumbers(spark, f"{folder}/state"), folder)
    return responses.where(F.col("phase") == rs.ASSOCIATIONS)


def parse_pim_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed response records; unparsable ones are also written to a quarantine table."""
    folder = run_folder(spark, "parsed-responses")
    parsed = rs.parsed_view(rs.parse_responses(read_table(spark, root, "pim_responses")))
    parsed.write.parquet(f"{folder}/parsed")
    stored = spark.read.schema(rs.PARSED_SCHEMA).parquet(f"{folder}/parsed")
    rs.quarantined(stored).write.parquet(f"{folder}/quarantine")
    return stored


def _error_report(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    keep = rs.not_2xx() if run_id is None else rs.not_2xx() & (F.col("run_id") == run_id)
    return rs.reconcile_errors(rs.parse_responses(read_table(spark, root, "pim_responses"), keep))


def reconcile_sync_errors(spark: SparkSession, root: str) -> DataFrame:
    """The error report, written per run and read back."""
    folder = run_folder(spark, "error-report")
    _error_report(spark, root).write.partitionBy("run_id").parquet(f"{folder}/report")
    return spark.read.schema(f"run_id bigint, {REPORT_SCHEMA}").parquet(f"{folder}/report").select(
        "run_id", *rs.REPORT_COLUMNS)


def dead_letter_transport_failures(spark: SparkSession, root: str) -> DataFrame:
    """Records that failed in transport, written to their own table and read back."""
    folder = run_folder(spark, "dead-letters")
    failed = rs.parse_responses(read_table(spark, root, "pim_responses"), "transport_error IS NOT NULL")
    dead = rs.dead_letters(failed)
    dead.write.partitionBy("run_id", "phase").parquet(f"{folder}/dead_letters")
    return spark.read.schema(dead.schema).parquet(f"{folder}/dead_letters").select(dead.columns)


def raise_sync_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Routed alerts per run, with the report and dead letters they attach."""
    folder = run_folder(spark, "alerts")
    report_path, dead_path = f"{folder}/error_report", f"{folder}/dead_letters"
    _error_report(spark, root).write.parquet(f"{folder}/error_rows")
    report = spark.read.parquet(f"{folder}/error_rows")
    failed = rs.parse_responses(read_table(spark, root, "pim_responses"), "transport_error IS NOT NULL")
    sync.write_error_report(report, report_path)
    rs.dead_letters(failed).write.partitionBy("run_id").parquet(dead_path)
    alerts = rs.build_alerts(failed, report, read_table(spark, root, "sync_runs"),
                             read_table(spark, root, "alert_routes"),
                             {"product_transport": dead_path,
                              "association_transport": dead_path,
                              "validation": report_path})
    alerts.write.parquet(f"{folder}/alerts")
    return spark.read.parquet(f"{folder}/alerts")


def export_document_audit(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing product documents written as JSON Lines, read back."""
    folder = run_folder(spark, "document-audit")
    run = CatalogRun.from_folder(spark, root)
    dl.product_lines(run.product_documents()).select("line").write.text(f"{folder}/documents")
    lines = spark.read.text(f"{folder}/documents")
    return lines.select(F.get_json_object("value", "$.identifier").alias("identifier"),
                        F.col("value").alias("line"))


def export_error_report(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """A run's error report as CSV with a header (the last run by default), read back."""
    run_id = _last_run(spark, root) if run_id is None else run_id
    folder = run_folder(spark, "error-report-csv")
    path = f"{folder}/run_id={run_id}"
    _error_report(spark, root, run_id).select(*rs.REPORT_COLUMNS).write.parquet(f"{folder}/error_rows")
    if not sync.write_error_report(spark.read.parquet(f"{folder}/error_rows"), path, by_run=False):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return sync.read_error_report(spark, path, REPORT_SCHEMA)


def first_load_catalog(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """First run without a snapshot: every item is an insert; the catalog becomes the first snapshot.

    ``state_root`` is the snapshot folder that later runs read; without it a new one is made.
    """
    folder = run_folder(spark, "first-load")
    run = CatalogRun.from_folder(spark, root, with_snapshot=False)
    run.changes.write.parquet(f"{folder}/changes")
    register_snapshot(spark, state_root or f"{folder}/state", run.catalog_path, note="first load")
    return spark.read.parquet(f"{folder}/changes")


def state_folder(spark: SparkSession, root: str, state_root: str | None, folder: str) -> str:
    """The snapshot folder of earlier runs; where it has no snapshot yet, the catalog_snapshot table is the first one."""
    state = state_root or f"{folder}/state"
    if latest_snapshot_version(spark, state) is None:
        register_snapshot(spark, state, f"{root.rstrip('/')}/catalog_snapshot.parquet", note="seed")
    return state


def sync_catalog_run(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The whole scheduled sync against the stored snapshot; returns its counts.

    ``state_root`` is the snapshot folder of earlier runs. Where it has no snapshot yet, or is not
    given, the folder's catalog_snapshot table is the first one.
    """
    folder = run_folder(spark, "sync")
    run_id, run_date = next_run(spark, root)
    result = sync.sync_catalog(load_sources(spark, root), state_folder(spark, root, state_root, folder),
                               dl.OutboxTransport(f"{folder}/outbox"),
                               read_table(spark, root, "alert_routes"),
                               sync.SyncSettings(run_id=run_id, run_date=run_date),
                               f"{folder}/run")
    return result.summary(spark)


def resume_interrupted_run(spark: SparkSession, root: str, run_id: int | None = None,
                           state_root: str | None = None, transport: dl.Transport | None = None) -> DataFrame:
    """Send what a stopped run (the last one by default) left unsent, and list it per phase.

    Products go first. The snapshot is committed only when both phases got through, so a run
    that stops again can be resumed again.
    """
    run_id = _last_run(spark, root) if run_id is None else run_id
    folder = run_folder(spark, "resume")
    state = state_root or f"{folder}/state"
    run = _checked_run(spark, root, folder)
    wanted = run.changes.where(F.col("change_type") != ch.DELETE).select(
        KEY, F.explode(F.array(F.lit(rs.PRODUCTS), F.lit(rs.ASSOCIATIONS))).alias("phase"))
    acked = rs.acknowledged(rs.parse_responses(read_table(spark, root, "pim_responses"), F.col("run_id") == run_id), run_id)
    wanted.join(acked, (wanted[KEY] == acked["identifier"]) & (wanted["phase"] == acked["phase"]), "left_anti").write.parquet(
        f"{folder}/remaining")
    remaining = spark.read.parquet(f"{folder}/remaining")

    def rows(phase: str) -> DataFrame:
        return run.changed_rows.join(remaining.where(F.col("phase") == phase), KEY, "left_semi")

    responses = sync.send_phases(docs.product_documents(rows(rs.PRODUCTS)), docs.association_documents(rows(rs.ASSOCIATIONS)),
                                 transport or dl.OutboxTransport(f"{folder}/outbox"),
                                 sync.SyncSettings(run_id=run_id, run_date=dt.date.today()), ResponseNumbers(spark, state), folder)
    if responses.where("transport_error IS NOT NULL").isEmpty():
        register_snapshot(spark, state, run.catalog_path, note=f"resumed run {run_id}")
    return remaining


def apply_upserts(spark: SparkSession, root: str, target_root: str | None = None, parts: int = 64) -> DataFrame:
    """The values the service holds after this run's documents, written as a new version of the target table.

    ``target_root`` is the folder of the versions that earlier runs wrote. Where it has none yet, or is not given,
    the folder's pim_values table is merged, and the result dealt into ``parts`` by identifier. Later runs write
    only the parts that hold new values, so ``parts`` should exceed the number of items that a run changes.
    """
    folder = run_folder(spark, "target")
    target_root = target_root or f"{folder}/pim_values"
    sent = tg.sent_fields(CatalogRun.from_folder(spark, root).changed_rows)
    return merge_target(spark, target_root, sent, read_table(spark, root, "pim_values"), parts, folder)


def merge_target(spark: SparkSession, target_root: str, sent: DataFrame, first: DataFrame, parts: int, folder: str) -> DataFrame:
    """Apply sent fields to the stored target, or to ``first`` where none is stored yet; returns the new version's rows."""
    latest = latest_parts(spark, target_root)
    if latest is None:
        latest = write_parts(tg.apply_upserts(first, sent), target_root, "identifier", PartedVersion(0, [None] * parts))
        return read_parts(spark, latest, tg.SCHEMA)
    tg.new_values(read_parts(spark, latest, tg.SCHEMA), sent).write.parquet(f"{folder}/new_values")
    new = spark.read.schema(tg.SCHEMA).parquet(f"{folder}/new_values")
    changed = [r[0] for r in new.select(part_of("identifier", len(latest.folders))).distinct().collect()]
    if changed:
        latest = write_parts(tg.apply_upserts(read_parts(spark, latest, tg.SCHEMA, changed), new), target_root, "identifier", latest)
    return read_parts(spark, latest, tg.SCHEMA)


def sync_with_retries(spark: SparkSession, root: str, state_root: str | None = None,
                      transport: dl.Transport | dl.TableTransport | None = None) -> DataFrame:
    """Send changed items, and those that the service rejected earlier, and list what was sent.

    An item stays open until a run gets all its documents accepted. The state folder lists open items; before
    its first run, they are those whose last known response in the log failed in either phase.
    """
    folder = run_folder(spark, "retries")
    run_id, run_date = next_run(spark, root)
    known = rs.parse_responses(read_table(spark, root, "pim_responses"), "status_code IS NOT NULL AND identifier IS NOT NULL")
    failed = rs.last_status(known.where(F.col("phase").isin(rs.PRODUCTS, rs.ASSOCIATIONS)), "phase").where(rs.not_2xx("last_status_code"))
    sync.sync_catalog(load_sources(spark, root), state_folder(spark, root, state_root, folder), transport or dl.OutboxTransport(f"{folder}/outbox"),
                      read_table(spark, root, "alert_routes"), sync.SyncSettings(run_id=run_id, run_date=run_date, retries=True),
                      f"{folder}/run", failed)
    rows = spark.read.parquet(f"{folder}/run/rows")
    return rows.select(F.col(KEY).alias("identifier"), "reason", docs.enabled_column().alias("enabled"),
                       docs.values_json(rows).alias("values_json"), *docs.association_columns())
