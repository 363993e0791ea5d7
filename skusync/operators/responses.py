"""Responses of the catalog service: parsing, failures, reports, dead letters, alerts.

A response record is one distinct ``response_id`` (the ingest may repeat a
record; repeated rows are identical copies). Bodies are parsed once into a
variant, and each field is kept only when it has the JSON type the report
expects, so a string "422" or a decimal 422.0 never passes as a status code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skusync.functions import scalars as S

PRODUCTS, ASSOCIATIONS = "products", "associations"

PARSED_COLUMNS = [
    "response_id", "run_id", "phase", "batch_no", "received_at", "identifier",
    "status_code", "message", "raw", "transport_error", "parsed",
]
PARSED_SCHEMA = ("response_id bigint, run_id bigint, phase string, batch_no int, received_at timestamp_ntz, "
                 "identifier string, status_code int, message string, raw string, transport_error string, parsed boolean")


def _field(variant_col: str, name: str, kind: str) -> Column:
    """A top-level field of the parsed body, null unless it has the JSON type ``kind``."""
    sub = f"{variant_col}:{name}" if name.isidentifier() else f"{variant_col}['{name}']"
    if kind == "string":
        return F.expr(f"CASE WHEN schema_of_variant({sub}) = 'STRING' "
                      f"THEN variant_get({sub}, '$', 'string') END")
    if kind == "int":
        return F.expr(f"CASE WHEN schema_of_variant({sub}) = 'BIGINT' "
                      f"THEN try_variant_get({sub}, '$', 'int') END")
    raise ValueError(kind)


def parse_responses(raw: DataFrame, keep: Column | str | None = None) -> DataFrame:
    """Typed response table keeping the raw text, one row per response_id.

    ``keep`` selects records before copies are removed, so its conditions on stored
    columns reach the scan and only what is wanted is shuffled. Copies are identical,
    so this changes no result.

    ``parsed`` is true exactly when the body is a JSON object; ``json_valid``
    (kept for counting) is true when the body is any valid JSON value.
    ``errors`` holds the parsed ``errors`` array elements as (property, message).
    """
    parsed = parse_bodies(raw)
    if keep is not None:
        parsed = parsed.where(keep)
    return parsed.dropDuplicates(["response_id"])


def parse_bodies(records: DataFrame) -> DataFrame:
    """``parse_responses`` without the de-duplication (for already distinct records).

    The JSON parser stops after the first value, so text behind it is found by parsing the
    body inside an array and an object too. An object that repeats a key is valid.

    Records of an own delivery have an ``identifier``: the item of the line that was sent. It counts, whatever
    item the body names.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.expr("CASE WHEN try_parse_json(concat('[', body, ']')) IS NOT NULL "
                  "AND try_parse_json(concat('{\"v\":', body, '}')) IS NOT NULL THEN try_parse_json(body) END")
    # An exploded value is computed once. A projected one would be parsed anew in each condition that reads it.
    recs = records.select("*", F.explode(F.array(body)).alias("_v"))
    is_object = F.expr("coalesce(startswith(schema_of_variant(_v), 'OBJECT'), false)")
    errors = F.expr(
        "CASE WHEN startswith(schema_of_variant(_v:errors), 'ARRAY') THEN "
        "transform(cast(_v:errors AS ARRAY<VARIANT>), e -> named_struct("
        "'property', CASE WHEN schema_of_variant(e:property) = 'STRING' "
        "THEN variant_get(e:property, '$', 'string') END, "
        "'message', CASE WHEN schema_of_variant(e:message) = 'STRING' "
        "THEN variant_get(e:message, '$', 'string') END)) END")
    named = F.when(is_object, _field("_v", "identifier", "string"))
    return recs.select(
        "response_id", "run_id", "phase", "batch_no", "received_at",
        (F.coalesce("identifier", named) if "identifier" in records.columns else named).alias("identifier"),
        F.when(is_object, _field("_v", "status_code", "int")).alias("status_code"),
        F.when(is_object, _field("_v", "message", "string")).alias("message"),
        F.col("body").alias("raw"), "transport_error",
        is_object.alias("parsed"),
        F.col("_v").isNotNull().alias("json_valid"),
        F.when(is_object, errors).alias("errors"))


def parsed_view(parsed: DataFrame) -> DataFrame:
    """The public columns of the parsed table."""
    return parsed.select(*PARSED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Records whose body is null or not a JSON object."""
    return parsed.where(~F.col("parsed"))


def not_2xx(status: str = "status_code") -> Column:
    """A failed response: a status below 200 or above 299. Null is not a failure."""
    return F.expr(S.not_2xx(S.ident(status)))


def failed_responses(parsed: DataFrame) -> DataFrame:
    """Records whose status is below 200 or above 299 (a null status is not a failure)."""
    return parsed.where(not_2xx())


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Records that failed in transport, one per response_id."""
    return parsed.where(F.col("transport_error").isNotNull()).select(
        "response_id", "run_id", "phase", "batch_no", "received_at", "transport_error")


def reconcile_errors(failed: DataFrame) -> DataFrame:
    """Per run, failed product and association responses side by side.

    A full outer join on (run_id, identifier): one row per matching pair and
    one per unmatched record. Null identifiers never match; they are kept out of the
    join, where all of a run's would meet in one task.
    """
    named, unnamed = failed.where("identifier IS NOT NULL"), failed.where("identifier IS NULL")
    status = {PRODUCTS: "data", ASSOCIATIONS: "associations"}
    alone = unnamed.where(F.col("phase").isin(*status)).select("run_id", "identifier", *[
        F.when(F.col("phase") == phase, F.col(column)).alias(f"{column}_{name}_sync_error")
        for phase, name in status.items() for column in ("status_code", "message")])
    failed = named
    prod = failed.where(F.col("phase") == PRODUCTS).select(
        F.col("run_id").alias("_pr"), F.col("identifier").alias("_pi"),
        F.col("status_code").alias("status_code_data_sync_error"),
        F.col("message").alias("message_data_sync_error"))
    assoc = failed.where(F.col("phase") == ASSOCIATIONS).select(
        F.col("run_id").alias("_ar"), F.col("identifier").alias("_ai"),
        F.col("status_code").alias("status_code_associations_sync_error"),
        F.col("message").alias("message_associations_sync_error"))
    joined = prod.join(assoc, (F.col("_pr") == F.col("_ar")) & (F.col("_pi") == F.col("_ai")),
                       "full")
    return joined.select(
        F.coalesce("_pr", "_ar").alias("run_id"),
        F.coalesce("_pi", "_ai").alias("identifier"),
        "status_code_data_sync_error", "message_data_sync_error",
        "status_code_associations_sync_error", "message_associations_sync_error").unionByName(alone)


REPORT_COLUMNS = [
    "identifier", "status_code_data_sync_error", "message_data_sync_error",
    "status_code_associations_sync_error", "message_associations_sync_error",
]


def run_counts(parsed: DataFrame, runs: DataFrame, report: DataFrame) -> DataFrame:
    """Per run of ``runs``: records, failures, transport errors, unparsed bodies, report rows."""
    phase = F.col("phase")
    failed = not_2xx()
    per_run = parsed.groupBy("run_id").agg(
        F.count_if(phase == PRODUCTS).alias("n_product_records"),
        F.count_if(phase == ASSOCIATIONS).alias("n_association_records"),
        F.count_if((phase == PRODUCTS) & failed).alias("n_product_failed"),
        F.count_if((phase == ASSOCIATIONS) & failed).alias("n_association_failed"),
        F.count_if(F.col("transport_error").isNotNull()).alias("n_transport_errors"),
        F.count_if(~F.col("json_valid")).alias("n_unparsed"))
    rep = report.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_report_rows"))
    counts = ["n_product_records", "n_association_records", "n_product_failed",
              "n_association_failed", "n_transport_errors", "n_unparsed", "n_report_rows"]
    out = runs.select("run_id").join(per_run, "run_id", "left").join(rep, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in counts])


ALERT_KINDS = ("product_transport", "association_transport", "validation")


def build_alerts(parsed: DataFrame, report: DataFrame, runs: DataFrame, routes: DataFrame,
                 attachments: dict[str, str] | None = None) -> DataFrame:
    """Up to three routed alerts per run.

    Transport alerts count a phase's records that failed in transport;
    the validation alert counts the run's error-report rows and shows the
    count in its title. A kind without a route keeps its alert, titled with its date only.
    ``attachments`` maps a kind to a path prefix; the
    run id is appended so each alert names its own file.
    """
    transport = (parsed.where(F.col("transport_error").isNotNull())
                 .groupBy("run_id", "phase").agg(F.count(F.lit(1)).alias("item_count"))
                 .select("run_id",
                         F.when(F.col("phase") == PRODUCTS, F.lit("product_transport"))
                         .when(F.col("phase") == ASSOCIATIONS, F.lit("association_transport"))
                         .alias("kind"),
                         "item_count")
                 .where(F.col("kind").isNotNull()))
    validation = (report.groupBy("run_id").agg(F.count(F.lit(1)).alias("item_count"))
                  .select("run_id", F.lit("validation").alias("kind"), "item_count"))
    counts = transport.unionByName(validation).where(F.col("item_count") > 0)
    attach = attachments or {}
    path = F.lit(None).cast("string")
    for kind, prefix in attach.items():
        path = F.when(F.col("kind") == kind,
                      F.concat(F.lit(prefix.rstrip("/") + "/run_id="),
                               F.col("run_id").cast("string"))).otherwise(path)
    # An alert without a route is still raised, with nobody assigned.
    joined = counts.join(runs.select("run_id", "run_date"), "run_id").join(routes, "kind", "left")
    joined = joined.withColumn("title_prefix", F.coalesce("title_prefix", F.lit("")))
    title = F.expr(f"CASE WHEN kind = 'validation' "
                   f"THEN {S.alert_title('title_prefix', 'run_date', 'item_count')} "
                   f"ELSE {S.alert_title('title_prefix', 'run_date')} END")
    return joined.select(
        "run_id", "kind", title.alias("title"), "description", "status", "assignees",
        "folder", path.alias("attachment_path"), F.col("item_count").cast("bigint"))


def late_responses(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Records received after their run ended, with whole minutes late (rounded down)."""
    joined = raw.select("response_id", "run_id", "phase", "received_at").join(runs.select("run_id", "ended_at"), "run_id")
    late = joined.where(F.col("received_at") > F.col("ended_at")).dropDuplicates(["response_id"])
    # An interval of stored times has no time zone, so a clock change adds nothing.
    minutes = F.expr("CAST(CAST(received_at - ended_at AS INTERVAL MINUTE) AS BIGINT)")
    return late.select("response_id", "run_id", "phase", minutes.alias("minutes_late"))


def repeat_failures(failed: DataFrame, min_runs: int = 3) -> DataFrame:
    """Identifiers whose product upserts failed in at least ``min_runs`` runs."""
    f = failed.where((F.col("phase") == PRODUCTS) & F.col("identifier").isNotNull())
    per = f.groupBy("identifier").agg(
        F.count_distinct("run_id").alias("n_failed_runs"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.max_by("status_code", F.struct("run_id", "response_id")).alias("last_status_code"))
    return per.where(F.col("n_failed_runs") >= min_runs).select(
        "identifier", F.col("n_failed_runs").cast("bigint"), "first_run_id", "last_run_id",
        F.col("last_status_code").cast("int"))


def last_status(parsed: DataFrame, *by: str) -> DataFrame:
    """Each identifier's last record with a known status (largest run, then id), per ``by`` if given."""
    known = parsed.where(F.col("status_code").isNotNull() & F.col("identifier").isNotNull())
    last = known.groupBy("identifier", *by).agg(
        F.max_by(F.struct("run_id", "status_code"), F.struct("run_id", "response_id"))
        .alias("_last"))
    return last.select("identifier", *by, F.col("_last.run_id").alias("last_run_id"),
                       F.col("_last.status_code").alias("last_status_code"))


def error_messages_by_property(failed: DataFrame) -> DataFrame:
    """Validation errors per run, phase, property and message."""
    elems = F.when(F.size(F.col("errors")) > 0, F.col("errors")).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("property"),
                         F.col("message").alias("message"))))
    exploded = failed.select("run_id", "phase", "identifier", F.inline(elems))
    return exploded.groupBy("run_id", "phase", "property", "message").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_errors"),
        F.count_distinct("identifier").cast("bigint").alias("n_items"))


def acknowledged(parsed: DataFrame, run_id: int) -> DataFrame:
    """(identifier, phase) of a run that the service accepted with a 2xx status."""
    ok = parsed.where((F.col("run_id") == run_id) & F.col("parsed")
                      & F.col("status_code").between(200, 299)
                      & F.col("identifier").isNotNull())
    return ok.select("identifier", "phase").distinct()


def answers(responses: DataFrame) -> DataFrame:
    """Each line that was sent, and whether it was accepted: run_id, phase, identifier, accepted.

    Only a status from 200 to 299 accepts it. Answers that can't be read or have no status don't.
    """
    accepted = F.col("status_code").between(200, 299) & F.col("transport_error").isNull()
    return parse_bodies(responses).select("run_id", "phase", "identifier", F.coalesce(accepted, F.lit(False)).alias("accepted"))


def open_items(responses: DataFrame) -> DataFrame:
    """Items of which the service did not accept every document: identifier."""
    return answers(responses).where("NOT accepted").select("identifier").distinct()


def failure_history(known: DataFrame, runs: DataFrame) -> DataFrame:
    """Failed items per run, with the run since which each has kept failing.

    ``known`` holds records with an identifier and a status. An item recovers in a run
    where it has such records and none failed; that ends its streak. The window covers
    one row per run of an item, so no group outgrows the number of runs.
    """
    failed = not_2xx()
    per_run = known.where(F.col("phase").isin(PRODUCTS, ASSOCIATIONS)).groupBy("identifier", "run_id").agg(
        F.max(failed & (F.col("phase") == PRODUCTS)).alias("products_failed"),
        F.max(failed & (F.col("phase") == ASSOCIATIONS)).alias("associations_failed"))
    per_run = per_run.withColumn("_failed", F.col("products_failed") | F.col("associations_failed"))
    so_far = Window.partitionBy("identifier").orderBy("run_id")
    streak = per_run.withColumn("_streak", F.count_if(~F.col("_failed")).over(so_far)).where("_failed")
    in_streak = Window.partitionBy("identifier", "_streak").orderBy("run_id")
    dates = runs.select("run_id", "run_date")
    since = dates.select(F.col("run_id").alias("failing_since_run_id"), F.col("run_date").alias("_since"))
    return (streak.withColumn("failing_since_run_id", F.min("run_id").over(in_streak))
            .withColumn("n_failed_runs", F.count("*").over(in_streak))
            .join(dates, "run_id", "left").join(since, "failing_since_run_id", "left")
            .select("run_id", "identifier", "products_failed", "associations_failed", "failing_since_run_id",
                    "n_failed_runs", F.date_diff("run_date", "_since").alias("days_failing")))
