"""Ready-to-run jobs over a folder of source tables.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write
(exports, snapshots, streams) write under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.functions import scalars as S
from skusync.operators import changes as ch
from skusync.operators import documents as docs
from skusync.operators import extract as ex
from skusync.operators import quality as q
from skusync.operators import responses as rs
from skusync.operators import target as tg
from skusync.plans.catalog import CatalogRun
from skusync.session import run_folder
from skusync.sources.tables import load_sources, read_table
from skusync.spec import CONTENT_COLUMNS, KEY, PRICE_COLUMNS


def _erp(spark: SparkSession, root: str):
    s = load_sources(spark, root)
    return ex.trimmed_erp(s.erp_item, s.item_vendor, s.item_warehouse)


def _parsed(spark: SparkSession, root: str, keep=None) -> DataFrame:
    return rs.parse_responses(read_table(spark, root, "pim_responses"), keep)


# Extraction

def trim_erp_strings(spark: SparkSession, root: str) -> DataFrame:
    """erp_item with trailing spaces stripped from every text column."""
    return ex.trim_strings(read_table(spark, root, "erp_item"))


def items_with_vendor(spark: SparkSession, root: str) -> DataFrame:
    """ERP items with their primary vendor's row and main warehouse row."""
    item, vendor, warehouse = _erp(spark, root)
    return ex.items_with_vendor(item, vendor, warehouse)


def items_without_vendor(spark: SparkSession, root: str) -> DataFrame:
    """ERP items without a primary vendor, with their main warehouse row."""
    item, _, warehouse = _erp(spark, root)
    return ex.items_without_vendor(item, warehouse)


def items_optional_vendor(spark: SparkSession, root: str) -> DataFrame:
    """The ERP half of the catalog in one pass."""
    item, vendor, warehouse = _erp(spark, root)
    return ex.items_optional_vendor(item, vendor, warehouse)


def product_content(spark: SparkSession, root: str) -> DataFrame:
    """The content store's four tables joined into content rows."""
    s = load_sources(spark, root)
    return ex.product_content(s.content_general, s.product_line, s.content_google,
                              s.product_info)


def extract_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The 96-column catalog."""
    return ex.extract_catalog(load_sources(spark, root))


def filter_sellable_items(spark: SparkSession, root: str) -> DataFrame:
    """Keys of sellable ERP items."""
    item = ex.trim_strings(read_table(spark, root, "erp_item"))
    return ex.filter_sellable(item).select(KEY)


# Change detection

def detect_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys inserted, updated or deleted since the previous snapshot."""
    return CatalogRun.from_folder(spark, root, stored=False).changes


def price_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Prices that changed for items in both runs."""
    run = CatalogRun.from_folder(spark, root)
    return ch.price_changes(run.catalog, run.snapshot, run.changes, PRICE_COLUMNS)


def changed_attribute_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns that changed for each updated item."""
    run = CatalogRun.from_folder(spark, root)
    return ch.changed_columns(run.catalog, run.snapshot, run.changes)


def change_summary_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes per product line."""
    run = CatalogRun.from_folder(spark, root)
    return ch.change_summary_by_line(run.changes, run.catalog, run.snapshot)


# Documents

def catalog_delta_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each change with the product document sent for it."""
    return CatalogRun.from_folder(spark, root).delta_documents()


def build_product_documents(spark: SparkSession, root: str) -> DataFrame:
    """Product documents of inserted and updated items."""
    return CatalogRun.from_folder(spark, root).product_documents()


def build_association_documents(spark: SparkSession, root: str) -> DataFrame:
    """Association documents of inserted and updated items."""
    return CatalogRun.from_folder(spark, root).association_documents()


def document_attribute_values(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing product documents flattened to one row per present attribute."""
    run = CatalogRun.from_folder(spark, root)
    return docs.attribute_values(run.changed_rows, base_url=run.base_url)


def google_shopping_links(spark: SparkSession, root: str,
                          base_url: str = docs.DEFAULT_STORE_URL) -> DataFrame:
    """Shopping-feed link of each catalog item."""
    cat = extract_catalog(spark, root).select(KEY, "ProductUrl", "IsNewStyle").distinct()
    return cat.selectExpr(KEY, S.product_link("ProductUrl", "IsNewStyle", KEY, base_url)
                          + " AS google_link")


def google_feed_export(spark: SparkSession, root: str,
                       base_url: str = docs.DEFAULT_STORE_URL) -> DataFrame:
    """Shopping-feed rows of enabled catalog items."""
    cat = extract_catalog(spark, root).distinct().where(docs.enabled_column())
    link = S.product_link("ProductUrl", "IsNewStyle", KEY, base_url)
    b = S.blank_to_null
    return cat.selectExpr(
        f"{KEY} AS identifier", f"{b('GoogleId')} AS GoogleId", f"{b(link)} AS google_link",
        f"{b('Title150')} AS google_description", f"{b('VendorAliasItemNo')} AS google_mpn",
        f"{b('GoogleProductCategory')} AS google_product_category",
        f"{b('GoogleProductType')} AS google_product_type")


def google_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Top-level shopping category per content_google row."""
    return q.google_top_categories(read_table(spark, root, "content_google"))


def channel_listing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Sales-channel flags as booleans."""
    return q.channel_listing_flags(ex.trim_strings(read_table(spark, root, "erp_item")))


def association_edges(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed association target."""
    return q.association_edges(read_table(spark, root, "product_info"))


# Data quality

def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per catalog column."""
    return q.missing_value_profile(extract_catalog(spark, root))


def marketplace_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Y / N / other counts per marketplace flag."""
    return q.marketplace_channel_counts(ex.trim_strings(read_table(spark, root, "erp_item")))


def vendor_alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Vendor part numbers shared by several items of one vendor."""
    return q.vendor_alias_conflicts(ex.trim_strings(read_table(spark, root, "item_vendor")))


def vanished_erp_items(spark: SparkSession, root: str) -> DataFrame:
    """ERP items that never reach the catalog, and why."""
    item, vendor, warehouse = _erp(spark, root)
    return q.vanished_erp_items(item, vendor, warehouse)


def orphan_content_rows(spark: SparkSession, root: str) -> DataFrame:
    """Content rows whose key matches no ERP item."""
    s = load_sources(spark, root)
    keys = ex.trim_strings(s.erp_item.select(KEY))
    return q.orphan_content_rows(keys, {"content_general": s.content_general,
                                        "content_google": s.content_google,
                                        "product_info": s.product_info})


def duplicate_content_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys with more than one marketing row."""
    return q.duplicate_content_keys(read_table(spark, root, "product_info"))


def dangling_associations(spark: SparkSession, root: str) -> DataFrame:
    """Association targets that name no ERP item."""
    edges = q.association_edges(read_table(spark, root, "product_info"))
    keys = ex.trim_strings(read_table(spark, root, "erp_item").select(KEY))
    return q.dangling_associations(edges, keys)


def content_coverage_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Items with and without content per product line."""
    return q.content_coverage_by_line(extract_catalog(spark, root), CONTENT_COLUMNS)


def approx_distinct_vendors_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors per product line."""
    item, vendor, _ = _erp(spark, root)
    return q.distinct_vendors_per_line(item, vendor)


def approx_price_quantiles_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile sale price per product line."""
    return q.price_quantiles_by_line(ex.trim_strings(read_table(spark, root, "erp_item")))


# Responses and reporting

def failed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Response records whose status reports a failure."""
    return _parsed(spark, root, rs.not_2xx()).select(
        "response_id", "run_id", "phase", "identifier", "status_code", "message")


def sync_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per run that gate reporting and title alerts."""
    # The log is parsed once; what is counted are a few narrow columns.
    path = f"{run_folder(spark, 'run-counts')}/parsed"
    _parsed(spark, root).select("run_id", "phase", "identifier", "status_code", "message", "transport_error", "json_valid").write.parquet(path)
    parsed = spark.read.parquet(path)
    report = rs.reconcile_errors(rs.failed_responses(parsed))
    return rs.run_counts(parsed, read_table(spark, root, "sync_runs"), report)


def late_responses(spark: SparkSession, root: str) -> DataFrame:
    """Records received after their run ended."""
    return rs.late_responses(read_table(spark, root, "pim_responses"),
                             read_table(spark, root, "sync_runs"))


def repeat_failures(spark: SparkSession, root: str) -> DataFrame:
    """Items whose product upserts failed in several runs."""
    return rs.repeat_failures(_parsed(spark, root, rs.not_2xx() & (F.col("phase") == rs.PRODUCTS)))


def failure_rate_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Share of failed product responses per run and product line."""
    parsed = _parsed(spark, root, (F.col("phase") == rs.PRODUCTS) & F.col("status_code").isNotNull())
    lines = ex.trim_strings(read_table(spark, root, "erp_item").select(KEY, "ProductLine"))
    joined = parsed.join(lines, parsed["identifier"] == lines[KEY], "left")
    agg = joined.groupBy("run_id", "ProductLine").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.count_if(rs.not_2xx()).cast("bigint").alias("n_failed"))
    return agg.withColumn("fail_rate", F.col("n_failed") / F.col("n_records"))


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Items whose last product upsert failed and that have not changed since."""
    run = CatalogRun.from_folder(spark, root)
    last = rs.last_status(_parsed(spark, root, "phase = 'products' AND status_code IS NOT NULL")).where(
        rs.not_2xx("last_status_code"))
    keys = run.catalog.select(KEY).distinct()
    out = (last.join(keys, last["identifier"] == keys[KEY], "inner")
           .join(run.changes.select(F.col(KEY).alias("_chg")),
                 F.col("identifier") == F.col("_chg"), "left_anti"))
    return out.select(F.col("identifier").alias(KEY), "last_run_id", "last_status_code")


def error_messages_by_property(spark: SparkSession, root: str) -> DataFrame:
    """Validation errors per run, phase, property and message."""
    return rs.error_messages_by_property(_parsed(spark, root, rs.not_2xx()))


def changed_rows_by_value(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that only today's catalog or only the snapshot has, whatever their key."""
    run = CatalogRun.from_folder(spark, root)
    return ch.changed_rows_by_value(run.catalog, run.snapshot)


def error_report_history(spark: SparkSession, root: str) -> DataFrame:
    """Failed items of every run, with how long each had kept failing by then."""
    known = _parsed(spark, root, "status_code IS NOT NULL AND identifier IS NOT NULL")
    return rs.failure_history(known, read_table(spark, root, "sync_runs"))


# What the catalog service holds

def target_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where the service's values differ from what today's whole catalog would send."""
    return tg.drift(read_table(spark, root, "pim_values"), tg.sent_fields(CatalogRun.from_folder(spark, root).catalog))


def removed_item_documents(spark: SparkSession, root: str) -> DataFrame:
    """What each choice for removed items sends: nothing, a disabled item, or its old values."""
    run = CatalogRun.from_folder(spark, root, stored=False)
    path = f"{run_folder(spark, 'removed-items')}/changes"
    run.changes.write.parquet(path)
    changes = spark.read.parquet(path)
    return ch.union_all([
        docs.removed_documents(changes, run.snapshot, choice).select(F.lit(choice).alias("on_delete"), "*")
        for choice in docs.ON_DELETE])
