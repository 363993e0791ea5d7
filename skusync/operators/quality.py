"""Data-quality reports over the sources and the catalog.

Each report is one scan plus aggregations that combine map-side; wide
per-column profiles are computed in a single pass and unpivoted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skusync.functions import scalars as S
from skusync.operators.changes import row_digest, union_all
from skusync.operators.extract import MAIN_WAREHOUSE
from skusync.spec import ASSOCIATION_SOURCES, CHANNEL_COLUMNS, KEY


def missing_value_profile(catalog: DataFrame) -> DataFrame:
    """Per catalog column: rows, and values the documents treat as missing."""
    fields = catalog.schema.fields
    aggs = [F.expr("count(1) AS `__n`")] + [
        F.expr(f"count_if({S.is_missing(S.ident(f.name)) if isinstance(f.dataType, StringType) else S.ident(f.name) + ' IS NULL'}) AS {S.ident('m_' + f.name)}")
        for f in fields]
    wide = catalog.agg(*aggs)
    entries = ", ".join(f"named_struct('column_name', {S.text_literal(f.name)}, "
                        f"'n_missing', CAST({S.ident('m_' + f.name)} AS BIGINT))" for f in fields)
    return wide.selectExpr("CAST(`__n` AS BIGINT) AS n_rows", f"inline(array({entries}))").select(
        "column_name", "n_rows", "n_missing")


def marketplace_channel_counts(item: DataFrame, channels=CHANNEL_COLUMNS) -> DataFrame:
    """Per channel flag: items listed ('Y'), not listed ('N') and anything else."""
    aggs = []
    for c in channels:
        aggs += [F.count_if(F.col(c) == "Y").alias(c + "__y"),
                 F.count_if(F.col(c) == "N").alias(c + "__n"),
                 F.count_if(~F.col(c).isin("Y", "N") | F.col(c).isNull()).alias(c + "__o")]
    wide = item.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("channel"),
                                 F.col(c + "__y").cast("bigint").alias("n_yes"),
                                 F.col(c + "__n").cast("bigint").alias("n_no"),
                                 F.col(c + "__o").cast("bigint").alias("n_other"))
                        for c in channels])
    return wide.select(F.inline(entries))


def channel_listing_flags(item: DataFrame) -> DataFrame:
    """Y/N sales-channel and shipping flags as booleans, with the enabled state."""
    flags = {"OnAmazonVendor": "UDF_ISAMAZ009", "OnNewEgg": "UDF_ISNEWEGG",
             "OnGlobal": "UDF_ISGLOBAL", "OnJet": "UDF_ISJET", "OnWalmart": "UDF_ISWALMART",
             "freeship_excluded": "UDF_SHIPPING_EXCLUSION"}
    return item.selectExpr(KEY, f"{S.enabled_flag('InactiveItem')} AS enabled",
                           *[f"{S.yes_no(S.ident(src))} AS {name}" for name, src in flags.items()])


def vendor_alias_conflicts(vendor: DataFrame) -> DataFrame:
    """Vendor part numbers that several items of one vendor share."""
    v = vendor.where(F.col("VendorAliasItemNo").isNotNull() & (F.col("VendorAliasItemNo") != ""))
    per = v.groupBy("VendorNo", "VendorAliasItemNo").agg(
        F.count_distinct(KEY).cast("bigint").alias("n_items"))
    return per.where(F.col("n_items") >= 2)


def google_top_categories(google: DataFrame) -> DataFrame:
    """Top-level shopping category of each content_google row."""
    return google.selectExpr(KEY, f"{S.top_category('GoogleProductCategory')} AS top_category")


def association_edges(info: DataFrame) -> DataFrame:
    """One row per listed target of the related, accessory and main-unit SKU lists.

    Repeated rows count once; rows that differ in any column are different rows, so the
    whole row's digest takes part in the comparison.
    """
    rows = info.where(F.col(KEY).isNotNull()).select(
        KEY, *ASSOCIATION_SOURCES.values(), row_digest(info.columns).alias("_d")).distinct()
    lists = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(src).alias("_list"))
                      for kind, src in ASSOCIATION_SOURCES.items()])
    per_kind = rows.select(KEY, F.inline(lists)).where(
        F.col("_list").isNotNull() & ~F.col("_list").isin("", "nan"))
    return per_kind.select(
        KEY, "kind",
        F.posexplode(F.split(F.translate("_list", "|", ","), ",", -1))).select(
        KEY, "kind", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col").alias("target"))


def orphan_content_rows(erp_keys: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Content keys (null included) that match no ERP item, with their row counts."""
    keys = erp_keys.select(F.col(KEY).alias("_k")).distinct()
    parts = []
    for name, df in tables.items():
        counts = df.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        orphans = counts.join(keys, counts[KEY] == keys["_k"], "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), KEY, "n_rows"))
    return union_all(parts)


def duplicate_content_keys(info: DataFrame) -> DataFrame:
    """Item keys with more than one marketing row, with their distinct-row counts."""
    d = info.where(F.col(KEY).isNotNull()).select(KEY, row_digest(info.columns).alias("_d"))
    per_row = d.groupBy(KEY, "_d").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(KEY).agg(F.sum("_n").cast("bigint").alias("n_rows"),
                                       F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    return per_key.where(F.col("n_rows") > 1)


def dangling_associations(edges: DataFrame, erp_keys: DataFrame) -> DataFrame:
    """Association targets that name no ERP item (exact match), with reference counts."""
    keys = erp_keys.select(F.col(KEY).alias("_k")).distinct()
    e = edges.where(F.col("target") != "")
    per = e.groupBy(KEY, "kind", "target").agg(F.count(F.lit(1)).cast("bigint").alias("n_refs"))
    return per.join(keys, per["target"] == keys["_k"], "left_anti")


def content_coverage_by_line(catalog: DataFrame, content_columns: list[str]) -> DataFrame:
    """Per ERP product line: items, items with any content, items without."""
    any_content = F.lit(False)
    for c in content_columns:
        any_content = any_content | F.col(c).isNotNull()
    per_item = catalog.groupBy(KEY, "ProductLine").agg(
        F.max(any_content.cast("int")).alias("_has"))
    return per_item.groupBy("ProductLine").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_items"),
        F.sum("_has").cast("bigint").alias("n_with_content"),
        (F.count(F.lit(1)) - F.sum("_has")).cast("bigint").alias("n_without_content"))


def vanished_erp_items(item: DataFrame, vendor: DataFrame, warehouse: DataFrame,
                       code: str = MAIN_WAREHOUSE) -> DataFrame:
    """ERP items that never reach the catalog, and the first reason that applies."""
    main = (warehouse.where(F.col("WarehouseCode") == code)
            .select(F.col(KEY).alias("_w")).distinct())
    v = vendor.select(F.col(KEY).alias("_vk"), F.col("VendorNo").alias("_vn")).distinct()
    flagged = (item.select(KEY, "PrimaryVendorNo")
               .join(main, F.col(KEY) == F.col("_w"), "left")
               .join(v, (F.col(KEY) == F.col("_vk"))
                     & (F.col("PrimaryVendorNo") == F.col("_vn")), "left"))
    reason = (F.when(F.col("_w").isNull(), F.lit("no_main_warehouse"))
              .when(F.col("PrimaryVendorNo").isNotNull() & F.col("_vk").isNull(),
                    F.lit("primary_vendor_missing")))
    return flagged.select(KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def distinct_vendors_per_line(item: DataFrame, vendor: DataFrame) -> DataFrame:
    """Distinct vendors supplying each product line.

    Counted exactly with a two-level aggregation: (line, vendor) pairs are
    de-duplicated map-side, so the distributor holding a large share of the
    vendor rows contributes one pair per line per task.
    """
    joined = vendor.select(KEY, "VendorNo").join(item.select(KEY, "ProductLine"), KEY)
    return joined.groupBy("ProductLine").agg(
        F.count_distinct("VendorNo").cast("bigint").alias("n_vendors"))


def price_quantiles_by_line(item: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile sale price per product line.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    map-side; its rank error is at most n / accuracy.
    """
    priced = item.where(F.col("StandardUnitPrice").isNotNull())
    agg = priced.groupBy("ProductLine").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_items"),
        F.percentile_approx("StandardUnitPrice", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("ProductLine", "n_items",
                      F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(18,2)").alias("p90"))
