"""Extraction: ERP items with their vendor and warehouse rows, content, catalog.

All joins are equi-joins on ``ItemCode`` (plus the vendor number for the
vendor row). Items join their warehouse row first, on the key alone; with
``spark.sql.requireAllClusterKeysForCoPartition`` off, as the session helper
sets it, that partitioning serves the vendor join too, so item rows are
shuffled once. No side is forced into a broadcast: Spark checks the size of
each and broadcasts only those under its limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skusync.functions.scalars import ident
from skusync.spec import (
    CATALOG_COLUMNS, CONTENT_COLUMNS, ERP_CATALOG_COLUMNS, GENERAL_COLUMNS, GOOGLE_COLUMNS,
    KEY, PRODUCT_INFO_COLUMNS,
)

MAIN_WAREHOUSE = "000"


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip trailing U+0020 spaces from every string column, as the ERP driver does.

    Leading and inner spaces, tabs, non-breaking and zero-width spaces stay;
    an all-space value becomes ''. Other types pass through unchanged.
    """
    wanted = set(columns) if columns is not None else None
    return df.selectExpr(*[
        f"rtrim({ident(f.name)}) AS {ident(f.name)}"
        if isinstance(f.dataType, StringType) and (wanted is None or f.name in wanted)
        else ident(f.name)
        for f in df.schema.fields])


def filter_warehouse(warehouse: DataFrame, code: str = MAIN_WAREHOUSE) -> DataFrame:
    """Keep one warehouse's rows."""
    return warehouse.where(F.col("WarehouseCode") == code)


def filter_no_vendor(item: DataFrame) -> DataFrame:
    """Keep items without a primary vendor ('' is a vendor number, not none)."""
    return item.where(F.col("PrimaryVendorNo").isNull())


def _warehouse_side(warehouse: DataFrame, code: str) -> DataFrame:
    return filter_warehouse(warehouse, code).select(
        KEY, "MinimumOrderQty", "ReorderPointQty")


def items_with_vendor(item: DataFrame, vendor: DataFrame, warehouse: DataFrame,
                      code: str = MAIN_WAREHOUSE) -> DataFrame:
    """Items joined to their primary vendor's row and their main warehouse row.

    The vendor join is on (ItemCode, VendorNo): the distributor that holds a
    large share of the vendor rows is spread over many partitions by the
    item key instead of landing in one.
    """
    v = vendor.select(F.col(KEY).alias("_v_key"), "VendorNo", "VendorAliasItemNo")
    joined = item.join(_warehouse_side(warehouse, code), KEY, "inner").join(
        v, (F.col(KEY) == F.col("_v_key")) & (F.col("PrimaryVendorNo") == F.col("VendorNo")), "inner")
    return joined.select(*ERP_CATALOG_COLUMNS)


def items_without_vendor(item: DataFrame, warehouse: DataFrame,
                         code: str = MAIN_WAREHOUSE) -> DataFrame:
    """Items with no primary vendor, joined to their main warehouse rows."""
    joined = filter_no_vendor(item).join(_warehouse_side(warehouse, code), KEY, "inner")
    return joined.withColumn("VendorAliasItemNo", F.lit(None).cast("string")).select(
        *ERP_CATALOG_COLUMNS)


def union_items(with_vendor: DataFrame, without_vendor: DataFrame) -> DataFrame:
    """Union all by name of the two ERP halves."""
    return with_vendor.unionByName(without_vendor, allowMissingColumns=True).select(
        *ERP_CATALOG_COLUMNS)


def items_optional_vendor(item: DataFrame, vendor: DataFrame, warehouse: DataFrame,
                          code: str = MAIN_WAREHOUSE) -> DataFrame:
    """The ERP side of the catalog in one pass over each table.

    Equal, as a multiset, to ``union_items(items_with_vendor, items_without_vendor)``:
    a left join to the vendor rows keeps items whose primary vendor matched or
    who have none, without a disjunctive join condition or a second scan.
    """
    v = vendor.select(F.col(KEY).alias("_v_key"), "VendorNo", "VendorAliasItemNo")
    joined = (item.join(_warehouse_side(warehouse, code), KEY, "inner")
              .join(v, (F.col(KEY) == F.col("_v_key")) & (F.col("PrimaryVendorNo") == F.col("VendorNo")), "left")
              .where(F.col("PrimaryVendorNo").isNull() | F.col("_v_key").isNotNull()))
    return joined.select(*ERP_CATALOG_COLUMNS)


def _content_rows(general: DataFrame, product_line: DataFrame, google: DataFrame,
                  info: DataFrame) -> DataFrame:
    """Content rows keyed by the general row's key (``_g_key``) as well as ``ItemCode``."""
    g = general.select(F.col(KEY).alias("_g_key"), "ProductLine", *GENERAL_COLUMNS)
    line = product_line.select(F.col("ProductLine").alias("_line"), "IsNewStyle")
    goo = google.select(F.col(KEY).alias("_goo_key"), *GOOGLE_COLUMNS)
    pi = info.select(*([KEY] + PRODUCT_INFO_COLUMNS))
    joined = (g.join(line, g["ProductLine"] == line["_line"], "left")
              .join(goo, g["_g_key"] == goo["_goo_key"], "left")
              .join(pi, g["_g_key"] == pi[KEY], "left"))
    return joined.select("_g_key", pi[KEY].alias(KEY), *CONTENT_COLUMNS)


def product_content(general: DataFrame, product_line: DataFrame, google: DataFrame,
                    info: DataFrame) -> DataFrame:
    """One content row per general row and marketing row of its key.

    The key comes from the marketing row, so a general row without one keeps
    its place but has a null key (and cannot attach to an item).
    """
    return _content_rows(general, product_line, google, info).drop("_g_key")


def enrich_catalog(erp: DataFrame, content: DataFrame) -> DataFrame:
    """Left-join content to every ERP row on the item key (96 columns).

    ``content`` may carry ``_g_key``, the general row's key: where the
    marketing key is set it equals ``_g_key``, so joining on ``_g_key`` (with
    the marketing key not null) gives the same rows while reusing the
    partitioning of the content joins, and the wide text columns are
    shuffled once instead of twice.
    """
    if "_g_key" in content.columns:
        c = content.withColumnRenamed(KEY, "_c_key")
        cond = (erp[KEY] == c["_g_key"]) & c["_c_key"].isNotNull()
    else:
        c = content.withColumnRenamed(KEY, "_c_key")
        cond = erp[KEY] == c["_c_key"]
    joined = erp.join(c, cond, "left")
    return joined.select(*CATALOG_COLUMNS)


def filter_sellable(item: DataFrame) -> DataFrame:
    """New items that are not inactive, and used items that are not of type D.

    SQL null logic: a null in a compared column makes that comparison unknown.
    """
    cond = (((F.col("InactiveItem") != "Y") & (F.col("ItemCondition") == "NEW"))
            | ((F.col("ProductType") != "D") & (F.col("ItemCondition") == "USED")))
    return item.where(cond)


def trimmed_erp(item: DataFrame, vendor: DataFrame, warehouse: DataFrame,
                warehouse_code: str | None = MAIN_WAREHOUSE):
    """The three ERP tables with trailing spaces removed from their text.

    With ``warehouse_code``, warehouse rows are first narrowed to codes that
    start with it: the exact match is on the trimmed code, which the Parquet
    reader cannot evaluate, but the prefix test reaches the scan as a pushed
    filter and skips the other warehouses' rows and row groups.
    """
    if warehouse_code is not None:
        warehouse = warehouse.where(F.col("WarehouseCode").startswith(warehouse_code))
    return trim_strings(item), trim_strings(vendor), trim_strings(warehouse)


def extract_catalog(sources) -> DataFrame:
    """The 96-column catalog from the seven source tables, as one lazy plan."""
    item, vendor, warehouse = trimmed_erp(sources.erp_item, sources.item_vendor,
                                          sources.item_warehouse)
    erp = items_optional_vendor(item, vendor, warehouse)
    content = _content_rows(sources.content_general, sources.product_line,
                            sources.content_google, sources.product_info)
    return enrich_catalog(erp, content)
