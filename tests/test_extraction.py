"""The text check that rides on the extraction pass. Corrupted text is made up for these tests."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skusync.plans import extraction
from skusync.session import checkpoint_root
from skusync.sources.tables import SOURCE_TABLES, load_sources

CORRUPT = "CAST(unhex('C328') AS STRING)"


@pytest.fixture()
def out(spark):
    return f"{checkpoint_root(spark)}/tests/extraction-{uuid.uuid4().hex[:8]}"


def test_valid_sources_are_read_once(spark, tiny, out, monkeypatch):
    monkeypatch.setattr(extraction, "invalid_text", None)  # the second read would fail
    sources = load_sources(spark, tiny)
    extraction.store_catalog(sources, f"{out}/checked", f"{out}/quarantine")
    extraction.store_catalog(sources, f"{out}/plain")
    checked, plain = (spark.read.parquet(f"{out}/{name}") for name in ("checked", "plain"))
    assert plain.count() > 0 and checked.exceptAll(plain).isEmpty() and plain.exceptAll(checked).isEmpty()


def test_invalid_text_is_found_in_rows_that_never_reach_the_catalog(spark, tiny, out):
    sources = load_sources(spark, tiny)
    other = sources.item_warehouse.limit(1).withColumn("WarehouseCode", F.expr(CORRUPT))
    vendor = sources.item_vendor.limit(1).withColumn("ItemCode", F.lit("no such item")).withColumn("VendorAliasItemNo", F.expr(CORRUPT))
    bad = replace(sources, item_warehouse=sources.item_warehouse.unionByName(other), item_vendor=sources.item_vendor.unionByName(vendor))
    with pytest.raises(extraction.QuarantinedRun):
        extraction.store_catalog(bad, f"{out}/catalog", f"{out}/quarantine")
    found = {(r.table_name, r.column_name) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert found == {("item_warehouse", "WarehouseCode"), ("item_vendor", "VendorAliasItemNo")}


@pytest.mark.parametrize("empty", [("erp_item",), ("product_line", "content_google"), SOURCE_TABLES])
def test_empty_tables_do_not_hide_invalid_text(spark, tiny, out, empty):
    sources = load_sources(spark, tiny)
    sources = replace(sources, **{name: getattr(sources, name).limit(0) for name in empty})
    extraction.store_catalog(sources, f"{out}/catalog", f"{out}/quarantine")
    with pytest.raises(extraction.QuarantinedRun):
        info = load_sources(spark, tiny).product_info.withColumn("Title70", F.expr(CORRUPT))
        extraction.store_catalog(replace(sources, product_info=info), f"{out}/again", f"{out}/quarantine")
