"""Physical plans: no shuffle or Python in document shaping, filters reach the scan."""

from __future__ import annotations

from skusync.operators import changes as ch
from skusync.operators import documents as docs
from skusync.operators import responses as rs
from skusync.plans import jobs
from skusync.plans.catalog import CatalogRun
from skusync.sources.snapshots import read_row_sets, write_row_sets
from skusync.sources.tables import read_table


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_are_a_single_projection(spark, tiny):
    rows = read_table(spark, tiny, "catalog_snapshot")
    for df in (docs.product_documents(rows), docs.association_documents(rows),
               docs.attribute_values(rows)):
        text = plan_text(df)
        assert "Exchange" not in text
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_warehouse_filter_reaches_the_scan(spark, tiny):
    text = plan_text(jobs.items_optional_vendor(spark, tiny))
    assert "StringStartsWith(WarehouseCode,000)" in text


def test_scans_read_only_needed_columns(spark, tiny):
    text = plan_text(jobs.vendor_alias_conflicts(spark, tiny))
    assert "ReadSchema: struct<ItemCode:string,VendorNo:string,VendorAliasItemNo:string>" in text
    text = plan_text(jobs.google_top_categories(spark, tiny))
    assert "GoogleId" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_response_filters_reach_the_scan(spark, tiny):
    failed = rs.parse_responses(read_table(spark, tiny, "pim_responses"), "run_id = 7 AND phase = 'products' AND status_code > 299")
    text = plan_text(failed.select("identifier", "status_code"))
    assert "EqualTo(run_id,7)" in text and "EqualTo(phase,products)" in text


def test_each_response_body_is_parsed_once(spark, tiny):
    text = plan_text(rs.parse_responses(read_table(spark, tiny, "pim_responses"), rs.not_2xx())).split("Initial Plan")[-1]
    assert text.count("parseJson(body") == 1


def test_copies_are_removed_from_changed_rows_only(spark, tiny):
    plan = CatalogRun.from_folder(spark, tiny).changed_rows._jdf.queryExecution().optimizedPlan().toString()
    lines = [line.strip(" +-:") for line in plan.split("\n")]
    assert lines[0].startswith("Aggregate") and lines[1].startswith(("Project", "Join"))


def test_item_rows_are_shuffled_once_for_both_joins(spark, odd):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.items_optional_vendor(spark, odd)).split("Initial Plan")[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert text.count("Exchange hashpartitioning") == 3


def test_stored_row_sets_are_compared_without_a_shuffle(spark, tiny, tmp_path):
    catalog = read_table(spark, tiny, "catalog_snapshot")
    paths = [write_row_sets(ch.row_sets(rows), str(tmp_path)) for rows in (catalog, catalog.where("ItemCode < 'M'"))]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ch.compare_row_sets(*[read_row_sets(spark, path) for path in paths])
        assert "Exchange" not in plan_text(found)
        assert found.count() == catalog.where("ItemCode >= 'M'").select("ItemCode").distinct().count() > 0
        text = plan_text(ch.compare_row_sets(ch.row_sets(catalog), read_row_sets(spark, paths[1]))).split("Initial Plan")[-1]
        assert text.count("Exchange hashpartitioning(ItemCode") == 2 and "Bucketed: true" in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_drift_audit_reads_each_source_table_once(spark, tiny):
    plan = jobs.target_drift_audit(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "VendorAliasItemNo" in plan and "VendorNo#" not in plan  # the stored catalog, not its sources
