"""Jobs over item links: replacement chains, association families, duplicate titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.operators import extract as ex
from skusync.operators import quality as q
from skusync.operators.graphs import connected_components, resolve_chains
from skusync.operators.similarity import near_duplicates
from skusync.sources.tables import read_table
from skusync.spec import KEY


def replacement_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each item's final replacement, or where its chain breaks or loops."""
    item = ex.trim_strings(read_table(spark, root, "erp_item").select(KEY, "UDF_REPLACEMENT_ITEM"))
    links = item.where(F.col("UDF_REPLACEMENT_ITEM").isNotNull()
                       & (F.col("UDF_REPLACEMENT_ITEM") != "")).select(
        F.col(KEY).alias("node"), F.col("UDF_REPLACEMENT_ITEM").alias("target"))
    known = item.select(F.col(KEY).alias("node"))
    out = resolve_chains(links, known)
    return out.select(F.col("node").alias(KEY), "final_item", "outcome",
                      F.col("hops").cast("int").alias("hops"))


def association_components(spark: SparkSession, root: str) -> DataFrame:
    """Families of items connected by related, accessory and main-unit links."""
    edges = q.association_edges(read_table(spark, root, "product_info"))
    keys = ex.trim_strings(read_table(spark, root, "erp_item").select(KEY)).distinct()
    src = keys.select(F.col(KEY).alias("_s"))
    dst = keys.select(F.col(KEY).alias("_t"))
    known = (edges.join(src, edges[KEY] == src["_s"], "left_semi")
             .join(dst, edges["target"] == dst["_t"], "left_semi")
             .select(F.col(KEY).alias("u"), F.col("target").alias("v")).distinct())
    comps = connected_components(known)
    return comps.select(F.col("node").alias(KEY), "component_id")


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items whose long titles are at least 80% the same (3-word shingles)."""
    info = read_table(spark, root, "product_info").select(KEY, "Title150")
    return near_duplicates(info, KEY, "Title150", threshold=0.8)
