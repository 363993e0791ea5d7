"""Catalog-level plans: extract, diff and shape, as one lazy DataFrame plan each.

``CatalogRun`` bundles the inputs of one sync (sources and previous
snapshot) and derives everything else from them. Most plans read the catalog
more than once, to compare it and to send it, so it is extracted and stored
once per run; changes are then a filter on stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.operators import changes as ch
from skusync.operators import documents as docs
from skusync.operators.extract import extract_catalog, trim_strings
from skusync.plans.extraction import store_catalog
from skusync.session import run_folder
from skusync.sources.tables import CatalogSources, load_sources, read_table
from skusync.spec import CATALOG_COLUMNS, KEY, PRODUCT_ATTRIBUTES


@dataclass
class CatalogRun:
    """Today's sources and the previous snapshot of one sync."""

    sources: CatalogSources
    previous: DataFrame | None
    base_url: str = docs.DEFAULT_STORE_URL
    stored: bool = True
    #: Where the cells of invalid source text are listed; without it, text is not checked.
    quarantine: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, *, with_snapshot: bool = True,
                    base_url: str = docs.DEFAULT_STORE_URL, stored: bool = True, quarantine: str | None = None) -> "CatalogRun":
        previous = read_table(spark, root, "catalog_snapshot") if with_snapshot else None
        return cls(load_sources(spark, root), previous, base_url, stored, quarantine)

    @property
    def spark(self) -> SparkSession:
        return self.sources.erp_item.sparkSession

    @cached_property
    def erp_item(self) -> DataFrame:
        """erp_item with trailing spaces removed from its text."""
        return trim_strings(self.sources.erp_item)

    @cached_property
    def catalog_path(self) -> str:
        """The folder that this run's catalog is stored in, once."""
        path = f"{run_folder(self.spark, 'catalog')}/rows"
        store_catalog(self.sources, path, self.quarantine)
        return path

    @cached_property
    def catalog(self) -> DataFrame:
        """Today's catalog, stored unless a plan reads it only once."""
        return self.spark.read.parquet(self.catalog_path) if self.stored else extract_catalog(self.sources)

    @cached_property
    def snapshot(self) -> DataFrame:
        """The previous catalog in today's columns; empty on a first run."""
        if self.previous is None:
            return self.spark.createDataFrame([], self.catalog.schema)
        return ch.conform_columns(self.previous, CATALOG_COLUMNS, like=self.catalog)

    @cached_property
    def changes(self) -> DataFrame:
        return ch.detect_changes(self.catalog, self.snapshot)

    @cached_property
    def changed_rows(self) -> DataFrame:
        """Distinct current catalog rows of inserted or updated keys, with change_type."""
        live = self.changes.where(F.col("change_type") != ch.DELETE)
        return self.catalog.join(live, KEY, "inner").distinct()

    def product_documents(self, attributes=PRODUCT_ATTRIBUTES) -> DataFrame:
        return docs.product_documents(self.changed_rows, attributes, self.base_url)

    def association_documents(self) -> DataFrame:
        return docs.association_documents(self.changed_rows)

    def delta_documents(self, attributes=PRODUCT_ATTRIBUTES) -> DataFrame:
        """Every change with the product document sent for it (deletes send none).

        One left join from the changes to the current rows: a delete has no
        current row and appears once with a null document. Copies are removed
        after the join, from changed rows only.
        """
        rows = self.changes.join(self.catalog, KEY, "left").distinct()
        live = F.col("change_type") != ch.DELETE
        sent = rows.select(
            F.col(KEY).alias("identifier"), "change_type",
            F.when(live, docs.enabled_column()).alias("enabled"),
            F.when(live, docs.values_json(rows, attributes, self.base_url)).alias("_values"))
        return sent.select("identifier", "change_type", "enabled",
                           F.when(live, docs.document_text(values="_values")).alias("document"))
