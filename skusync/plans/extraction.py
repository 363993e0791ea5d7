"""Extraction that checks source text on the way: each source table is read once."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skusync.operators import changes as ch
from skusync.operators import documents as docs
from skusync.operators.extract import extract_catalog
from skusync.sources.tables import SOURCE_TABLES, CatalogSources
from skusync.spec import KEY


class QuarantinedRun(RuntimeError):
    """The sources hold text that is not valid UTF-8; nothing was sent."""


def invalid_text(sources: CatalogSources, names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """(table_name, ItemCode, column_name) of cells in the named tables that are not valid UTF-8."""
    return ch.union_all([docs.invalid_utf8_cells(getattr(sources, name), name, "ProductLine" if name == "product_line" else KEY)
                         for name in names]).distinct()


def store_catalog(sources: CatalogSources, path: str, quarantine: str | None = None) -> None:
    """Extract the catalog to ``path``.

    With ``quarantine``, raise ``QuarantinedRun`` if any source text is not valid UTF-8, after listing the cells there.
    Rows with such text are counted while extraction reads them, whether or not they reach the catalog. Only tables
    that have some are read again for the list.
    """
    if quarantine is None:
        extract_catalog(sources).write.parquet(path)
        return
    counts = {name: Observation() for name in SOURCE_TABLES}
    watched = {name: rows.observe(counts[name], F.count_if(docs.has_invalid_utf8(rows)).alias("n")) for name, rows in sources.tables().items()}
    extract_catalog(CatalogSources(**watched)).write.parquet(path)
    doubtful = tuple(name for name in SOURCE_TABLES if counted(counts[name]) != 0)
    if doubtful:
        bad = invalid_text(sources, doubtful)
        if not bad.isEmpty():
            bad.write.parquet(quarantine)
            raise QuarantinedRun(f"invalid UTF-8 in sources; see {quarantine}")


def counted(observation: Observation) -> int | None:
    """The observed count; None if Spark left the table out of the plan, as it does when a joined table is empty."""
    try:
        return observation.get.get("n")
    except Py4JJavaError:
        return None
