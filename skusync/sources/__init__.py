"""Readers and writers of the sync's inputs and state."""

from skusync.sources.tables import CatalogSources, load_sources, read_jdbc, read_table
from skusync.sources.snapshots import latest_snapshot_version, read_snapshot, write_snapshot

__all__ = [
    "CatalogSources", "load_sources", "read_jdbc", "read_table",
    "latest_snapshot_version", "read_snapshot", "write_snapshot",
]
