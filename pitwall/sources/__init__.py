"""Raw tables in, built tables out: schemas, reads, freshness, publishing, audit and contracts."""

from pitwall.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from pitwall.sources.raw import read_source, read_sources, table_path
from pitwall.sources.freshness import source_freshness
from pitwall.sources.tables import conform, publish_table, publish_view, read_table, table_exists

__all__ = [
    "RAW_SCHEMAS", "RAW_TABLES", "read_source", "read_sources", "table_path", "source_freshness",
    "conform", "publish_table", "publish_view", "read_table", "table_exists",
]
