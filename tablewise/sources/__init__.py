"""Declared schemas, typed readers, ingestion jobs and keyed merges."""

from tablewise.sources.schemas import SCHEMAS
from tablewise.sources.tables import Tables, feed_pattern, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "feed_pattern", "read_table", "table_path"]
