"""Declared source schemas and table scans."""

from .schemas import COPY_KEYS, SCHEMAS
from .tables import Sources, distinct_rows, read_table, table_path

__all__ = ["COPY_KEYS", "SCHEMAS", "Sources", "distinct_rows", "read_table", "table_path"]
