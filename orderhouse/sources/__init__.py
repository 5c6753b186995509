"""Readers for the raw extracts and the versioned table store."""

from orderhouse.sources.raw import (
    ORDER_COLUMN,
    RAW_SCHEMAS,
    RAW_TABLES,
    normalize_missing,
    read_all_raw,
    read_raw,
)
from orderhouse.sources.store import TableStore

__all__ = [
    "ORDER_COLUMN",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "TableStore",
    "normalize_missing",
    "read_all_raw",
    "read_raw",
]
