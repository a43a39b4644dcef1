"""Readers for raw exports and writers for published tables."""

from risklens.sources.exports import (
    EXPORTS,
    LINKED_SOURCES,
    ExportSpec,
    normalize_columns,
    read_csv_text,
    read_export,
    read_exports,
    read_first_available,
    read_table,
    snake_case,
)
from risklens.sources.sinks import path_exists, replace_table, write_csv, write_parquet

__all__ = [
    "EXPORTS", "LINKED_SOURCES", "ExportSpec", "normalize_columns", "path_exists", "read_csv_text",
    "read_export", "read_exports", "read_first_available", "read_table", "replace_table",
    "snake_case", "write_csv", "write_parquet",
]
