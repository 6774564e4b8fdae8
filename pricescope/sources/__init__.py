"""Readers for the raw market tables and writers for the clean tables."""

from pricescope.sources.tables import (read_catalog_csv, read_optional, read_raw, table_path,
                                       unreadable_catalog_lines)
from pricescope.sources.sinks import overwrite_partitions, write_table

__all__ = ["read_raw", "read_optional", "read_catalog_csv", "unreadable_catalog_lines", "table_path",
           "write_table", "overwrite_partitions"]
