"""Readers for catalogue tables, delivered lines and landed files."""

from tracksmith.sources.tables import CATALOG_LAYOUTS, read_delimited, read_table, table_path

__all__ = ["CATALOG_LAYOUTS", "read_delimited", "read_table", "table_path"]
