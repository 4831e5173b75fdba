"""Readers and writers for the marketplace tables and the stored results."""
from stockrank.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
