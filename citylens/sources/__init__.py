"""Readers and writers: declared-schema table scans, JDBC extracts, panel sinks."""

from citylens.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
