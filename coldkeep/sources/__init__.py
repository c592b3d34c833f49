"""Readers with explicit schemas: tables, archives, export lines, documents, JDBC."""

from coldkeep.sources.archive import partition_files, read_archive, scan_window
from coldkeep.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "partition_files", "read_archive", "read_table", "scan_window", "table_path"]
