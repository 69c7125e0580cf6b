"""Readers for the logs and writers for the reports."""

from mailflow.sources.tables import SCHEMAS, LogTables, read_table

__all__ = ["SCHEMAS", "LogTables", "read_table"]
