"""Reading the raw sheet-row tables, choosing current rows, and writing reports."""

from progress_analytics.sources.tables import (
    RAW_SCHEMAS,
    LogTables,
    load_tables,
    read_table,
)

__all__ = ["RAW_SCHEMAS", "LogTables", "load_tables", "read_table"]
