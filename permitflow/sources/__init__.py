"""Table schemas, readers and writers."""

from permitflow.sources.tables import SCHEMAS, SourceTables, read_table, table_path

__all__ = ["SCHEMAS", "SourceTables", "read_table", "table_path"]
