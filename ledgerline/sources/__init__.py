"""Table sources: declared schemas, readers and writers."""

from ledgerline.sources.schemas import TABLES, TableSpec
from ledgerline.sources.tables import read_declared, read_table, table_path, write_table

__all__ = ["TABLES", "TableSpec", "read_declared", "read_table", "table_path", "write_table"]
