"""Readers of the raw tables, with declared schemas checked on read."""

from riskframe.sources.tables import SCHEMAS, SchemaMismatch, check_schema, read_table, table_path

__all__ = ["SCHEMAS", "SchemaMismatch", "check_schema", "read_table", "table_path"]
