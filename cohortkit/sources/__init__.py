"""Typed readers and writers for the raw feeds and the stage outputs."""

from cohortkit.sources.schemas import SCHEMAS, TABLE_NAMES
from cohortkit.sources.tables import Tables, read_table, load_tables

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table", "load_tables"]
