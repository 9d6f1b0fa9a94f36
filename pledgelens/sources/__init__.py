"""Schemas, table loading, CSV ingestion and atomic publishing of results."""

from pledgelens.sources.schemas import CATEGORIES, EPOCH_COLUMNS, LOCATIONS, PREPARED, PROJECTS
from pledgelens.sources.tables import (
    SchemaError,
    conform,
    load_campaign_tables,
    load_tables,
    read_table,
    register_tables,
    row_counts,
    table_path,
)

__all__ = [
    "CATEGORIES",
    "EPOCH_COLUMNS",
    "LOCATIONS",
    "PREPARED",
    "PROJECTS",
    "SchemaError",
    "conform",
    "load_campaign_tables",
    "load_tables",
    "read_table",
    "register_tables",
    "row_counts",
    "table_path",
]
