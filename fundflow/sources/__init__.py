"""Table contracts, readers, the daily snapshot and the session catalog."""

from fundflow.sources.schemas import DATED_TABLES, SCHEMAS, UNDATED_TABLES, SchemaMismatch
from fundflow.sources.tables import (
    latest_complete_day,
    load_day,
    load_sources,
    read_table,
    register_views,
)

__all__ = [
    "DATED_TABLES",
    "SCHEMAS",
    "UNDATED_TABLES",
    "SchemaMismatch",
    "latest_complete_day",
    "load_day",
    "load_sources",
    "read_table",
    "register_views",
]
