"""Sources and sinks: declared schemas, Parquet and CSV readers, caching and table writers."""

from roadsight.sources.cache import cached
from roadsight.sources.readers import read_csv, read_table, table_path
from roadsight.sources.schemas import (
    CRASH_UPDATES_SCHEMA,
    CRASHES_SCHEMA,
    FACTOR_GROUPS_SCHEMA,
    RECORD_COLUMNS,
    VEHICLE_RULES_SCHEMA,
)
from roadsight.sources.sinks import input_tag, output_dir, workspace_dir, write_and_read, write_table

__all__ = [
    "CRASHES_SCHEMA",
    "CRASH_UPDATES_SCHEMA",
    "FACTOR_GROUPS_SCHEMA",
    "RECORD_COLUMNS",
    "VEHICLE_RULES_SCHEMA",
    "cached",
    "input_tag",
    "output_dir",
    "read_csv",
    "read_table",
    "table_path",
    "workspace_dir",
    "write_and_read",
    "write_table",
]
