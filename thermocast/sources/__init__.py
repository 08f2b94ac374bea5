"""Sources and sinks: Parquet tables, typed CSV files and uploaded CSV lines."""

from thermocast.sources.csv import read_typed_csv, write_csv
from thermocast.sources.tables import (
    FEATURE_FILE_SCHEMA,
    READING_FILE_SCHEMA,
    read_table,
    table_path,
)

__all__ = [
    "FEATURE_FILE_SCHEMA",
    "READING_FILE_SCHEMA",
    "read_table",
    "read_typed_csv",
    "table_path",
    "write_csv",
]
