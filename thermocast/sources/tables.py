"""Reading the project's tables and their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_COLUMNS = ("reading_id", "site_id", "ts_text", "outdoor_temp", "indoor_temp", "energy", "received_at")
FEATURE_ARCHIVE_COLUMNS = ("site_id", "bucket_date", "week_day", "day_period", "norm_indoor", "norm_outdoor")

# The raw reading file: four fields bound by position.
READING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("ts_text", T.StringType()),
        T.StructField("outdoor_temp", T.DoubleType()),
        T.StructField("indoor_temp", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
    ]
)

# The feature file: note the label (indoor) comes before the outdoor value.
FEATURE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("week_day", T.IntegerType()),
        T.StructField("day_period", T.IntegerType()),
        T.StructField("norm_indoor", T.DoubleType()),
        T.StructField("norm_outdoor", T.DoubleType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))
