"""The preparation job: raw readings to the scaled per-part-of-day feature table.

Rows with a missing or malformed measurement time are written to a
quarantine table with the reason; the features are written to their sink and
returned as read back, so callers never recompute the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators.buckets import feature_file_rows, scaled_bucket_means
from thermocast.operators.readings import time_problem
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings
from thermocast.sources.csv import read_typed_csv, write_csv
from thermocast.sources.tables import FEATURE_FILE_SCHEMA


@dataclass
class PreparedFeatures:
    features: DataFrame
    quarantine: DataFrame


def quarantine_rows(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows with a null or malformed ``ts_text``: ``keep`` columns, ``ts_text`` and ``reason``."""
    return rows.select(*keep, "ts_text", time_problem().alias("reason")).where(F.col("reason").isNotNull())


def write_quarantine(rows: DataFrame, keep: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    quarantine_rows(rows, keep).write.mode(mode).parquet(path)


def prepare_feature_file(
    spark: SparkSession,
    readings: DataFrame,
    features_path: str,
    quarantine_path: str,
    quarantine_keep: Sequence[str] = ("reading_id", "received_at"),
    settings: ModelSettings = DEFAULT_SETTINGS,
    mode: str = "errorifexists",
) -> PreparedFeatures:
    """All sites pooled: the feature file (week_day, day_period, norm_indoor, norm_outdoor) as headed CSV.

    ``mode`` is ``errorifexists`` by default, so an existing output is refused
    unless ``overwrite`` is asked for.
    """
    write_quarantine(readings, quarantine_keep, quarantine_path, mode)
    features = feature_file_rows(scaled_bucket_means(readings, (), settings))
    write_csv(features, features_path, mode=mode)
    return PreparedFeatures(
        read_typed_csv(spark, features_path, FEATURE_FILE_SCHEMA), spark.read.parquet(quarantine_path)
    )


def prepare_site_features(
    spark: SparkSession,
    readings: DataFrame,
    features_path: str,
    quarantine_path: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    mode: str = "errorifexists",
) -> PreparedFeatures:
    """Per site, with keys kept: the feature table as Parquet, and the quarantine."""
    write_quarantine(readings, ("reading_id", "received_at"), quarantine_path, mode)
    scaled_bucket_means(readings, ("site_id",), settings).write.mode(mode).parquet(features_path)
    return PreparedFeatures(spark.read.parquet(features_path), spark.read.parquet(quarantine_path))
