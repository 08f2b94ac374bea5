"""Means over parts of each day: the downsampling step of preparation.

Readings with a usable time are grouped by calendar date and part of day
(optionally per site).  Each mean skips its own nulls and is null when all
values are null; every delivered row counts, repeated rows included, so a
bucket's mean is per reading rather than time-weighted.  Scaling comes after
averaging and is never clamped.

The grouping key is the date as a 4-byte ``DATE`` plus the part of day; the
weekday and the text date are derived after the aggregation, on the small
output.  Spark aggregates partially before the single shuffle, so a site that
holds a large share of all readings still sends at most one partial row per
bucket from each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.scaling import scale
from thermocast.functions.timeparts import calendar_date, iso_weekday
from thermocast.operators.readings import READINGS_WITH_CALENDAR_SQL, valid_readings
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings


def bucket_statistics(
    readings: DataFrame,
    keys: Sequence[str] = (),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per ``keys``, date and part of day: row count and mean temperatures and energy."""
    valid = valid_readings(readings, settings).withColumn("_day", F.to_date("ts"))
    grouped = valid.groupBy(*keys, "_day", "day_period").agg(
        F.count(F.lit(1)).alias("reading_rows"),
        F.avg("outdoor_temp").alias("mean_outdoor"),
        F.avg("indoor_temp").alias("mean_indoor"),
        F.avg("energy").alias("mean_energy"),
    )
    return grouped.select(
        *keys,
        calendar_date("_day").alias("date"),
        iso_weekday("_day").alias("week_day"),
        "day_period",
        "reading_rows",
        "mean_outdoor",
        "mean_indoor",
        "mean_energy",
    )


def bucket_means(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All sites pooled: mean outdoor, indoor and energy per date and part of day, in degrees."""
    return bucket_statistics(readings, (), settings).drop("reading_rows")


def site_bucket_means(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per site, date and part of day: row count and means in degrees."""
    return bucket_statistics(readings, ("site_id",), settings)


def scaled_bucket_means(
    readings: DataFrame,
    keys: Sequence[str] = (),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Scaled mean indoor and outdoor temperature per ``keys``, date and part of day."""
    lo, hi = settings.lower_bound, settings.upper_bound
    stats = bucket_statistics(readings, keys, settings)
    return stats.select(
        *keys,
        "date",
        "week_day",
        "day_period",
        scale("mean_indoor", lo, hi).alias("norm_indoor"),
        scale("mean_outdoor", lo, hi).alias("norm_outdoor"),
    )


def site_features(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The feature table per site with its keys: the multi-site form of preparation."""
    return scaled_bucket_means(readings, ("site_id",), settings)


def feature_file_rows(buckets: DataFrame) -> DataFrame:
    """The feature file's columns: keys dropped, so equal rows repeat and all stay."""
    return buckets.select("week_day", "day_period", "norm_indoor", "norm_outdoor")


def _bucket_sql(keys: str, select: str) -> str:
    return f"""
SELECT {select}
FROM ({READINGS_WITH_CALENDAR_SQL}) r
WHERE ts IS NOT NULL
GROUP BY {keys}date, week_day, day_period
"""


BUCKET_MEANS_SQL = _bucket_sql(
    "",
    "date, week_day, day_period, avg(outdoor_temp) AS mean_outdoor, avg(indoor_temp) AS mean_indoor, "
    "avg(energy) AS mean_energy",
)

SCALED_BUCKET_MEANS_SQL = _bucket_sql(
    "",
    "date, week_day, day_period, (avg(indoor_temp) + 40) / 84 AS norm_indoor, "
    "(avg(outdoor_temp) + 40) / 84 AS norm_outdoor",
)

SITE_BUCKET_MEANS_SQL = _bucket_sql(
    "site_id, ",
    "site_id, date, week_day, day_period, count(*) AS reading_rows, avg(outdoor_temp) AS mean_outdoor, "
    "avg(indoor_temp) AS mean_indoor, avg(energy) AS mean_energy",
)

SITE_FEATURES_SQL = _bucket_sql(
    "site_id, ",
    "site_id, date, week_day, day_period, (avg(indoor_temp) + 40) / 84 AS norm_indoor, "
    "(avg(outdoor_temp) + 40) / 84 AS norm_outdoor",
)

FEATURE_FILE_SQL = _bucket_sql(
    "",
    "week_day, day_period, (avg(indoor_temp) + 40) / 84 AS norm_indoor, (avg(outdoor_temp) + 40) / 84 AS norm_outdoor",
)

CLEAN_SITE_FEATURES_SQL = _bucket_sql(
    "site_id, ",
    "site_id, date, week_day, day_period, (avg(indoor_temp) + 40) / 84 AS norm_indoor, "
    "(avg(outdoor_temp) + 40) / 84 AS norm_outdoor",
).replace(
    "FROM readings",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn "
    "FROM readings) WHERE rn = 1)",
)
