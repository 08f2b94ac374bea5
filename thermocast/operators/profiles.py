"""Per-site data-quality counts and mean profiles over weekday and part of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.scaling import outside_range, unscale
from thermocast.functions.timeparts import measurement_time
from thermocast.operators.readings import MEASUREMENT_TIME_SQL, READINGS_WITH_CALENDAR_SQL, valid_readings
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

READING_QUALITY_REPORT_SQL = f"""
SELECT s.site_id, s.site_name,
       coalesce(r.rows, 0) AS rows, coalesce(r.distinct_readings, 0) AS distinct_readings,
       coalesce(r.bad_time_rows, 0) AS bad_time_rows, coalesce(r.null_outdoor, 0) AS null_outdoor,
       coalesce(r.null_indoor, 0) AS null_indoor, coalesce(r.null_energy, 0) AS null_energy,
       coalesce(r.out_of_range_rows, 0) AS out_of_range_rows
FROM sites s LEFT JOIN (
  SELECT site_id, count(*) AS rows, count(DISTINCT reading_id) AS distinct_readings,
         count(*) FILTER (WHERE ({MEASUREMENT_TIME_SQL}) IS NULL) AS bad_time_rows,
         count(*) FILTER (WHERE outdoor_temp IS NULL) AS null_outdoor,
         count(*) FILTER (WHERE indoor_temp IS NULL) AS null_indoor,
         count(*) FILTER (WHERE energy IS NULL) AS null_energy,
         count(*) FILTER (WHERE outdoor_temp < -40 OR outdoor_temp > 44
                             OR indoor_temp < -40 OR indoor_temp > 44) AS out_of_range_rows
  FROM readings GROUP BY site_id) r ON s.site_id = r.site_id
"""

SITE_ENERGY_PROFILE_SQL = f"""
SELECT site_id, week_day, day_period, count(*) AS energy_rows, avg(energy) AS mean_energy
FROM ({READINGS_WITH_CALENDAR_SQL})
WHERE ts IS NOT NULL AND energy IS NOT NULL
GROUP BY ALL
"""

WEEKDAY_PERIOD_PROFILE_SQL = """
SELECT week_day, day_period, count(*) AS buckets, avg(norm_indoor) AS mean_norm_indoor,
       avg(norm_indoor) * 84 - 40 AS mean_indoor_temp
FROM feature_archive WHERE norm_indoor IS NOT NULL
GROUP BY ALL
"""

COUNT_COLUMNS = (
    "rows",
    "distinct_readings",
    "bad_time_rows",
    "null_outdoor",
    "null_indoor",
    "null_energy",
    "out_of_range_rows",
)


def _count_where(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def reading_quality_report(
    readings: DataFrame, sites: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per registered site with delivery and data-quality counts.

    Readings are reduced to one row per site first (the distinct count goes
    through a (site, reading) pre-aggregation, so a dominant site is spread
    over many tasks); only that small per-site table meets the site register.
    """
    lo, hi = settings.lower_bound, settings.upper_bound
    per_site = readings.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("reading_id").alias("distinct_readings"),
        _count_where(measurement_time("ts_text").isNull()).alias("bad_time_rows"),
        _count_where(F.col("outdoor_temp").isNull()).alias("null_outdoor"),
        _count_where(F.col("indoor_temp").isNull()).alias("null_indoor"),
        _count_where(F.col("energy").isNull()).alias("null_energy"),
        _count_where(outside_range("outdoor_temp", lo, hi) | outside_range("indoor_temp", lo, hi)).alias(
            "out_of_range_rows"
        ),
    )
    joined = sites.select("site_id", "site_name").join(per_site, "site_id", "left")
    return joined.select(
        "site_id",
        "site_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in COUNT_COLUMNS],
    )


def site_energy_profile(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean energy per site, weekday and part of day over rows with usable time and energy."""
    rows = valid_readings(readings, settings).where(F.col("energy").isNotNull())
    return rows.groupBy("site_id", "week_day", "day_period").agg(
        F.count(F.lit(1)).alias("energy_rows"), F.avg("energy").alias("mean_energy")
    )


def weekday_period_profile(features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean scaled indoor temperature per weekday and part of day: the group-mean predictor."""
    grouped = (
        features.where(F.col("norm_indoor").isNotNull())
        .groupBy("week_day", "day_period")
        .agg(F.count(F.lit(1)).alias("buckets"), F.avg("norm_indoor").alias("mean_norm_indoor"))
    )
    return grouped.withColumn(
        "mean_indoor_temp", unscale("mean_norm_indoor", settings.lower_bound, settings.upper_bound)
    )
