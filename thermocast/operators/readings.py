"""Row-level operators on sensor readings: calendar keys, validation, scaling,
range checks and de-duplication of retransmitted measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.scaling import outside_range, scale
from thermocast.functions.timeparts import calendar_columns, measurement_time
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

# DuckDB expression of the measurement time of ``ts_text`` (null when unusable).
MEASUREMENT_TIME_SQL = (
    "CASE WHEN length(ts_text) = 16 AND "
    "regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M') END"
)

# DuckDB view of readings with their calendar keys; null keys for unusable times.
READINGS_WITH_CALENDAR_SQL = f"""
SELECT *, strftime(ts, '%Y-%m-%d') AS date, CAST(isodow(ts) AS INTEGER) AS week_day,
       CAST(CASE WHEN hour(ts) < 6 THEN 1 WHEN hour(ts) < 10 THEN 2
                 WHEN hour(ts) < 20 THEN 3 WHEN hour(ts) >= 20 THEN 4 END AS INTEGER) AS day_period
FROM (SELECT *, CAST({MEASUREMENT_TIME_SQL} AS TIMESTAMP) AS ts FROM readings)
"""

READING_CALENDAR_SQL = f"""
SELECT reading_id, received_at, ts, date, week_day, day_period
FROM ({READINGS_WITH_CALENDAR_SQL})
"""

VALIDATE_READINGS_SQL = f"""
SELECT reading_id, received_at, ts_text,
       CASE WHEN ts_text IS NULL THEN 'null_timestamp' ELSE 'malformed_timestamp' END AS reason
FROM readings WHERE ({MEASUREMENT_TIME_SQL}) IS NULL
"""

SQL_CALENDAR_FUNCTIONS_SQL = f"""
SELECT reading_id, date, week_day, day_period, (indoor_temp + 40) / 84 AS norm_indoor,
       ((indoor_temp + 40) / 84) * 84 - 40 AS back_indoor
FROM ({READINGS_WITH_CALENDAR_SQL})
"""

SCALE_TEMPERATURES_SQL = """
SELECT reading_id, received_at, (outdoor_temp + 40) / 84 AS norm_outdoor, (indoor_temp + 40) / 84 AS norm_indoor
FROM readings
"""

OUT_OF_RANGE_READINGS_SQL = """
SELECT reading_id, received_at, site_id, outdoor_temp, indoor_temp,
       CASE WHEN o AND i THEN 'both' WHEN o THEN 'outdoor' ELSE 'indoor' END AS which
FROM (SELECT *, coalesce(outdoor_temp < -40 OR outdoor_temp > 44, false) AS o,
                coalesce(indoor_temp < -40 OR indoor_temp > 44, false) AS i FROM readings)
WHERE o OR i
"""

DEDUPE_READINGS_SQL = """
SELECT reading_id, site_id, ts_text, outdoor_temp, indoor_temp, energy, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn FROM readings)
WHERE rn = 1
"""


def with_calendar(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds ``ts`` (null when the text is unusable), ``date``, ``week_day`` and ``day_period``."""
    with_ts = readings.withColumn("ts", measurement_time("ts_text"))
    return with_ts.withColumns(calendar_columns("ts", settings.period_edges))


def reading_calendar(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per reading: its measurement time and calendar keys, null when unusable."""
    return with_calendar(readings, settings).select(
        "reading_id", "received_at", "ts", "date", "week_day", "day_period"
    )


def valid_readings(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Readings with a usable measurement time, with their calendar keys."""
    return with_calendar(readings, settings).where(F.col("ts").isNotNull())


def time_problem(ts_text: str = "ts_text") -> F.Column:
    """``'null_timestamp'``, ``'malformed_timestamp'`` or null for a usable time."""
    return F.when(F.col(ts_text).isNull(), F.lit("null_timestamp")).when(
        measurement_time(ts_text).isNull(), F.lit("malformed_timestamp")
    )


def quarantine_readings(readings: DataFrame) -> DataFrame:
    """Readings whose measurement time is missing or malformed, with the reason."""
    return (
        readings.select("reading_id", "received_at", "ts_text", time_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def scale_temperatures(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Both temperatures of every reading on the fixed scale; never clamped."""
    lo, hi = settings.lower_bound, settings.upper_bound
    return readings.select(
        "reading_id",
        "received_at",
        scale("outdoor_temp", lo, hi).alias("norm_outdoor"),
        scale("indoor_temp", lo, hi).alias("norm_indoor"),
    )


def out_of_range_readings(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Readings with a temperature beyond the scaling bounds, and which one."""
    lo, hi = settings.lower_bound, settings.upper_bound
    outdoor = outside_range("outdoor_temp", lo, hi)
    indoor = outside_range("indoor_temp", lo, hi)
    which = F.when(outdoor & indoor, "both").when(outdoor, "outdoor").when(indoor, "indoor")
    return (
        readings.select(
            "reading_id", "received_at", "site_id", "outdoor_temp", "indoor_temp", which.alias("which")
        )
        .where(F.col("which").isNotNull())
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: its earliest delivery.

    Spark plans the ``row_number() = 1`` filter with a partial group limit
    before the shuffle, so each task forwards at most one row per id.
    """
    first = Window.partitionBy("reading_id").orderBy(F.col("received_at").asc())
    return (
        readings.withColumn("_delivery", F.row_number().over(first))
        .where(F.col("_delivery") == 1)
        .select(*[c for c in readings.columns])
    )
