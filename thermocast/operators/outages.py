"""Sensor outages: times in which a site measured nothing for more than a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.operators.readings import READINGS_WITH_CALENDAR_SQL, valid_readings
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

SENSOR_OUTAGES_SQL = f"""
WITH t AS (SELECT DISTINCT site_id, ts FROM ({READINGS_WITH_CALENDAR_SQL}) WHERE ts IS NOT NULL),
n AS (SELECT site_id, ts, lead(ts) OVER (PARTITION BY site_id ORDER BY ts) AS next_ts, max(ts) OVER () AS latest FROM t)
SELECT site_id, ts AS silent_from, next_ts AS silent_until, date_diff('minute', ts, coalesce(next_ts, latest)) AS silent_minutes
FROM n WHERE coalesce(next_ts, latest) > ts + INTERVAL 24 HOUR
"""


def sensor_outages(readings: DataFrame, silent_hours: int = 24, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per silence of more than ``silent_hours`` (24 or more) between a site's measurements.

    A site that is silent still has a null ``silent_until``; its ``silent_minutes`` run to
    the latest measurement of all sites.  Such a silence always spans midnight, so each
    site's days are first reduced to their first and last measurement, and no task sorts
    a site's readings.
    """
    if silent_hours < 24:
        raise ValueError("silences are told apart by day: silent_hours must be 24 or more")
    days = (
        valid_readings(readings, settings)
        .groupBy("site_id", F.to_date("ts").alias("day"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    latest = valid_readings(readings, settings).agg(F.max("ts")).scalar()
    following = F.lead("first_ts").over(Window.partitionBy("site_id").orderBy("day"))
    silences = days.select("site_id", F.col("last_ts").alias("silent_from"), following.alias("silent_until"))
    minutes = (F.coalesce("silent_until", latest) - F.col("silent_from")).cast("interval minute").cast("long")
    return silences.withColumn("silent_minutes", minutes).where(F.col("silent_minutes") > silent_hours * 60)
