"""Arrival-time operators: late readings and the buckets they restate.

A reading's arrival time is ``received_at``; its measurement time is the
parsed ``ts_text``.  Both are wall-clock ``TIMESTAMP_NTZ`` values, so their
difference is taken without any time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.timeparts import calendar_date
from thermocast.operators.readings import READINGS_WITH_CALENDAR_SQL, valid_readings
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

LATE_READINGS_SQL = f"""
SELECT reading_id, site_id, ts, received_at,
       CAST(floor(date_diff('microsecond', ts, received_at) / 60000000) AS BIGINT) AS lag_minutes
FROM ({READINGS_WITH_CALENDAR_SQL})
WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 24 HOUR
"""

RESTATED_BUCKETS_SQL = f"""
SELECT strftime(CAST(received_at AS DATE), '%Y-%m-%d') AS arrival_date, site_id, date, day_period,
       count(*) AS late_rows
FROM ({READINGS_WITH_CALENDAR_SQL})
WHERE ts IS NOT NULL AND CAST(received_at AS DATE) > CAST(ts AS DATE)
GROUP BY ALL
"""


def late_readings(
    readings: DataFrame, lateness_hours: float = 24.0, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Readings that arrived more than ``lateness_hours`` after they were measured.

    ``lag_minutes`` is the whole minutes from measurement to arrival, rounded down.
    Each delivery is judged by its own ``received_at``.
    """
    # Subtracting keeps wall-clock times as they are; timestamp_diff would shift those that a zone's clocks skip.
    lag = F.col("received_at") - F.col("ts")
    return (
        valid_readings(readings, settings)
        .where(lag > F.lit(timedelta(hours=lateness_hours)))
        .select(
            "reading_id",
            "site_id",
            "ts",
            "received_at",
            lag.cast("interval minute").cast("long").alias("lag_minutes"),
        )
    )


def restated_buckets(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per arrival day, the earlier site buckets that rows arriving that day change.

    A daily incremental job must recompute exactly these buckets.  The key is
    (arrival day, site, measurement day, part of day); partial aggregation keeps
    the shuffle to one row per key per task.
    """
    valid = valid_readings(readings, settings).withColumns(
        {"_arrival": F.to_date("received_at"), "_day": F.to_date("ts")}
    )
    late = valid.where(F.col("_arrival") > F.col("_day"))
    counted = late.groupBy("_arrival", "site_id", "_day", "day_period").agg(
        F.count(F.lit(1)).alias("late_rows")
    )
    return counted.select(
        calendar_date("_arrival").alias("arrival_date"),
        "site_id",
        calendar_date("_day").alias("date"),
        "day_period",
        "late_rows",
    )
