"""Feature means in which each value weighs as long as it stood.

A sensor that reports in bursts would otherwise drown its own quiet hours.  A value holds
until the site's next one, but for a day at most, so a day's means are known from its own
values and the last ones of the day before.  No task therefore needs more than one site's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.scaling import scale
from thermocast.functions.timeparts import calendar_date, day_period, iso_weekday
from thermocast.operators.readings import DEDUPE_READINGS_SQL, READINGS_WITH_CALENDAR_SQL, dedupe_readings, valid_readings
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

DAY_MINUTES = 24 * 60
KINDS = ("indoor", "outdoor")

#: Distinct measurements with their calendar keys.
MEASUREMENTS_SQL = READINGS_WITH_CALENDAR_SQL.replace("FROM readings", f"FROM ({DEDUPE_READINGS_SQL})")

TIME_WEIGHTED_BUCKET_MEANS_SQL = f"""
WITH m AS (SELECT * FROM ({MEASUREMENTS_SQL}) WHERE ts IS NOT NULL),
v AS (SELECT site_id, ts, kind, avg(value) AS value
      FROM (SELECT site_id, ts, 'indoor' AS kind, indoor_temp AS value FROM m
            UNION ALL SELECT site_id, ts, 'outdoor', outdoor_temp FROM m)
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
held AS (SELECT site_id, kind, value, ts AS begins,
                least(coalesce(lead(ts) OVER (PARTITION BY site_id, kind ORDER BY ts), ts + INTERVAL 24 HOUR),
                      ts + INTERVAL 24 HOUR, (SELECT max(ts) FROM m)) AS ends FROM v),
parts AS (SELECT day, period, day + lo * INTERVAL 1 HOUR AS lo, day + hi * INTERVAL 1 HOUR AS hi
          FROM (SELECT unnest(generate_series((SELECT min(ts) FROM m)::DATE::TIMESTAMP, (SELECT max(ts) FROM m), INTERVAL 1 DAY)) AS day),
               (VALUES (1, 0, 6), (2, 6, 10), (3, 10, 20), (4, 20, 24)) AS p(period, lo, hi)),
w AS (SELECT site_id, day, period, kind, value, date_diff('minute', greatest(begins, lo), least(ends, hi)) AS minutes
      FROM held JOIN parts ON begins < hi AND ends > lo)
SELECT site_id, strftime(day, '%Y-%m-%d') AS date, CAST(isodow(day) AS INTEGER) AS week_day, period AS day_period,
       CAST(coalesce(sum(minutes) FILTER (WHERE kind = 'indoor'), 0) AS BIGINT) AS indoor_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE kind = 'outdoor'), 0) AS BIGINT) AS outdoor_minutes,
       (sum(value * minutes) FILTER (WHERE kind = 'indoor') / sum(minutes) FILTER (WHERE kind = 'indoor') + 40) / 84 AS norm_indoor,
       (sum(value * minutes) FILTER (WHERE kind = 'outdoor') / sum(minutes) FILTER (WHERE kind = 'outdoor') + 40) / 84 AS norm_outdoor
FROM w WHERE minutes > 0 GROUP BY site_id, day, period
"""


def _minutes(ts: F.Column) -> F.Column:
    return F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _values(measured: DataFrame) -> DataFrame:
    """Usable ``indoor`` and ``outdoor`` temperatures with their ``day`` and minute ``at``, both counted from 1970.

    They are dealt by site and day, as all later steps need them, so that they are shuffled only once.
    """
    at = _minutes(F.col("ts"))
    usable = [F.nanvl(f"{kind}_temp", F.lit(None)).alias(kind) for kind in KINDS]
    each = measured.select("site_id", F.floor(at / DAY_MINUTES).alias("day"), at.alias("at"), *usable)
    return each.where("indoor is not null or outdoor is not null").repartition("site_id", "day")


def _carried_over(values: DataFrame) -> DataFrame:
    """The last value of each kind and day, as it stands before the first minute of the day after.

    ``indoor_until`` and ``outdoor_until`` tell when a day has passed since it was measured.
    """
    last = []
    for kind in KINDS:
        measured_at = F.when(F.col(kind).isNotNull(), F.col("at"))
        last += [F.max_by(kind, measured_at).alias(kind), (F.max(measured_at) + DAY_MINUTES).alias(f"{kind}_until")]
    means = values.groupBy("site_id", "day", "at").agg(*[F.avg(kind).alias(kind) for kind in KINDS])
    next_day = means.groupBy("site_id", "day").agg(*last).withColumn("day", F.col("day") + 1)
    return next_day.withColumn("at", F.col("day") * DAY_MINUTES - 1).repartition("site_id", "day")


def distinct_measurements(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Site, time and temperatures of every measurement with a usable time, once however often delivered."""
    return valid_readings(dedupe_readings(readings), settings).select("site_id", "ts", "indoor_temp", "outdoor_temp")


def time_weighted_bucket_means(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scaled mean temperatures per site, date and part of day, weighted by time (see ``means_of_held_values``).

    Repeated deliveries count once, and unusable times not at all.
    """
    return means_of_held_values(distinct_measurements(readings, settings), settings)


def means_of_held_values(measured: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Time-weighted scaled means of ``distinct_measurements``.

    These are read more than once, so store them first if there are many.

    Indoor and outdoor values are taken apart: each holds until the site's next one of its
    kind, for a day at most, and not beyond the latest measurement of all sites.  A part of
    day without readings has a row if an earlier value still holds; ``indoor_minutes`` and
    ``outdoor_minutes`` say for how long.
    """
    latest = measured.agg(_minutes(F.max("ts"))).scalar()
    values = _values(measured)
    until = {f"{kind}_until": F.col("at") + DAY_MINUTES for kind in KINDS}
    values = values.withColumns(until).unionByName(_carried_over(values))
    at_once = Window.partitionBy("site_id", "day", "at")
    values = values.withColumns({kind: F.avg(kind).over(at_once) for kind in KINDS})

    midnight = F.col("day") * DAY_MINUTES
    ends = {}
    for kind in KINDS:
        # Of several rows at one time, all but the last end at once.
        following = F.expr(f"lead(if({kind} is null, null, at)) ignore nulls over (partition by site_id, day order by at)")
        ends[f"{kind}_ends"] = F.when(F.col(kind).isNotNull(), F.least(following, f"{kind}_until", latest)).otherwise(F.col("at"))
    held = values.withColumns(ends)

    edges = [0, *(60 * hour for hour in settings.period_edges), DAY_MINUTES]
    parts = {}
    for period, (begins, closes) in enumerate(zip(edges, edges[1:]), start=1):
        columns = {}
        for kind in KINDS:
            minutes = F.greatest(F.least(f"{kind}_ends", midnight + closes) - F.greatest("at", midnight + begins), F.lit(0))
            mean = F.sum(F.when(minutes > 0, minutes * F.col(kind))) / F.nullif(F.sum(minutes), F.lit(0))
            columns[f"{kind}_minutes"], columns[f"norm_{kind}"] = F.sum(minutes), scale(mean, settings.lower_bound, settings.upper_bound)
        parts[f"part_{period}"] = F.struct(F.lit(period).alias("day_period"), *[c.alias(name) for name, c in columns.items()])
    days = held.groupBy("site_id", "day").agg(*[part.alias(name) for name, part in parts.items()])
    found = days.select("site_id", "day", F.inline(F.array(*parts))).where("indoor_minutes > 0 or outdoor_minutes > 0")
    day = F.date_from_unix_date(F.col("day").cast("int"))
    return found.select(
        "site_id", calendar_date(day).alias("date"), iso_weekday(day).alias("week_day"), "day_period",
        "indoor_minutes", "outdoor_minutes", "norm_indoor", "norm_outdoor",
    )
