"""How a site behaves over the whole of its history: lasting shifts of its level, and its answer to the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.timeparts import calendar_date
from thermocast.operators.readings import dedupe_readings, valid_readings
from thermocast.operators.time_weighted import MEASUREMENTS_SQL
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

LEVEL_SHIFTS_SQL = f"""
WITH parts AS (SELECT site_id, date, day_period, avg(indoor_temp) AS indoor FROM ({MEASUREMENTS_SQL})
               WHERE ts IS NOT NULL AND indoor_temp BETWEEN -40 AND 44 GROUP BY ALL),
days AS (SELECT site_id, date, avg(indoor - everywhere) AS value
         FROM (SELECT *, avg(indoor) OVER (PARTITION BY date, day_period) AS everywhere FROM parts) GROUP BY ALL),
cuts AS (SELECT a.site_id, a.date, count(*) FILTER (WHERE b.date < a.date) AS n_before, count(*) FILTER (WHERE b.date >= a.date) AS n_after,
                avg(b.value) FILTER (WHERE b.date < a.date) AS mean_before, avg(b.value) FILTER (WHERE b.date >= a.date) AS mean_after,
                coalesce(var_pop(b.value) FILTER (WHERE b.date < a.date) * n_before, 0) + var_pop(b.value) FILTER (WHERE b.date >= a.date) * n_after AS rest,
                var_pop(b.value) * count(*) AS total
         FROM days a JOIN days b ON a.site_id = b.site_id GROUP BY a.site_id, a.date)
SELECT site_id, date AS shift_date, mean_before, mean_after, mean_after - mean_before AS shift_degrees,
       CASE WHEN total > 0 THEN 1 - rest / total END AS explained
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY rest) AS n FROM cuts WHERE n_before >= 30 AND n_after >= 30) WHERE n = 1
"""

SITE_THERMAL_RESPONSE_SQL = f"""
WITH m AS (SELECT site_id, day_period, outdoor_temp AS x, indoor_temp AS y FROM ({MEASUREMENTS_SQL})
           WHERE ts IS NOT NULL AND outdoor_temp BETWEEN -40 AND 44 AND indoor_temp BETWEEN -40 AND 44),
c AS (SELECT site_id, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy, min(x) OVER w < max(x) OVER w AS varies FROM m
      WINDOW w AS (PARTITION BY site_id, day_period)),
b AS (SELECT site_id, count(*) AS n, CASE WHEN bool_or(varies) THEN sum(dx * dy) / sum(dx * dx) END AS slope FROM c GROUP BY site_id)
SELECT site_id, n AS reading_rows, any_value(slope) AS response, CASE WHEN any_value(slope) IS NOT NULL THEN sqrt(avg((dy - slope * dx) ** 2)) END AS residual_degrees
FROM c JOIN b USING (site_id) GROUP BY site_id, n
"""


def _in_range(column: str, settings: ModelSettings) -> F.Column:
    return F.col(column).between(settings.lower_bound, settings.upper_bound)


def level_shifts(readings: DataFrame, least_days: int = 30, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The day that best divides each site's indoor temperatures into two levels.

    Every part of day is first compared with the mean of all sites at that time, so season
    and weather cancel out.  The split with the least squared error has at least
    ``least_days`` days on both sides; sites with fewer days in all are left out.
    ``explained`` is the share of the squared error that the split removes: near 1
    for a moved sensor, near 0 for a steady site, null if the values never change.
    """
    measured = valid_readings(dedupe_readings(readings), settings).where(_in_range("indoor_temp", settings))
    parts = measured.groupBy("site_id", F.to_date("ts").alias("day"), "day_period").agg(F.avg("indoor_temp").alias("indoor"))
    everywhere = parts.groupBy("day", "day_period").agg(F.avg("indoor").alias("everywhere"))
    days = parts.join(everywhere, ["day", "day_period"]).groupBy("site_id", "day").agg(F.avg(F.col("indoor") - F.col("everywhere")).alias("value"))

    # A site has one row a day here, so its running means fit one task.
    site = Window.partitionBy("site_id")
    before = site.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = site.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    sides = days.select(
        "site_id", "day",
        F.count("*").over(before).alias("n_before"), F.avg("value").over(before).alias("mean_before"),
        F.count("*").over(after).alias("n_after"), F.avg("value").over(after).alias("mean_after"),
        F.when(F.min("value").over(site) < F.max("value").over(site), F.var_pop("value").over(site)).alias("variance"),
    ).where((F.col("n_before") >= least_days) & (F.col("n_after") >= least_days))
    shift, n = F.col("mean_after") - F.col("mean_before"), F.col("n_before") + F.col("n_after")
    # What a split removes of the squared error, for each day of the site.
    removed = F.col("n_before") * F.col("n_after") / (n * n) * shift * shift
    row = F.struct("day", "mean_before", "mean_after", shift.alias("shift"), (removed / F.col("variance")).alias("explained"))
    best = sides.groupBy("site_id").agg(F.max_by(row, removed).alias("best"))
    return best.select(
        "site_id", calendar_date("best.day").alias("shift_date"), "best.mean_before", "best.mean_after", F.col("best.shift").alias("shift_degrees"), "best.explained"
    )


def site_thermal_response(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Degrees indoors for each degree outdoors, by least squares with a constant for each part of day.

    Sums of squares are taken within each part of day and added up, so daily habits do
    not count as weather.  ``residual_degrees`` is what the fit leaves unexplained.  Both are null
    where the outdoor temperature never changes within a part of day.
    """
    measured = valid_readings(dedupe_readings(readings), settings).where(_in_range("indoor_temp", settings) & _in_range("outdoor_temp", settings))
    y, x = F.col("indoor_temp"), F.col("outdoor_temp")
    parts = measured.groupBy("site_id", "day_period").agg(
        F.count("*").alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"), (F.min(x) < F.max(x)).alias("varies")
    )
    sites = parts.groupBy("site_id").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("sxx", "sxy", "syy")], F.bool_or("varies").alias("varies"))
    slope = F.when(F.col("varies"), F.col("sxy") / F.col("sxx"))
    rest = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    return sites.select("site_id", F.col("n").alias("reading_rows"), slope.alias("response"), F.when(F.col("varies"), F.sqrt(rest / F.col("n"))).alias("residual_degrees"))
