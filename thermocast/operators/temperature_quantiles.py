"""Usual and extreme indoor temperatures of each site, from one small sketch for each day.

The sketches of any days merge into one, so a new day costs one pass over its own readings,
and questions about months or years never read a measurement again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.operators.readings import dedupe_readings, valid_readings
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

#: Values that a sketch keeps at each of its levels.  A quantile's rank is then right to within
#: 0.01 in nearly all cases, and exactly right for up to so many measurements.
SKETCH_SIZE = 400


def daily_sketches(readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per site and day with usable indoor temperatures: site_id, day, reading_rows and sketch.

    Every measurement counts once, however often it was delivered.  Temperatures outside
    the scaling range are sensor faults and left out, as are missing ones.
    """
    usable = F.col("indoor_temp").between(settings.lower_bound, settings.upper_bound)
    measured = valid_readings(dedupe_readings(readings), settings).where(usable)
    return measured.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("reading_rows"), F.kll_sketch_agg_double("indoor_temp", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def temperature_quantiles(sketches: DataFrame, period: Column, tail: float = 0.05) -> DataFrame:
    """Low, median and high indoor temperature of each site and ``period`` of days.

    ``period`` is made from ``day``, for example its month; filter ``sketches`` by day for
    a range of days.  A share of ``tail`` of the measurements lies below ``low``, and as
    much above ``high``.
    """
    merged = sketches.groupBy("site_id", period.alias("period")).agg(
        F.sum("reading_rows").alias("reading_rows"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    ranks = {"low": tail, "median": 0.5, "high": 1 - tail}
    return merged.select(
        "site_id", "period", "reading_rows", *[F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items()]
    )
