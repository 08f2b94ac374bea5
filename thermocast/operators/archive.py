"""Operators on the feature archive: unscaling and unseen category values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.scaling import unscale
from thermocast.operators.features import complete_features
from thermocast.operators.split import ARCHIVE_KEYS, keyed_split
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

UNSCALE_FEATURES_SQL = """
SELECT site_id, bucket_date, day_period, norm_indoor * 84 - 40 AS indoor_temp, norm_outdoor * 84 - 40 AS outdoor_temp
FROM feature_archive
"""

FEATURE_FILE_COLUMNS_SQL = "SELECT week_day, day_period, norm_indoor, norm_outdoor FROM feature_archive"

_SPLIT = "CAST('0x' || substr(md5(concat_ws('|', '42', site_id, bucket_date, day_period)), 1, 8) AS BIGINT) % 100 < 70"

UNSEEN_CATEGORIES_SQL = f"""
WITH a AS (
  SELECT week_day, day_period, {_SPLIT} AS is_train FROM feature_archive
  WHERE week_day IS NOT NULL AND day_period IS NOT NULL AND norm_outdoor IS NOT NULL),
known AS (SELECT DISTINCT 'week_day' AS slot, week_day AS value FROM a WHERE is_train
          UNION SELECT DISTINCT 'day_period', day_period FROM a WHERE is_train),
src AS (SELECT 'holdout' AS source, week_day, day_period FROM a WHERE NOT is_train
        UNION ALL
        SELECT 'requests', week_day, day_period FROM scoring_requests
        WHERE week_day IS NOT NULL AND day_period IS NOT NULL AND outdoor_temp IS NOT NULL AND NOT isnan(outdoor_temp)),
v AS (SELECT source, 'week_day' AS slot, week_day AS value FROM src
      UNION ALL SELECT source, 'day_period', day_period FROM src)
SELECT source, slot, CAST(value AS INTEGER) AS value, count(*) AS rows
FROM v WHERE value IS NOT NULL AND (slot, value) NOT IN (SELECT (slot, value) FROM known)
GROUP BY ALL
"""


def unscale_features(archive: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Archive values back in degrees; nulls stay null, nothing is clamped."""
    lo, hi = settings.lower_bound, settings.upper_bound
    return archive.select(
        "site_id",
        "bucket_date",
        "day_period",
        unscale("norm_indoor", lo, hi).alias("indoor_temp"),
        unscale("norm_outdoor", lo, hi).alias("outdoor_temp"),
    )


def _slot_values(df: DataFrame, *extra: str) -> DataFrame:
    pairs = F.array(
        F.struct(F.lit("week_day").alias("slot"), F.col("week_day").alias("value")),
        F.struct(F.lit("day_period").alias("slot"), F.col("day_period").alias("value")),
    )
    return df.select(*extra, F.inline(pairs))


def unseen_categories(
    archive: DataFrame, requests: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Weekday and part-of-day values of held-out rows or scoreable requests that training never saw.

    Known values are a handful of rows; the sources are counted per value first,
    so the final anti join is between two small tables.
    """
    rows = keyed_split(complete_features(archive, settings.features), ARCHIVE_KEYS, settings)
    known = _slot_values(rows.where("is_train")).distinct()
    usable = requests.where(
        F.col("week_day").isNotNull()
        & F.col("day_period").isNotNull()
        & F.col("outdoor_temp").isNotNull()
        & ~F.isnan("outdoor_temp")
    )
    sources = (
        rows.where(~F.col("is_train"))
        .select(F.lit("holdout").alias("source"), "week_day", "day_period")
        .unionByName(usable.select(F.lit("requests").alias("source"), "week_day", "day_period"))
    )
    counted = (
        _slot_values(sources, "source")
        .where(F.col("value").isNotNull())
        .groupBy("source", "slot", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.join(known, ["slot", "value"], "left_anti").select(
        "source", "slot", F.col("value").cast("int").alias("value"), "rows"
    )
