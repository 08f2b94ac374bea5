"""Ranges around predictions that hold the real temperature as often as they say."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.hashing import hash_bucket
from thermocast.operators.requests import valid_requests
from thermocast.operators.split import ARCHIVE_KEYS
from thermocast.plans.model import load_model
from thermocast.plans.scoring import answer_requests
from thermocast.plans.training import train_and_score
from thermocast.session import join_path
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

RANGES_DIR = "ranges"
#: Hash buckets of held-out rows from here on test the ranges; those below calibrate them.
TESTED_FROM = 85


def half_width(errors: DataFrame, coverage: float) -> tuple[float | None, int]:
    """How far from its prediction a range must reach to hold the share ``coverage`` of rows not seen before.

    ``errors`` has one absolute ``error`` for each calibration row.  With few of them, the
    rank is rounded up, so that the promise also holds on average over what could have been drawn.
    """
    rows = errors.count()
    if not rows:
        return None, 0
    share = min(1.0, math.ceil((rows + 1) * coverage) / rows)
    return errors.agg(F.percentile_approx("error", share, 100_000)).first()[0], rows


def train_with_ranges(
    spark: SparkSession, archive: DataFrame, model_path: str, predictions_path: str, coverage: float = 0.9, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trains and saves the model with the half width of its ranges; returns the test rows with theirs.

    The keyed split decides what trains.  Held-out rows are divided once more by the same hash:
    some calibrate the ranges and the rest test them, so neither model nor ranges see the test rows.
    Rows with a null or not-a-number scaled value are left out.
    """
    for column in ("norm_indoor", "norm_outdoor"):
        archive = archive.where(F.col(column).isNotNull() & ~F.isnan(column))
    held_out = train_and_score(spark, archive, ARCHIVE_KEYS, model_path, predictions_path, settings).holdout
    tested = hash_bucket([settings.split_seed, *map(F.col, ARCHIVE_KEYS)], 100) >= TESTED_FROM
    reach, rows = half_width(held_out.where(~tested).select(F.abs(F.col(settings.label) - F.col("prediction")).alias("error")), coverage)
    stored = spark.createDataFrame([(reach, coverage, rows)], "half_width double, coverage double, calibration_rows long")
    stored.coalesce(1).write.parquet(join_path(model_path, RANGES_DIR))
    return held_out.where(tested).withColumns({"lower": F.col("prediction") - F.lit(reach), "upper": F.col("prediction") + F.lit(reach)})


def answer_with_ranges(spark: SparkSession, requests: DataFrame, model_path: str) -> DataFrame:
    """Every valid request's answer in degrees, with the range that the saved model gives it."""
    fitted = load_model(spark, model_path)
    reach = spark.read.parquet(join_path(model_path, RANGES_DIR)).first()["half_width"]
    degrees = F.lit(reach).cast("double") * fitted.settings.span
    answers = answer_requests(fitted, valid_requests(requests, fitted.settings))
    return answers.withColumns({"lowest_indoor_temp": F.col("predicted_indoor_temp") - degrees, "highest_indoor_temp": F.col("predicted_indoor_temp") + degrees})
