"""Is the model still good enough?  Backtests on the future, and replacing the model in service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators.split import ARCHIVE_KEYS, complete_rows, with_folds
from thermocast.plans.model import FittedModel, fit_model, predict
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

BACKTEST_COLUMNS = "half_year string, train_rows long, test_rows long, rmse_degrees double, rmse_mean_degrees double"
COMPARISON_COLUMNS = "model string, train_rows long, test_rows long, rmse_degrees double, promoted boolean"


def _rmse_degrees(predicted: Column, settings: ModelSettings) -> Column:
    return F.sqrt(F.avg((predicted - F.col(settings.label)) ** 2)) * F.lit(settings.span)


def forecast_backtest(
    spark: SparkSession, archive: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS, parallelism: int | None = None
) -> DataFrame:
    """Errors in degrees when each half-year is predicted by a model of the earlier ones alone.

    ``archive`` has ``bucket_date`` as yyyy-MM-dd text.  One row per calendar half-year
    with complete rows, except the earliest, which has no past to learn from.
    ``rmse_mean_degrees`` is the error of always predicting the mean of the past.  A
    weekday or part of day that the past never saw is scored as an unknown category.
    """
    rows = with_folds(complete_rows(archive, settings), ARCHIVE_KEYS, settings)
    half = F.concat(F.substring("bucket_date", 1, 4), F.when(F.substring("bucket_date", 6, 2) <= "06", "-H1").otherwise("-H2"))
    # One row for each half-year of the calendar, however large the archive is.
    periods = rows.groupBy(half.alias("half_year")).agg(F.min("bucket_date").alias("first"), F.max("bucket_date").alias("last")).orderBy("half_year").collect()
    report = []
    for period in periods[1:]:
        # Plain comparisons of the stored column, so that files of other years can be skipped.
        past = rows.where(F.col("bucket_date") < period["first"])
        future = rows.where(F.col("bucket_date").between(period["first"], period["last"]))
        known = past.agg(F.count(F.lit(1)).alias("rows"), F.avg(settings.label).alias("mean")).first()
        scored = predict(fit_model(past, settings, parallelism=parallelism), future, keep_unseen=True)
        errors = scored.agg(F.count(F.lit(1)), _rmse_degrees(F.col("prediction"), settings), _rmse_degrees(F.lit(known["mean"]), settings)).first()
        report.append((period["half_year"], known["rows"], *errors))
    return spark.createDataFrame(report, BACKTEST_COLUMNS)


def compare_with_current(
    spark: SparkSession, current: FittedModel, retrained: FittedModel, train_rows: tuple[int, int], held_out: DataFrame
) -> DataFrame:
    """Errors of both models on the same held-out buckets; ``promoted`` marks the one to use.

    The retrained model is promoted only if its error is lower.  ``train_rows`` are the
    rows that the current and the retrained model learned from.  Without held-out buckets
    there is no error to compare, and the current model stays.
    """
    results = []
    for fitted in (current, retrained):
        scored = predict(fitted, held_out, keep_unseen=True)
        results.append(scored.agg(F.count(F.lit(1)), _rmse_degrees(F.col("prediction"), fitted.settings)).first())
    better = results[0][1] is not None and results[1][1] < results[0][1]
    rows = [("current", train_rows[0], *results[0], not better), ("retrained", train_rows[1], *results[1], better)]
    return spark.createDataFrame(rows, COMPARISON_COLUMNS)
