"""The saved model against what sites measured: filling gaps and watching its errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.functions.scaling import unscale
from thermocast.plans.model import FittedModel, predict


def _measured(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column)


def complete_indoor_series(fitted: FittedModel, site_buckets: DataFrame) -> DataFrame:
    """Per-site feature rows with ``source`` and ``indoor_temp`` in degrees.

    ``measured`` rows keep their own mean.  ``estimated`` ones have only an outdoor mean
    and get the model's prediction; ``missing`` ones have neither and stay null.  A
    not-a-number mean counts as null.  A weekday or part of day that training never saw
    is scored as an unknown category.
    """
    s = fitted.settings
    source = F.when(_measured("norm_indoor"), "measured").when(_measured("norm_outdoor"), "estimated").otherwise("missing")
    # The model takes no nulls; rows without an outdoor mean are scored at 0 and the score is not used.
    rows = site_buckets.withColumns(
        {"source": source, "given_outdoor": F.col("norm_outdoor"), "norm_outdoor": F.when(_measured("norm_outdoor"), F.col("norm_outdoor")).otherwise(0.0)}
    )
    scaled = F.when(F.col("source") == "measured", F.col("norm_indoor")).when(F.col("source") == "estimated", F.col("prediction"))
    return predict(fitted, rows, keep_unseen=True).select(
        "site_id",
        "date",
        "week_day",
        "day_period",
        "norm_indoor",
        F.col("given_outdoor").alias("norm_outdoor"),
        "source",
        unscale(scaled, s.lower_bound, s.upper_bound).alias("indoor_temp"),
    )


def monthly_model_errors(fitted: FittedModel, site_buckets: DataFrame) -> DataFrame:
    """Mean measured and predicted indoor temperature and their RMSE, per site and month, in degrees.

    Buckets without both means are left out; every other one weighs the same.
    """
    s = fitted.settings
    degrees = lambda column: unscale(column, s.lower_bound, s.upper_bound)
    scored = predict(fitted, site_buckets.where(_measured("norm_indoor") & _measured("norm_outdoor")), keep_unseen=True)
    return (
        scored.select("site_id", F.substring("date", 1, 7).alias("month"), degrees("norm_indoor").alias("indoor"), degrees("prediction").alias("predicted"))
        .groupBy("site_id", "month")
        .agg(
            F.count(F.lit(1)).alias("buckets"),
            F.avg("indoor").alias("mean_indoor"),
            F.avg("predicted").alias("mean_predicted"),
            F.sqrt(F.avg((F.col("indoor") - F.col("predicted")) ** 2)).alias("rmse_degrees"),
        )
    )
