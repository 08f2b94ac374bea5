"""Boosted one-split regression trees, computed exactly from cell statistics.

This is the smallest form of the boosted-tree model and can be checked by
hand.  Features are used as plain numbers.  Round 1 chooses, over every
feature and every threshold between its distinct values, the split
``x <= t`` / ``x > t`` with the least total squared error of the label around
each side's mean, and predicts the side mean.  Each later round fits the same
kind of split to the residuals and adds ``2 * step`` times the side's mean
residual: with squared loss the tree is fitted to the negative gradient
``2 * (y - F)``, scaled by the step size.

The data is read once into the table of distinct feature combinations
(``cells``) with their count, label sum and sum of squares; a residual's
statistics follow from those of the label, so later rounds never touch the
rows again.  Only the chosen split of each round (one row) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _candidate_splits(cells: DataFrame, feature: str, index: int) -> DataFrame:
    per_value = cells.groupBy(F.col(feature).cast("double").alias("t")).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss")
    )
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    cum = per_value.select(
        "t",
        F.sum("n").over(upto).alias("nl"),
        F.sum("s").over(upto).alias("sl"),
        F.sum("ss").over(upto).alias("ssl"),
        F.sum("n").over(whole).alias("nt"),
        F.sum("s").over(whole).alias("st"),
        F.sum("ss").over(whole).alias("sst"),
    )
    nr, sr, ssr = F.col("nt") - F.col("nl"), F.col("st") - F.col("sl"), F.col("sst") - F.col("ssl")
    sse = (F.col("ssl") - F.col("sl") * F.col("sl") / F.col("nl")) + (ssr - sr * sr / nr)
    return cum.where(nr > 0).select(
        F.lit(index).alias("feature"),
        F.col("t").alias("threshold"),
        sse.alias("sse"),
        (F.col("sl") / F.col("nl")).alias("left_mean"),
        (sr / nr).alias("right_mean"),
    )


def best_split(cells: DataFrame, features: Sequence[str]):
    """The least-error split of cell statistics ``n``, ``s``, ``ss``; None if no split exists."""
    candidates = None
    for i, f in enumerate(features):
        c = _candidate_splits(cells, f, i)
        candidates = c if candidates is None else candidates.unionByName(c)
    return candidates.orderBy("sse", "feature", "threshold").first()


def _stump(features: Sequence[str], split) -> Column:
    x = F.col(features[split["feature"]]).cast("double")
    return F.when(x <= F.lit(split["threshold"]), F.lit(split["left_mean"])).otherwise(F.lit(split["right_mean"]))


def fit_boosted_stumps(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    rounds: int = 2,
    step_size: float = 0.1,
) -> Column:
    """Fit ``rounds`` boosted stumps and return the prediction as a column expression.

    The expression uses only the feature columns, so it scores any frame that
    has them.  A round with no possible split (one distinct value everywhere)
    adds the mean residual instead.
    """
    y = F.col(label).cast("double")
    cells = df.groupBy(*features).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")
    )
    cells = cells.cache()
    try:
        f: Column = F.lit(0.0)
        for r in range(rounds):
            stats = cells.select(
                *features,
                "n",
                (F.col("sy") - F.col("n") * f).alias("s"),
                (F.col("syy") - F.lit(2.0) * f * F.col("sy") + F.col("n") * f * f).alias("ss"),
            )
            split = best_split(stats, features)
            if split is None:
                mean = stats.agg((F.sum("s") / F.sum("n")).alias("m")).first()["m"]
                term = F.lit(mean if mean is not None else 0.0)
            else:
                term = _stump(features, split)
            weight = 1.0 if r == 0 else 2.0 * step_size
            f = f + F.lit(weight) * term
        return f
    finally:
        cells.unpersist()


def boosted_stumps(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    rounds: int = 2,
    step_size: float = 0.1,
) -> DataFrame:
    """Prediction per distinct combination of ``features`` present in ``df``."""
    prediction = fit_boosted_stumps(df, features, label, rounds, step_size)
    return df.select(*features).distinct().select(*features, prediction.alias("prediction"))


def boosted_stumps_sql(training_rows_sql: str, label: str = "norm_indoor", step_size: float = 0.1) -> str:
    """DuckDB statement of two boosted stumps over ``week_day`` and ``day_period``.

    ``training_rows_sql`` selects the training rows; the result has one row per
    training row with its ``week_day``, ``day_period`` and ``prediction`` plus
    every column of the input, so callers can pick the columns they report.
    """
    weight = 2.0 * step_size

    def search(target: str, rows: str) -> str:
        return f"""
        SELECT c.f, c.thr,
               coalesce(var_pop({target}) FILTER (WHERE x <= c.thr) * count(*) FILTER (WHERE x <= c.thr), 0)
             + coalesce(var_pop({target}) FILTER (WHERE x > c.thr) * count(*) FILTER (WHERE x > c.thr), 0) AS sse,
               avg({target}) FILTER (WHERE x <= c.thr) AS lm,
               avg({target}) FILTER (WHERE x > c.thr) AS rm
        FROM cand c JOIN (SELECT *, 0 AS f, week_day AS x FROM {rows}
                          UNION ALL SELECT *, 1 AS f, day_period AS x FROM {rows}) r ON r.f = c.f
        GROUP BY c.f, c.thr
        ORDER BY sse, c.f, c.thr
        LIMIT 1"""

    return f"""
WITH t AS ({training_rows_sql}),
cand AS (
  SELECT DISTINCT 0 AS f, CAST(week_day AS DOUBLE) AS thr FROM t WHERE week_day < (SELECT max(week_day) FROM t)
  UNION ALL
  SELECT DISTINCT 1, CAST(day_period AS DOUBLE) FROM t WHERE day_period < (SELECT max(day_period) FROM t)),
b1 AS ({search(label, "t")}),
t1 AS (
  SELECT t.*, CASE WHEN (CASE b1.f WHEN 0 THEN t.week_day ELSE t.day_period END) <= b1.thr THEN b1.lm ELSE b1.rm END
              AS f1
  FROM t CROSS JOIN b1),
t1r AS (SELECT *, {label} - f1 AS resid FROM t1),
b2 AS ({search("resid", "t1r")})
SELECT t1r.*, f1 + {weight!r} * CASE WHEN (CASE b2.f WHEN 0 THEN week_day ELSE day_period END) <= b2.thr
                                     THEN b2.lm ELSE b2.rm END AS prediction
FROM t1r CROSS JOIN b2
"""


_ARCHIVE_TRAINING_ROWS_SQL = """
SELECT * FROM feature_archive
WHERE norm_indoor IS NOT NULL AND norm_outdoor IS NOT NULL
  AND CAST('0x' || substr(md5(concat_ws('|', '42', site_id, bucket_date, day_period)), 1, 8) AS BIGINT) % 100 < 70
"""

GBT_STUMPS_SQL = (
    "SELECT DISTINCT week_day, day_period, prediction FROM ("
    + boosted_stumps_sql(_ARCHIVE_TRAINING_ROWS_SQL)
    + ")"
)
