"""Errors of the two simplest predictors: the training mean, overall and per part of day.

Both reports are computed from one pass of sufficient statistics (count, sum
and sum of squares of the label, shifted by a constant near the data for
numeric stability) per side or fold and part of day.  The squared error of a
constant ``c`` over a group is then ``ss - 2*d*s + n*d*d`` with ``d = c - shift``,
so no per-row join of means back onto the data is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocast.operators.split import ARCHIVE_KEYS, complete_rows, keyed_split, with_folds
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

_SHIFT = 0.5

BASELINE_RMSE_SQL = """
WITH rows AS (
  SELECT *, CAST('0x' || substr(md5(concat_ws('|', '42', site_id, bucket_date, day_period)), 1, 8) AS BIGINT) % 100 < 70
            AS is_train
  FROM feature_archive WHERE norm_indoor IS NOT NULL AND norm_outdoor IS NOT NULL),
g AS (SELECT avg(norm_indoor) AS m FROM rows WHERE is_train),
p AS (SELECT day_period, avg(norm_indoor) AS m FROM rows WHERE is_train GROUP BY day_period)
SELECT (SELECT count(*) FROM rows WHERE is_train) AS train_rows,
       count(*) AS test_rows,
       sqrt(avg(power(t.norm_indoor - g.m, 2))) AS rmse_global,
       sqrt(avg(power(t.norm_indoor - coalesce(p.m, g.m), 2))) AS rmse_period,
       84 * sqrt(avg(power(t.norm_indoor - g.m, 2))) AS rmse_global_deg,
       84 * sqrt(avg(power(t.norm_indoor - coalesce(p.m, g.m), 2))) AS rmse_period_deg
FROM rows t CROSS JOIN g LEFT JOIN p ON t.day_period = p.day_period
WHERE NOT t.is_train
"""

CV_PERIOD_MEAN_BASELINE_SQL = """
WITH rows AS (
  SELECT *, CAST('0x' || substr(md5(concat_ws('|', 'fold', '42', site_id, bucket_date, day_period)), 1, 8) AS BIGINT) % 3
            AS fold
  FROM feature_archive
  WHERE norm_indoor IS NOT NULL AND norm_outdoor IS NOT NULL
    AND CAST('0x' || substr(md5(concat_ws('|', '42', site_id, bucket_date, day_period)), 1, 8) AS BIGINT) % 100 < 70),
folds AS (SELECT DISTINCT fold FROM rows),
g AS (SELECT f.fold, avg(r.norm_indoor) AS m FROM folds f JOIN rows r ON r.fold <> f.fold GROUP BY f.fold),
p AS (SELECT f.fold, r.day_period, avg(r.norm_indoor) AS m FROM folds f JOIN rows r ON r.fold <> f.fold
      GROUP BY f.fold, r.day_period),
e AS (SELECT r.fold, sqrt(avg(power(r.norm_indoor - g.m, 2))) AS rg,
             sqrt(avg(power(r.norm_indoor - coalesce(p.m, g.m), 2))) AS rp
      FROM rows r JOIN g ON r.fold = g.fold LEFT JOIN p ON r.fold = p.fold AND r.day_period = p.day_period
      GROUP BY r.fold)
SELECT 0 AS max_depth, avg(rg) AS mean_rmse FROM e
UNION ALL
SELECT 3 AS max_depth, avg(rp) AS mean_rmse FROM e
"""


def _stats(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    d = F.col(label) - F.lit(_SHIFT)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(d).alias("s"), F.sum(d * d).alias("ss")
    )


def _sse(mean_shifted: Column) -> Column:
    d = mean_shifted
    return F.col("ss") - F.lit(2.0) * d * F.col("s") + F.col("n") * d * d


def baseline_rmse(archive: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hold-out RMSE of predicting the training mean, overall and per part of day."""
    rows = keyed_split(complete_rows(archive, settings), ARCHIVE_KEYS, settings)
    st = _stats(rows, ["is_train", "day_period"], settings.label)
    whole, per_period = Window.partitionBy(), Window.partitionBy("day_period")
    train = F.col("is_train")
    st = st.withColumns(
        {
            "g": F.sum(F.when(train, F.col("s"))).over(whole) / F.sum(F.when(train, F.col("n"))).over(whole),
            "train_rows": F.sum(F.when(train, F.col("n"))).over(whole),
            "p": F.sum(F.when(train, F.col("s"))).over(per_period)
            / F.sum(F.when(train, F.col("n"))).over(per_period),
        }
    )
    test = st.where(~train)
    summary = test.agg(
        F.first("train_rows").alias("train_rows"),
        F.sum("n").alias("test_rows"),
        F.sum(_sse(F.col("g"))).alias("sse_g"),
        F.sum(_sse(F.coalesce(F.col("p"), F.col("g")))).alias("sse_p"),
    )
    span = settings.span
    rg = F.sqrt(F.col("sse_g") / F.col("test_rows"))
    rp = F.sqrt(F.col("sse_p") / F.col("test_rows"))
    return summary.select(
        F.coalesce(F.col("train_rows"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        rg.alias("rmse_global"),
        rp.alias("rmse_period"),
        (rg * F.lit(span)).alias("rmse_global_deg"),
        (rp * F.lit(span)).alias("rmse_period_deg"),
    )


def cv_mean_baselines(archive: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cross-validated RMSE of the global mean (``max_depth`` 0) and per-part-of-day mean (3).

    Folds come from the seeded key hash, so they match the folds used to tune
    the boosted trees.  For each held fold the predictor is the mean of the
    other folds; the result is the mean over folds of the held fold's RMSE.
    """
    rows = with_folds(keyed_split(complete_rows(archive, settings), ARCHIVE_KEYS, settings).where("is_train"))
    st = _stats(rows, ["fold", "day_period"], settings.label)
    whole, per_period, per_fold = Window.partitionBy(), Window.partitionBy("day_period"), Window.partitionBy("fold")
    n, s = F.col("n"), F.col("s")
    st = st.withColumns(
        {
            # Null where the other folds have no row to take a mean of.
            "g": F.try_divide(
                F.sum(s).over(whole) - F.sum(s).over(per_fold), F.sum(n).over(whole) - F.sum(n).over(per_fold)
            ),
            "p": F.try_divide(F.sum(s).over(per_period) - s, F.sum(n).over(per_period) - n),
        }
    )
    per_fold_err = st.groupBy("fold").agg(
        F.sqrt(F.sum(_sse(F.col("g"))) / F.sum("n")).alias("rg"),
        F.sqrt(F.sum(_sse(F.coalesce(F.col("p"), F.col("g")))) / F.sum("n")).alias("rp"),
    )
    means = per_fold_err.agg(F.avg("rg").alias("rg"), F.avg("rp").alias("rp"))
    both = F.array(
        F.struct(F.lit(0).alias("max_depth"), F.col("rg").alias("mean_rmse")),
        F.struct(F.lit(3).alias("max_depth"), F.col("rp").alias("mean_rmse")),
    )
    return means.select(F.inline(both))
