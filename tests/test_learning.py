"""Splits, folds, category dictionaries and boosted stumps."""

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from thermocast.operators.features import (
    assembler,
    category_dictionary_frame,
    fit_category_indexer,
    index_categories,
)
from thermocast.operators.split import keyed_split, random_split, with_folds
from thermocast.operators.stumps import boosted_stumps
from thermocast.settings import ModelSettings


def test_keyed_split_ignores_partitioning(spark, small_tables):
    a = spark.read.parquet(f"{small_tables}/feature_archive.parquet")
    one = {tuple(r) for r in with_folds(keyed_split(a.coalesce(1))).collect()}
    many = {tuple(r) for r in with_folds(keyed_split(a.repartition(7))).collect()}
    assert one == many
    share = keyed_split(a).agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.6 < share < 0.8


def test_random_split_is_complete_and_repeatable(spark, small_tables):
    a = spark.read.parquet(f"{small_tables}/feature_archive.parquet")
    first = random_split(a, seed=7).collect()
    again = random_split(a, seed=7).collect()
    assert len(first) == a.count() and first == again


def test_categories_zero_first_then_ascending(spark):
    df = spark.createDataFrame([(1, 1, v) for v in (-0.5, 0.0, 0.5, 0.5)], "week_day int, day_period int, norm_outdoor double")
    model = fit_category_indexer(df)
    d = {(r["slot"], r["value"]): r["category_index"] for r in category_dictionary_frame(spark, model).collect()}
    assert d[(2, 0.0)] == 0 and d[(2, -0.5)] == 1 and d[(2, 0.5)] == 2


@pytest.mark.parametrize("rounds,expected", [(1, [0.5, 0.5, 5.0, 5.0]), (2, [0.433333, 0.433333, 4.933333, 5.2])])
def test_boosted_stumps_small_example(spark, rounds, expected):
    df = spark.createDataFrame([(0, 0.0), (1, 1.0), (2, 4.0), (3, 6.0)], "x int, y double")
    got = [r["prediction"] for r in boosted_stumps(df, ["x"], "y", rounds=rounds).orderBy("x").collect()]
    assert got == pytest.approx(expected, abs=1e-6)


def test_boosted_stumps_agree_with_spark_ml(spark, small_tables):
    from pyspark.ml.feature import VectorAssembler

    from thermocast.operators.split import training_rows

    train = training_rows(spark.read.parquet(f"{small_tables}/feature_archive.parquet"))
    ours = {(r["week_day"], r["day_period"]): r["prediction"] for r in boosted_stumps(train, ["week_day", "day_period"], "norm_indoor").collect()}
    vec = VectorAssembler(inputCols=["week_day", "day_period"], outputCol="x").transform(train)
    ml = GBTRegressor(featuresCol="x", labelCol="norm_indoor", maxDepth=1, maxIter=2, seed=1).fit(vec)
    theirs = {(r["week_day"], r["day_period"]): r["prediction"] for r in ml.transform(vec).select("week_day", "day_period", "prediction").distinct().collect()}
    assert ours.keys() == theirs.keys()
    for k in ours:
        assert ours[k] == pytest.approx(theirs[k], abs=1e-9)


def test_settings_roundtrip(spark):
    s = ModelSettings()
    assert ModelSettings.from_row(s.to_frame(spark).first()) == s
