"""Training, saving, loading and scoring the boosted-tree model (small grid for speed)."""

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from thermocast import jobs
from thermocast.operators.baselines import baseline_rmse
from thermocast.plans.intervals import answer_with_ranges, half_width, train_with_ranges
from thermocast.plans.retraining import compare_with_current, forecast_backtest
from thermocast.plans.site_series import complete_indoor_series, monthly_model_errors
from thermocast.plans.training import train_and_score
from thermocast.settings import ModelSettings

SMALL = ModelSettings(depth_grid=(1, 3), rounds_grid=(3, 8))


@pytest.fixture(scope="module")
def run(spark, small_tables, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("train"))
    archive = spark.read.parquet(f"{small_tables}/feature_archive.parquet")
    return train_and_score(
        spark,
        archive,
        ("site_id", "bucket_date", "day_period"),
        os.path.join(base, "model"),
        os.path.join(base, "holdout.csv"),
        settings=SMALL,
    )


def test_holdout_beats_training_mean(spark, run, small_tables):
    h = run.holdout
    rmse = h.agg(F.sqrt(F.avg((F.col("prediction") - F.col("norm_indoor")) ** 2))).first()[0]
    train_mean = spark.read.parquet(f"{small_tables}/feature_archive.parquet")
    mean_rmse = baseline_rmse(train_mean).first()["rmse_global"]
    assert rmse < mean_rmse
    assert h.columns == ["site_id", "bucket_date", "week_day", "day_period", "norm_indoor", "norm_outdoor", "prediction"]
    assert run.rows_left_out >= 0
    assert len(run.fitted.candidates) == 4 and run.fitted.best in [(1, 3), (1, 8), (3, 3), (3, 8)]


def test_series_is_completed_and_errors_are_reported_by_month(spark, run):
    nan = float("nan")
    # made-up buckets: measured, outdoor only, neither, and not-a-number means
    rows = [
        (1, "2024-01-01", 1, 1, 0.75, 0.5),
        (1, "2024-01-31", 3, 2, 0.5, 0.5),
        (1, "2024-02-01", 4, 3, None, 0.25),
        (2, "2024-02-01", 4, 3, nan, 0.25),
        (2, "2024-02-01", 4, 4, None, None),
        (2, "2024-02-02", 5, 1, 0.5, nan),
    ]
    buckets = spark.createDataFrame(rows, "site_id long, date string, week_day int, day_period int, norm_indoor double, norm_outdoor double")
    series = {(r["site_id"], r["date"], r["day_period"]): r for r in complete_indoor_series(run.fitted, buckets).collect()}
    assert len(series) == 6
    assert series[1, "2024-01-01", 1]["indoor_temp"] == 23.0 and series[2, "2024-02-02", 1]["source"] == "measured"
    first, second = series[1, "2024-02-01", 3], series[2, "2024-02-01", 3]
    assert first["source"] == second["source"] == "estimated" and first["indoor_temp"] == second["indoor_temp"]
    missing = series[2, "2024-02-01", 4]
    assert (missing["source"], missing["indoor_temp"], missing["norm_outdoor"]) == ("missing", None, None)
    report = monthly_model_errors(run.fitted, buckets).collect()
    assert [(r["site_id"], r["month"], r["buckets"], r["mean_indoor"]) for r in report] == [(1, "2024-01", 2, 12.5)]
    assert report[0]["rmse_degrees"] >= abs(report[0]["mean_predicted"] - report[0]["mean_indoor"]) - 1e-9


def test_backtest_learns_from_the_past_only(spark):
    # made-up buckets: the indoor mean follows the outdoor one, and the last half-year is far warmer
    columns = "site_id long, bucket_date string, week_day int, day_period int, norm_indoor double, norm_outdoor double"
    days = [f"{year}-{month:02}-{day:02}" for year, month in ((2023, 5), (2023, 11), (2024, 2)) for day in range(1, 29)]
    rows = [(1, d, i % 7 + 1, i % 4 + 1, 0.4 + i % 10 / 50, i % 10 / 10) for i, d in enumerate(days)] + [(1, "2023-05-30", 2, 1, None, 0.1)]
    tiny = ModelSettings(depth_grid=(2,), rounds_grid=(5,))
    report = forecast_backtest(spark, spark.createDataFrame(rows, columns), tiny).collect()
    assert [(r["half_year"], r["train_rows"], r["test_rows"]) for r in report] == [("2023-H2", 28, 28), ("2024-H1", 56, 28)]
    assert all(r["rmse_degrees"] < r["rmse_mean_degrees"] for r in report)
    warmer = [r if r[1] < "2024" or r[4] is None else (*r[:4], r[4] + 0.3, r[5]) for r in rows]
    changed = forecast_backtest(spark, spark.createDataFrame(warmer, columns), tiny).collect()
    assert changed[0] == report[0] and changed[1]["rmse_degrees"] > report[1]["rmse_degrees"]
    assert forecast_backtest(spark, spark.createDataFrame([], columns), tiny).count() == 0


def test_backtest_of_a_past_too_short_to_tune_on(spark):
    columns = "site_id long, bucket_date string, week_day int, day_period int, norm_indoor double, norm_outdoor double"
    rows = [(1, f"{half}-{day:02}", day % 7 + 1, day % 4 + 1, 0.5 + day / 100, day / 10) for half, days in (("2023-05", 1), ("2023-11", 8), ("2024-02", 3)) for day in range(1, days + 1)]
    report = forecast_backtest(spark, spark.createDataFrame(rows, columns), ModelSettings(depth_grid=(2, 3), rounds_grid=(2,))).collect()
    assert [(r["half_year"], r["train_rows"], r["test_rows"]) for r in report] == [("2023-H2", 1, 8), ("2024-H1", 9, 3)]
    assert all(r["rmse_degrees"] >= 0 for r in report)


def test_ranges_hold_the_promised_share(spark, small_tables, scratch):
    archive = spark.read.parquet(f"{small_tables}/feature_archive.parquet")
    path = os.path.join(scratch, "model")
    tested = train_with_ranges(spark, archive, path, os.path.join(scratch, "holdout.csv"), settings=ModelSettings(depth_grid=(2,), rounds_grid=(10,)))
    inside = F.avg(F.col("norm_indoor").between(F.col("lower"), F.col("upper")).cast("int"))
    n, share = tested.agg(F.count("*"), inside).first()
    assert n > 30 and abs(share - 0.9) < 4 * (0.09 / n * 2) ** 0.5 + 1 / n
    requests = spark.read.parquet(f"{small_tables}/scoring_requests.parquet")
    answers = answer_with_ranges(spark, requests, path)
    width = tested.selectExpr("84 * (upper - lower)").first()[0]
    assert answers.count() > 0 and answers.where(F.abs(F.expr("highest_indoor_temp - lowest_indoor_temp") - width) > 1e-9).count() == 0


def test_reach_of_ranges(spark):
    errors = lambda n: spark.range(1, n + 1).selectExpr("cast(id as double) as error")
    assert [half_width(errors(n), 0.9) for n in (0, 1, 9, 10, 99)] == [(None, 0), (1.0, 1), (9.0, 9), (10.0, 10), (90.0, 99)]


def test_current_and_new_model_are_trained_at_the_same_time(spark, run, small_tables, monkeypatch):
    both, in_service = Barrier(2, timeout=60), []

    def trained(*args, **kwargs):
        both.wait()  # fails if the other training doesn't begin before this one ends
        return run

    monkeypatch.setattr(jobs, "trained_archive_model", trained)
    monkeypatch.setattr(jobs.training, "train_and_score", trained)
    monkeypatch.setattr(jobs.published, "publish", lambda spark, key, record: in_service.append(record))
    report = jobs.retrain_and_promote(spark, small_tables).collect()
    assert [(r["model"], r["promoted"]) for r in report] == [("current", True), ("retrained", False)]
    assert report[0]["test_rows"] == report[1]["test_rows"] > 0 and in_service == [run.record()]
