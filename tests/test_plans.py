"""Physical plans: one shuffle where one is needed, none where none is, no Python in the row path."""

from thermocast.operators.buckets import scaled_bucket_means, site_features
from thermocast.operators.readings import dedupe_readings, quarantine_readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucket_means_one_exchange_no_python_pruned_scan(spark, small_tables):
    readings = spark.read.parquet(f"{small_tables}/readings.parquet")
    plan = _plan(scaled_bucket_means(readings))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<ts_text:string,outdoor_temp:double,indoor_temp:double>" in plan
    assert "partial_avg" in plan


def test_site_features_one_exchange(spark, small_tables):
    readings = spark.read.parquet(f"{small_tables}/readings.parquet")
    assert _plan(site_features(readings)).count("Exchange") == 1


def test_quarantine_has_no_exchange(spark, small_tables):
    readings = spark.read.parquet(f"{small_tables}/readings.parquet")
    plan = _plan(quarantine_readings(readings))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_dedupe_limits_before_shuffle(spark, small_tables):
    readings = spark.read.parquet(f"{small_tables}/readings.parquet")
    plan = _plan(dedupe_readings(readings))
    assert "WindowGroupLimit" in plan and plan.count("Exchange") == 1
