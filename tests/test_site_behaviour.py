"""Shifts, weather response, time weights and request context on small cases made up for the tests."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_frame, to_pandas
from thermocast import jobs
from thermocast.operators import request_context, site_behaviour, time_weighted

READINGS = "reading_id long, site_id long, ts_text string, outdoor_temp double, indoor_temp double, energy double, received_at timestamp_ntz"


def rows_of(spark, rows):
    """Readings from (site, time text, outdoor, indoor), received in the order given."""
    start = datetime(2024, 6, 1)
    return spark.createDataFrame([(i, site, ts, outdoor, indoor, None, start + timedelta(seconds=i)) for i, (site, ts, outdoor, indoor) in enumerate(rows)], READINGS)


def test_a_moved_sensor_is_found_and_steady_sites_are_not(spark):
    days = [date(2024, 1, 1) + timedelta(days=k) for k in range(100)]
    season = lambda k: 15 + k / 20
    rows = [(site, f"{day}T12:00", 5.0, season(k) + site + (6 if site == 1 and k >= 40 else 0) + (k * 7 % 5) / 10 * (site > 1)) for k, day in enumerate(days) for site in (1, 2, 3, 4)]
    rows += [(5, f"{day}T12:00", 5.0, 20.0) for day in days[:59]]  # too short to judge
    found = {r["site_id"]: r for r in site_behaviour.level_shifts(rows_of(spark, rows)).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    assert found[1]["shift_date"] == str(days[40]) and found[1]["explained"] > 0.9 and found[1]["shift_degrees"] > 4
    alone = site_behaviour.level_shifts(rows_of(spark, rows[::4][:100])).collect()
    assert [r["explained"] for r in alone] == [None]  # without other sites there is nothing to compare with


def test_response_is_the_slope_within_parts_of_day(spark):
    hours = {"03": 18.0, "12": 22.0}
    rows = [(1, f"2024-01-{d:02}T{h}:00", float(d), level + 0.25 * d) for d in range(1, 29) for h, level in hours.items()]
    rows += [(2, "2024-01-01T12:00", 5.0, 20.0), (2, "2024-01-02T12:00", 5.0, 21.0), (3, "2024-01-01T12:00", 85.0, 20.0)]
    found = {r["site_id"]: r for r in site_behaviour.site_thermal_response(rows_of(spark, rows)).collect()}
    assert sorted(found) == [1, 2] and found[1]["response"] == pytest.approx(0.25) and found[1]["residual_degrees"] == pytest.approx(0, abs=1e-5)
    assert found[2]["response"] is None and found[2]["residual_degrees"] is None and found[2]["reading_rows"] == 2


def test_values_weigh_as_long_as_they_stand(spark):
    rows = [(1, "2024-01-01T05:00", None, 10.0), (1, "2024-01-01T05:30", None, 20.0), (1, "2024-01-01T05:30", None, 40.0), (1, "2024-01-01T07:00", 1.0, None), (2, "2024-01-09T00:00", None, None)]
    found = {(r["date"][8:], r["day_period"]): r for r in time_weighted.time_weighted_bucket_means(rows_of(spark, rows)).collect()}
    assert {k: (r["indoor_minutes"], r["outdoor_minutes"]) for k, r in found.items()} == {
        ("01", 1): (60, 0), ("01", 2): (240, 180), ("01", 3): (600, 600), ("01", 4): (240, 240), ("02", 1): (330, 360), ("02", 2): (0, 60)}
    assert found["01", 1]["norm_indoor"] * 84 - 40 == pytest.approx(20) and found["01", 1]["norm_outdoor"] is None


def test_held_values_are_right_at_midnight_and_for_odd_rows(spark, scratch):
    nan, inf = float("nan"), float("inf")
    rows = [(1, "2024-01-01T23:59", 1.0, 10.0), (1, "2024-01-01T23:59", None, 20.0), (1, "2024-01-02T00:00", 3.0, None), (1, "2024-01-02T12:00", nan, 30.0)]
    rows += [(None, "2024-01-01T00:00", 5.0, nan), (None, "2024-01-02T00:00", 6.0, 7.0), (None, None, 6.0, 7.0), (2, "1969-12-31T23:30", 1.0, inf), (2, "1970-01-01T12:00", 2.0, 1.0)]
    rows_of(spark, rows + [(1, "2024-01-05T00:00", None, None)]).coalesce(1).write.parquet(f"{scratch}/readings")
    spark.read.parquet(f"{scratch}/readings").toPandas().to_parquet(f"{scratch}/readings.parquet")
    found = time_weighted.time_weighted_bucket_means(spark.read.parquet(f"{scratch}/readings"))
    assert_same_rows(to_pandas(found), duckdb_frame(scratch, time_weighted.TIME_WEIGHTED_BUCKET_MEANS_SQL))


def test_values_are_shuffled_once(spark, scratch):
    rows_of(spark, [(1, "2024-01-01T05:00", 1.0, 10.0)]).selectExpr("site_id", "timestamp_ntz '2024-01-01 05:00:00' as ts", "outdoor_temp", "indoor_temp").write.parquet(f"{scratch}/m")
    plan = time_weighted.means_of_held_values(spark.read.parquet(f"{scratch}/m"))._jdf.queryExecution().executedPlan().toString()
    # By site and day: the values, the same ones again (reused when run) for the last of each day, and these last ones.
    assert plan.count("Exchange hashpartitioning(site_id") == plan.count("Exchange hashpartitioning(") == 3


def test_requests_see_only_what_had_arrived(spark):
    at = lambda text: datetime.fromisoformat(text)
    readings = spark.createDataFrame(
        [(1, 7, "2024-01-01T10:00", 1.0, 1.0, None, at("2024-01-01 10:01")), (2, 7, "2024-01-01T09:00", 2.0, 2.0, None, at("2024-01-03 08:00")), (3, 7, "2024-01-02T10:00", 3.0, None, None, at("2024-01-04 10:00"))], READINGS)
    asked = ["2024-01-01 10:00:59", "2024-01-01 10:01:00", "2024-01-03 09:00:00", "2024-01-04 10:00:00", "2024-02-01 00:00:30"]
    requests = spark.createDataFrame([(i, 7, at(t)) for i, t in enumerate(asked)] + [(9, 8, at(asked[-1]))], "request_id long, site_id long, requested_at timestamp_ntz")
    found = {r["request_id"]: (r["reading_id"], r["age_minutes"]) for r in request_context.request_context(requests, readings).collect()}
    assert found == {0: (None, None), 1: (1, 1), 2: (1, 2820), 3: (3, 2880), 4: (3, 42600), 9: (None, None)}
    assert request_context.request_context(requests, readings.where(F.lit(False))).where("reading_id is not null").count() == 0


def test_measurements_are_stored_before_they_are_weighted(spark, small_tables, monkeypatch):
    sources, weigh = [], time_weighted.means_of_held_values
    monkeypatch.setattr(time_weighted, "means_of_held_values", lambda measured, *rest: sources.extend(measured.inputFiles()) or weigh(measured, *rest))
    assert jobs.time_weighted_bucket_means(spark, small_tables).count() > 0
    # Deliveries are told apart once, and all that follows reads the measurements.
    assert sources and not any("readings.parquet" in path for path in sources)
