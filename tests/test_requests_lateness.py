"""Request validation and scaling, and arrival-lateness rules, on small made-up rows."""

import datetime as dt
import math

import pytest

from thermocast.operators.lateness import late_readings, restated_buckets
from thermocast.operators.outages import sensor_outages


def test_late_readings_and_restated_buckets(spark):
    t0 = dt.datetime(2024, 3, 1, 10, 0)
    # made-up deliveries: on time, just over a day late, and a copy of the late one
    rows = [
        (1, 5, "2024-03-01T10:00", t0 + dt.timedelta(seconds=30)),
        (2, 5, "2024-03-01T10:00", t0 + dt.timedelta(hours=24, seconds=59)),
        (2, 5, "2024-03-01T10:00", t0 + dt.timedelta(hours=24, seconds=59)),
        (3, 5, "2024-03-01T23:30", t0 + dt.timedelta(hours=14, minutes=1)),
        (4, 5, "bad", t0 + dt.timedelta(days=5)),
    ]
    df = spark.createDataFrame(rows, "reading_id long, site_id long, ts_text string, received_at timestamp_ntz")
    for c, t in (("outdoor_temp", "double"), ("indoor_temp", "double"), ("energy", "double")):
        df = df.withColumn(c, df["site_id"].cast(t) * 0)
    late = late_readings(df).collect()
    assert sorted((r["reading_id"], r["lag_minutes"]) for r in late) == [(2, 1440), (2, 1440)]
    restated = {(r["arrival_date"], r["date"], r["day_period"]): r["late_rows"] for r in restated_buckets(df).collect()}
    assert restated == {("2024-03-02", "2024-03-01", 3): 2, ("2024-03-02", "2024-03-01", 4): 1}


def test_sensor_outages(spark):
    at = dt.datetime(2024, 3, 9)
    # made-up readings: exactly a day apart, a minute more, a repeated delivery, and a site silent at the end
    times = {5: ["2024-03-01T10:00", "2024-03-02T10:00", "2024-03-03T10:01", "2024-03-03T10:01", "2024-03-04T09:00"], 6: ["2024-03-01T00:00", "bad"]}
    rows = [(i, site, ts, 1.0, 1.0, 1.0, at) for site, all_ts in times.items() for i, ts in enumerate(all_ts)]
    df = spark.createDataFrame(rows, "reading_id long, site_id long, ts_text string, outdoor_temp double, indoor_temp double, energy double, received_at timestamp_ntz")
    found = sorted(tuple(r) for r in sensor_outages(df).collect())
    assert found == [
        (5, dt.datetime(2024, 3, 2, 10, 0), dt.datetime(2024, 3, 3, 10, 1), 1441),
        (6, dt.datetime(2024, 3, 1), None, 3 * 1440 + 540),
    ]


def test_lags_do_not_depend_on_the_session_time_zone(spark):
    # made-up readings around an hour that clocks in Berlin skip
    rows = [(1, 5, "2024-03-31T02:30", 1.0, 1.0, 1.0, dt.datetime(2024, 4, 1, 2, 31)), (2, 5, "2024-04-01T02:31", 1.0, 1.0, 1.0, dt.datetime(2024, 4, 1, 2, 31))]
    df = spark.createDataFrame(rows, "reading_id long, site_id long, ts_text string, outdoor_temp double, indoor_temp double, energy double, received_at timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r["lag_minutes"] for r in late_readings(df).collect()] == [1441]
        assert [r["silent_minutes"] for r in sensor_outages(df).collect()] == [1441]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
