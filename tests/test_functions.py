"""Calendar keys, scaling and seeded hashes as column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from thermocast.functions import (
    calendar_date,
    day_period,
    hash_bucket,
    iso_weekday,
    measurement_time,
    outside_range,
    scale,
    unscale,
)


def _calendar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ts_text string").withColumn("ts", measurement_time("ts_text"))
    out = df.select("ts_text", "ts", calendar_date("ts").alias("d"), iso_weekday("ts").alias("w"), day_period("ts").alias("p"))
    return {r["ts_text"]: r for r in out.collect()}


def test_period_edges_and_weekdays(spark):
    texts = [
        "2018-04-16T00:00",
        "2018-04-16T05:59",
        "2018-04-16T06:00",
        "2018-04-16T09:59",
        "2018-04-16T10:00",
        "2018-04-16T19:59",
        "2018-04-16T20:00",
        "2018-04-22T23:59",
    ]
    got = _calendar(spark, texts)
    assert [got[t]["p"] for t in texts] == [1, 1, 2, 2, 3, 3, 4, 4]
    assert got["2018-04-16T00:00"]["w"] == 1  # Monday
    assert got["2018-04-22T23:59"]["w"] == 7  # Sunday
    assert got["2018-04-22T23:59"]["d"] == "2018-04-22"


def test_every_weekday(spark):
    texts = [f"2024-01-{d:02d}T12:00" for d in range(1, 8)]  # 1 January 2024 was a Monday
    got = _calendar(spark, texts)
    assert [got[t]["w"] for t in texts] == [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize(
    "text",
    [
        "2018-04-16T05:59:00",
        "2018-04-16 05:59",
        "2018-4-16T05:59",
        "2018-13-01T00:00",
        "2018-02-30T10:00",
        "2018-04-16T24:00",
        "2018-04-16t05:59",
        " 2018-04-16T05:59",
        "2018-04-16T05:59 ",
        "2018-04-16T05:59Z",
        "16/04/2018 05:59",
        "",
        "2018-04-16T05:59\n",
    ],
)
def test_malformed_times_are_null(spark, text):
    got = _calendar(spark, [text])[text]
    assert got["ts"] is None and got["d"] is None and got["w"] is None and got["p"] is None


def test_null_time_gives_null_keys(spark):
    df = spark.createDataFrame([(None,)], "ts_text string").withColumn("ts", measurement_time("ts_text"))
    r = df.select(day_period("ts").alias("p"), iso_weekday("ts").alias("w")).first()
    assert r["p"] is None and r["w"] is None


def test_no_daylight_saving_shift(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _calendar(spark, ["2018-03-11T02:30"])["2018-03-11T02:30"]
        assert got["ts"].hour == 2 and got["w"] == 7 and got["p"] == 1 and got["d"] == "2018-03-11"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_scaling_bounds_and_inverse(spark):
    values = [-40.0, 44.0, 0.0, 85.0, -127.0, 21.3, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    rows = df.select("t", scale("t").alias("s"), unscale(scale("t")).alias("back"), outside_range("t").alias("o")).collect()
    by = {i: r for i, r in enumerate(rows)}
    assert by[0]["s"] == 0.0 and by[1]["s"] == 1.0
    assert by[3]["s"] == pytest.approx(125 / 84) and by[4]["s"] == pytest.approx(-87 / 84)
    for r in rows[:6]:
        assert r["back"] == pytest.approx(r["t"], rel=1e-9, abs=1e-12)
    assert [r["o"] for r in rows[:6]] == [False, False, False, True, True, False]
    assert by[6]["s"] is None and math.isnan(by[7]["s"])
    assert by[6]["o"] is False


def test_hash_bucket_matches_python_md5(spark):
    import hashlib

    df = spark.createDataFrame([(100001, "2024-01-05", 3), (7, "2023-12-31", 1)], "s long, d string, p int")
    got = [r["b"] for r in df.select(hash_bucket([42, F.col("s"), F.col("d"), F.col("p")], 100).alias("b")).collect()]
    want = [int(hashlib.md5(f"42|{s}|{d}|{p}".encode()).hexdigest()[:8], 16) % 100 for s, d, p in [(100001, "2024-01-05", 3), (7, "2023-12-31", 1)]]
    assert got == want
