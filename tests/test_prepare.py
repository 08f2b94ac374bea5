"""Preparation: the golden nine-row reading file gives six known feature rows."""

import os

import pytest
from pyspark.sql import functions as F

from thermocast.operators.buckets import scaled_bucket_means
from thermocast.plans.prepare import prepare_feature_file
from thermocast.sources.csv import read_typed_csv
from thermocast.sources.tables import READING_FILE_SCHEMA

# Made-up readings for the test: every part-of-day edge, a Monday and a Sunday,
# a skipped null, missing energy, both scaling bounds and values beyond them.
GOLDEN = """Timestamp,Outdoor Temp,Indoor Temp,Energy Consumption
2018-04-16T00:00,0.0,22.0,1.0
2018-04-16T05:59,4.0,24.0,3.0
2018-04-16T06:00,12.5,23.0,2.0
2018-04-16T09:59,12.5,,2.0
2018-04-16T10:00,20.0,12.0,
2018-04-16T19:59,26.0,13.0,
2018-04-16T20:00,-40.0,44.0,5.0
2018-04-22T23:59,-61.0,65.0,5.0
2018-04-23T00:00,2.0,23.0,1.0
"""

EXPECTED = [
    ("2018-04-16", 1, 1, 0.75, 0.5),
    ("2018-04-16", 1, 2, 0.75, 0.625),
    ("2018-04-16", 1, 3, 0.625, 0.75),
    ("2018-04-16", 1, 4, 1.0, 0.0),
    ("2018-04-22", 7, 4, 1.25, -0.25),
    ("2018-04-23", 1, 1, 0.75, 0.5),
]


@pytest.fixture()
def golden_csv(scratch):
    path = os.path.join(scratch, "dataset.csv")
    with open(path, "w") as f:
        f.write(GOLDEN)
    return path


def test_golden_buckets(spark, golden_csv):
    readings = read_typed_csv(spark, golden_csv, READING_FILE_SCHEMA)
    got = sorted(tuple(r) for r in scaled_bucket_means(readings).collect())
    assert got == EXPECTED


def test_golden_feature_file_keeps_repeated_rows(spark, golden_csv, scratch):
    readings = read_typed_csv(spark, golden_csv, READING_FILE_SCHEMA).withColumn("reading_id", F.lit(1).cast("long"))
    out = prepare_feature_file(
        spark, readings, os.path.join(scratch, "features.csv"), os.path.join(scratch, "q"), quarantine_keep=("reading_id",)
    )
    got = sorted(tuple(r) for r in out.features.collect())
    assert got == sorted(e[1:] for e in EXPECTED)
    assert got.count((1, 1, 0.75, 0.5)) == 2
    assert out.features.columns == ["week_day", "day_period", "norm_indoor", "norm_outdoor"]
    assert out.quarantine.count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        prepare_feature_file(
            spark, readings, os.path.join(scratch, "features.csv"), os.path.join(scratch, "q2"), quarantine_keep=("reading_id",)
        )


def test_quarantine_reasons(spark, scratch):
    from thermocast.operators.readings import quarantine_readings

    rows = [(1, "2018-04-16T05:59", None), (2, None, None), (3, "", None), (4, "2018-02-30T10:00", None)]
    df = spark.createDataFrame(rows, "reading_id long, ts_text string, received_at timestamp_ntz")
    got = {r["reading_id"]: r["reason"] for r in quarantine_readings(df).collect()}
    assert got == {2: "null_timestamp", 3: "malformed_timestamp", 4: "malformed_timestamp"}


def test_all_null_bucket_mean_is_null(spark):
    rows = [(1, 5, "2024-01-01T01:00", None, 20.0, None), (2, 5, "2024-01-01T02:00", None, 22.0, None)]
    df = spark.createDataFrame(rows, "reading_id long, site_id long, ts_text string, outdoor_temp double, indoor_temp double, energy double")
    r = scaled_bucket_means(df, ("site_id",)).first()
    assert r["norm_outdoor"] is None and r["norm_indoor"] == pytest.approx(61 / 84)
