"""Typed positional CSV scan and sink."""

import os

import pytest
from pyspark.sql import functions as F

from thermocast.sources.csv import read_typed_csv, write_csv
from thermocast.sources.tables import FEATURE_FILE_SCHEMA, READING_FILE_SCHEMA


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_swapped_header_binds_by_position(spark, scratch):
    path = _write(os.path.join(scratch, "r.csv"), "Timestamp,Indoor Temp,Outdoor Temp,Energy Consumption\n2018-04-16T06:00,21.0,5.0,1.0\n")
    r = read_typed_csv(spark, path, READING_FILE_SCHEMA).first()
    assert r["outdoor_temp"] == 21.0 and r["indoor_temp"] == 5.0


def test_header_check_rejects_other_order(spark, scratch):
    folder = os.path.join(scratch, "f")
    df = spark.createDataFrame([(1, 2, 0.5, 0.25)], FEATURE_FILE_SCHEMA)
    write_csv(df.select("week_day", "day_period", "norm_outdoor", "norm_indoor"), folder)
    with pytest.raises(Exception):
        read_typed_csv(spark, folder, FEATURE_FILE_SCHEMA, check_header=True).collect()


def test_bad_number_nulls_only_its_field_and_short_long_rows(spark, scratch):
    text = "h\n2018-04-16T06:00,x,2,3\n2018-04-16T07:00,4\n2018-04-16T08:00,1,2,3,9\n"
    path = _write(os.path.join(scratch, "b.csv"), text)
    rows = {r["ts_text"]: r for r in read_typed_csv(spark, path, READING_FILE_SCHEMA).collect()}
    a = rows["2018-04-16T06:00"]
    assert a["outdoor_temp"] is None and a["indoor_temp"] == 2.0 and a["energy"] == 3.0
    b = rows["2018-04-16T07:00"]
    assert b["outdoor_temp"] == 4.0 and b["indoor_temp"] is None and b["energy"] is None
    c = rows["2018-04-16T08:00"]
    assert (c["outdoor_temp"], c["indoor_temp"], c["energy"]) == (1.0, 2.0, 3.0)


def test_roundtrip_keeps_every_digit_and_nulls(spark, scratch):
    rows = [(1, 2, 0.1 + 0.2, 1 / 3), (7, 4, None, -0.25), (3, 1, 1e-17, float("nan"))]
    df = spark.createDataFrame(rows, FEATURE_FILE_SCHEMA)
    folder = os.path.join(scratch, "rt")
    write_csv(df, folder)
    back = sorted(read_typed_csv(spark, folder, FEATURE_FILE_SCHEMA).collect(), key=lambda r: r["week_day"])
    assert back[0]["norm_indoor"] == 0.1 + 0.2 and back[0]["norm_outdoor"] == 1 / 3
    assert back[2]["norm_indoor"] is None
    assert back[1]["norm_indoor"] == 1e-17 and back[1]["norm_outdoor"] != back[1]["norm_outdoor"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write_csv(df, folder)
    write_csv(df.where(F.col("week_day") == 1), folder, mode="overwrite")
    assert read_typed_csv(spark, folder, FEATURE_FILE_SCHEMA).count() == 1
