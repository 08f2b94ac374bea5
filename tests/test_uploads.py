"""Parsing, checking and matching uploaded CSV files held as lines."""

import os

import pytest
from thermocast.sources.uploads import duplicate_uploads, ingest_checked, ingest_uploads, validate_uploads

HEADER = "Timestamp,Outdoor Temp,Indoor Temp,Energy Consumption"
SWAPPED = "Timestamp,Indoor Temp,Outdoor Temp,Energy Consumption"

# Made-up uploads for the test: a clean file, a swapped-header file with
# carriage returns, a headerless file, a copy of the first file and odd lines.
FILES = {
    1: [HEADER, "2024-01-01T10:00,5.0,20.0,1.0", '2024-01-01T11:00,"6.5",x,NaN', "", "2024-01-01T12:00,7"],
    2: ["﻿" + SWAPPED + "\r", "2024-01-02T10:00,21.0,4.0,0.5\r", "\r"],
    3: ["2024-01-03T10:00,1.0,2.0,3.0", ",15.6,19.0,1.9", "#" + "junk " * 50, "2024-01-03T11:00,1,2,3,4"],
    4: [HEADER, "2024-01-01T10:00,5.0,20.0,1.0", '2024-01-01T11:00,"6.5",x,NaN', "", "2024-01-01T12:00,7"],
    5: [HEADER, "2024-01-01T10:00,5.0,20.0,1.0"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(fid, 100 + fid, f"f{fid}.csv", i + 1, line) for fid, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id long, site_id long, file_name string, line_no int, line string")


def test_ingest_binds_by_position(lines):
    rows = sorted(tuple(r) for r in ingest_uploads(lines).collect() if r["file_id"] in (1, 2))
    nan = [r for r in rows if r[1] == "2024-01-01T11:00"][0]
    assert nan[2] == 6.5 and nan[3] is None and nan[4] != nan[4]
    assert (1, "2024-01-01T12:00", 7.0, None, None) in rows
    assert (2, "2024-01-02T10:00", 21.0, 4.0, 0.5) in rows
    assert len(rows) == 4


def test_headerless_file_loses_first_line_and_keeps_empty_time_text(lines):
    rows = [tuple(r) for r in ingest_uploads(lines).collect() if r["file_id"] == 3]
    times = sorted(r[1] for r in rows)
    assert "2024-01-03T10:00" not in times
    assert "" in times and "2024-01-03T11:00" in times and len(rows) == 3


def test_validate_uploads(lines):
    got = {r["file_id"]: (r["header_status"], r["data_lines"], r["bad_lines"]) for r in validate_uploads(lines).collect()}
    assert got[1] == ("ok", 3, 2)
    assert got[2] == ("swapped", 1, 0)
    assert got[3] == ("missing", 3, 3)
    assert got[5] == ("ok", 1, 0)


def test_checked_ingest_rejects_whole_files(lines):
    rows, rejected = ingest_checked(lines)
    assert {r["file_id"] for r in rows.collect()} == {1, 4, 5}
    assert {(r["file_id"], r["header_status"]) for r in rejected.collect()} == {(2, "swapped"), (3, "missing")}


def test_duplicate_uploads(lines):
    assert sorted(tuple(r) for r in duplicate_uploads(lines).collect()) == [(4, 1)]
