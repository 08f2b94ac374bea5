"""Resumable and repeatable table maintenance: monthly backfill and daily merges."""

import os

import pytest
from pyspark.sql import functions as F

from thermocast.operators.buckets import site_features
from thermocast.plans import incremental
from thermocast.plans.change_log import KeyedChangeLog


def _rows(df):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def readings(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/readings.parquet")


@pytest.fixture(scope="module")
def expected(readings):
    return _rows(site_features(readings).select(*incremental.FEATURE_COLUMNS))


def test_backfill_resumes_without_gaps_or_duplicates(spark, readings, expected, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    incremental.monthly_backfill(spark, readings, table, quarantine, max_months=3)
    partial = incremental.backfilled_table(spark, table).count()
    assert 0 < partial < len(expected)
    # an unfinished month: its folder exists but it is not recorded as done
    done = KeyedChangeLog(spark, table, incremental.BUCKET_KEYS).applied()
    assert len(done) == 5  # quarantine, staging and three months
    final = incremental.monthly_backfill(spark, readings, table, quarantine)
    assert _rows(final) == expected
    again = incremental.monthly_backfill(spark, readings, table, quarantine)
    assert _rows(again) == expected


def test_daily_merges_equal_the_whole_table(spark, readings, expected, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    log = incremental.apply_daily_batches(spark, readings, table, quarantine, days_per_commit=200, max_commits=1)
    applied = log.applied()
    assert applied and len(_rows(incremental.feature_table(log))) < len(expected)
    log = incremental.apply_daily_batches(spark, readings, table, quarantine, days_per_commit=300, closed_through=incremental.ALL_DAYS)
    assert _rows(incremental.feature_table(log)) == expected


def test_reapplying_a_day_changes_nothing(spark, readings, expected, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    log = incremental.apply_daily_batches(spark, readings, table, quarantine, days_per_commit=None, closed_through=incremental.ALL_DAYS)
    days = sorted(log.applied())
    before = _rows(incremental.feature_table(log))
    incremental.apply_days(spark, readings, log, quarantine, days[len(days) // 2 : len(days) // 2 + 5])
    assert _rows(incremental.feature_table(log)) == before == expected


def test_backfill_takes_up_new_months_and_late_rows(spark, readings, expected, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    for until in ("2023-03-10", "2023-04-20"):
        part = readings.where(F.col("received_at") < F.lit(until).cast("timestamp_ntz"))
        found = incremental.monthly_backfill(spark, part, table, quarantine)
        assert _rows(found) == _rows(site_features(part).select(*incremental.FEATURE_COLUMNS))


def test_changed_readings_change_the_content_of_their_month_only(spark):
    # made-up readings: two in one month, one in the year 0000, whose id must not be that of a marker
    rows = [("2023-03-01T10:00", 1.0), ("2023-03-01T10:00", 1.0), ("0000-01-05T10:00", 2.0)]
    found = []
    for extra in ([], rows[:2], [("2023-04-01T00:00", 1.0)]):
        made = spark.createDataFrame(rows + extra, "ts_text string, outdoor_temp double")
        found.append(incremental._month_contents(made.withColumn("month", incremental._month_id("ts_text"))))
    first, repeated, later = found
    assert set(first) == {202303, 101} and set(later) == {202303, 202304, 101}
    assert repeated[202303] != first[202303] == later[202303] and repeated[101] == first[101]


def test_a_day_is_merged_only_once_it_is_closed(spark, readings, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    for until in ("2023-01-05 12:00:00", "2023-01-06 12:00:00"):
        part = readings.where(F.col("received_at") < F.lit(until).cast("timestamp_ntz"))
        log = incremental.apply_daily_batches(spark, part, table, quarantine, days_per_commit=None)
    closed = readings.where(F.col("received_at") < F.lit("2023-01-06").cast("timestamp_ntz"))
    assert _rows(incremental.feature_table(log)) == _rows(site_features(closed).select(*incremental.FEATURE_COLUMNS))


def test_compaction_leaves_the_table_and_its_history_as_they_were(spark, scratch):
    log = KeyedChangeLog(spark, os.path.join(scratch, "t"), ["k"])

    def commit(batch, rows):
        log.mark_applied([batch], batch, log.write_batch(spark.createDataFrame(rows, "k long, v string"), batch))

    log.compact()  # nothing to do yet
    assert log.current() is None
    commit(1, [(1, "a"), (2, "a")])
    commit(2, [(2, "b")])
    log.compact()
    assert _rows(log.current()) == [(1, "a"), (2, "b")]
    assert not [f for f in log.current().inputFiles() if "/changes/" in f]
    commit(4, [(1, "d"), (3, "d")])
    assert _rows(log.current()) == [(1, "d"), (2, "b"), (3, "d")]
    commit(3, [(4, "c")])  # a batch that comes after later ones
    commit(2, [(2, "b2")])  # a batch applied again
    log.compact()
    assert _rows(log.current()) == [(1, "d"), (2, "b2"), (3, "d"), (4, "c")]
    assert _rows(log.current(before=2)) == [(1, "a"), (2, "a")]
    assert _rows(log.current(before=4)) == [(1, "a"), (2, "b2"), (4, "c")]


def test_readings_without_arrival_time_are_merged_first(spark, readings, scratch):
    undated = readings.withColumn("received_at", F.when(F.col("reading_id") % 9 > 0, F.col("received_at")))
    for rows in (undated, undated.where("received_at is null")):
        base = os.path.join(scratch, str(rows.count()))
        log = incremental.apply_daily_batches(spark, rows, base + "-t", base + "-q", days_per_commit=400, closed_through=incremental.ALL_DAYS)
        assert _rows(incremental.feature_table(log)) == _rows(site_features(rows).select(*incremental.FEATURE_COLUMNS))


def test_a_commit_reads_its_readings_once_for_the_sums(spark, readings, scratch, monkeypatch):
    plans, write = [], KeyedChangeLog.write_commit
    monkeypatch.setattr(KeyedChangeLog, "write_commit", lambda log, rows, *rest: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or write(log, rows, *rest))
    incremental.apply_daily_batches(spark, readings, os.path.join(scratch, "t"), os.path.join(scratch, "q"), days_per_commit=200, max_commits=2)
    assert [plan.count("Relation [reading_id") for plan in plans] == [1, 1]


def test_late_readings_are_added_to_their_bucket_unless_it_has_no_site(spark, scratch):
    # made-up readings: the second of each site arrives a day late, one has no temperatures
    rows = [(site, f"2024-01-01T12:0{late}", 10.0 * late, 20.0 + late, f"2024-01-0{1 + late} 13:00:00") for site in (1, None) for late in (0, 1)]
    rows += [(2, "2024-01-01T12:00", None, None, "2024-01-01 13:00:00"), (2, "2024-01-01T12:00", None, None, "2024-01-02 13:00:00")]
    made = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "reading_id long, site_id long, ts_text string, outdoor_temp double, indoor_temp double, received string")
    made = made.withColumn("received_at", F.col("received").cast("timestamp_ntz"))
    log = incremental.apply_daily_batches(spark, made, os.path.join(scratch, "t"), os.path.join(scratch, "q"), closed_through=incremental.ALL_DAYS)
    found = {r["site_id"]: (r["norm_outdoor"], r["norm_indoor"]) for r in incremental.feature_table(log).collect()}
    scaled = lambda *temperatures: tuple(pytest.approx((t + 40) / 84) for t in temperatures)
    # Without a site, a bucket cannot be told from others and has the latest batch only.
    assert found == {1: scaled(5.0, 20.5), None: scaled(10.0, 21.0), 2: (None, None)}
