"""Incremental maintenance of the per-site feature table.

``apply_daily_batches`` merges each day's arriving readings (by the date of
``received_at``) into the feature table, oldest day first.  Every bucket
(site, date, part of day) touched by a day is inserted or replaced with its
means over all rows received up to and including that day; other buckets
stay.  The table keeps each bucket's sufficient statistics (counts and sums),
so a day's merge needs only that day's rows and the touched buckets' previous
statistics, never the full history of readings.

Pending days may be committed together (``days_per_commit``): the day-by-day
merge results are still written one batch per day, computed with running sums
over the days in arrival order, so the table after any day is exactly as if
the days had been applied one at a time.  Applying a day again recomputes it
from the state before that day and writes the same rows: reruns are safe.

``monthly_backfill`` builds the same table month by month of measurement
date, recording each finished month, so a stopped backfill resumes at the
first unfinished month without gaps or duplicates, and takes up months whose readings
have changed since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.functions.scaling import scale
from thermocast.operators.buckets import scaled_bucket_means
from thermocast.functions.timeparts import iso_weekday
from thermocast.operators.readings import valid_readings
from thermocast.plans.change_log import BATCH, COMMIT, KeyedChangeLog, attempt_path, new_attempt
from thermocast.plans.prepare import quarantine_rows
from thermocast.session import join_path
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

BUCKET_KEYS = ("site_id", "date", "day_period")
FEATURE_COLUMNS = ("site_id", "date", "week_day", "day_period", "norm_indoor", "norm_outdoor")
STAT_COLUMNS = ("n_indoor", "sum_indoor", "n_outdoor", "sum_outdoor")


#: The batch of readings without an arrival time; it comes before all days.
UNDATED = 1


def _arrival_day() -> F.Column:
    return F.coalesce(F.date_format(F.to_date("received_at"), "yyyyMMdd").cast("long"), F.lit(UNDATED))


def _arrived_on(days: Sequence[int]) -> F.Column:
    """Readings from the first to the last of ``days``, as plain comparisons that Parquet can answer from its statistics."""
    undated, dated = F.col("received_at").isNull() & F.lit(UNDATED in days), [d for d in days if d != UNDATED]
    if not dated:
        return undated
    start = F.lit(_day_start(min(dated))).cast("timestamp_ntz")
    end = F.date_add(F.lit(_day_start(max(dated))).cast("timestamp_ntz").cast("date"), 1).cast("timestamp_ntz")
    within = (F.col("received_at") >= start) & (F.col("received_at") < end)
    return within | undated if UNDATED in days else within


def _day_start(day: int) -> str:
    text = str(day)
    return f"{text[:4]}-{text[4:6]}-{text[6:8]} 00:00:00"


def _batch_stats(rows: DataFrame, settings: ModelSettings) -> DataFrame:
    """Per bucket and arrival day: counts and sums of the non-null temperatures."""
    valid = valid_readings(rows, settings).withColumn(BATCH, _arrival_day())
    return valid.groupBy(*BUCKET_KEYS, BATCH).agg(
        F.count("indoor_temp").alias("n_indoor"),
        F.sum("indoor_temp").alias("sum_indoor"),
        F.count("outdoor_temp").alias("n_outdoor"),
        F.sum("outdoor_temp").alias("sum_outdoor"),
    )


def _with_means(stats: DataFrame, settings: ModelSettings) -> DataFrame:
    lo, hi = settings.lower_bound, settings.upper_bound
    mean_in = F.col("sum_indoor") / F.when(F.col("n_indoor") > 0, F.col("n_indoor"))
    mean_out = F.col("sum_outdoor") / F.when(F.col("n_outdoor") > 0, F.col("n_outdoor"))
    return stats.withColumns(
        {
            "week_day": iso_weekday(F.to_date("date")),
            "norm_indoor": scale(mean_in, lo, hi),
            "norm_outdoor": scale(mean_out, lo, hi),
        }
    )


#: Says that no more readings will arrive on any day present.
ALL_DAYS = 99991231


def pending_days(readings: DataFrame, log: KeyedChangeLog, closed_through: int | None = None) -> list[int]:
    """Closed arrival days (``yyyymmdd``) present in the readings and not yet applied, oldest first.

    The newest day may still receive readings, so it waits until a later one is
    there or ``closed_through`` names it or a later day.
    Readings without an arrival time are one such day of their own, the oldest.
    Only the distinct days reach the driver: a list as long as the calendar span.
    """
    days = readings.select(_arrival_day().alias("d")).distinct().collect()
    days, done = [int(r["d"]) for r in days], log.applied()
    newest = max(days, default=0)
    return sorted(d for d in days if d not in done and d <= (closed_through or newest - 1))


def apply_days(
    spark: SparkSession,
    readings: DataFrame,
    log: KeyedChangeLog,
    quarantine_path: str,
    days: Sequence[int],
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> None:
    """Merge the readings that arrived on ``days`` into the table, one batch per day."""
    first, rows = min(days), readings.where(_arrived_on(days))
    attempt = new_attempt()
    quarantine_rows(rows.withColumn(BATCH, _arrival_day()), ("reading_id", "received_at", BATCH)).write.mode(
        "errorifexists"
    ).parquet(attempt_path(quarantine_path, first, attempt))
    stats = _batch_stats(rows, settings)
    running = Window.partitionBy(*BUCKET_KEYS).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = stats.select(
        *BUCKET_KEYS, BATCH, *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).alias(c) for c in STAT_COLUMNS]
    )
    before = log.current(before=first)
    if before is not None:
        # Joined after the sums, so that the readings are read and summed up only once.
        prior = before.select(*BUCKET_KEYS, *[F.col(c).alias(f"prior_{c}") for c in STAT_COLUMNS])
        cumulative = cumulative.join(prior, list(BUCKET_KEYS), "left").withColumns(
            {c: F.col(c) + F.coalesce(F.col(f"prior_{c}"), F.lit(0)) for c in STAT_COLUMNS}
        )
    log.write_commit(_with_means(cumulative, settings).select(*FEATURE_COLUMNS, *STAT_COLUMNS, BATCH), first, attempt)
    log.mark_applied(days, first, attempt)


def apply_daily_batches(
    spark: SparkSession,
    readings: DataFrame,
    table_path: str,
    quarantine_path: str,
    days_per_commit: int | None = 1,
    max_commits: int | None = None,
    closed_through: int | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> KeyedChangeLog:
    """Apply every pending closed day, ``days_per_commit`` days per commit (None: all at once).

    The newest arrival day counts as open unless ``closed_through`` reaches it.
    """
    log = KeyedChangeLog(spark, table_path, BUCKET_KEYS)
    days = pending_days(readings, log, closed_through)
    step = days_per_commit or max(len(days), 1)
    chunks = [days[i : i + step] for i in range(0, len(days), step)]
    for n, chunk in enumerate(chunks):
        if max_commits is not None and n >= max_commits:
            break
        apply_days(spark, readings, log, quarantine_path, chunk, settings)
    return log


def feature_table(log: KeyedChangeLog) -> DataFrame:
    """The feature table's current rows (site_id, date, week_day, day_period, norm_indoor, norm_outdoor)."""
    current = log.current()
    if current is None:
        raise ValueError(f"no batches applied under {log.path}")
    return current.select(*FEATURE_COLUMNS)


def _month_id(ts_text: str) -> F.Column:
    """``yyyyMM`` of valid time text, from its digits; the year 0000 counts as 0001, as ids below 100 are markers."""
    year, month = (F.substring(ts_text, start, length).try_cast("long") for start, length in ((1, 4), (6, 2)))
    return F.greatest(year, F.lit(1)) * 100 + month


STAGED = 1  # marker id of the staging step (quarantine is 0, months are yyyyMM)
CONTENT = "source_content"


def _month_contents(usable: DataFrame) -> dict[int, str]:
    """Row count and content hash of each measurement month; one row per month reaches the driver."""
    hashed = usable.select("month", F.xxhash64(*[c for c in usable.columns if c != "month"]).alias("h"))
    # Summed in three parts of 22 bits, which as whole numbers cannot overflow.
    parts = [F.sum(F.shiftrightunsigned("h", bits).bitwiseAND(F.lit(2**22 - 1))) for bits in (0, 22, 44)]
    rows = hashed.groupBy("month").agg(F.count(F.lit(1)), *parts).collect()
    return {int(month): ":".join(map(str, content)) for month, *content in rows}


def monthly_backfill(
    spark: SparkSession,
    readings: DataFrame,
    table_path: str,
    quarantine_path: str,
    max_months: int | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the per-site feature table one measurement month at a time, oldest first.

    A month is recorded as finished together with the content of its readings, so a
    rerun takes up new months and those that late readings have changed, and skips
    the rest.  The readings of these months are staged by month once; each month is
    then one commit that reads only its own staged partition.  Unusable rows go to the
    quarantine, which each run renews.  Returns the table read back.
    """
    log = KeyedChangeLog(spark, table_path, BUCKET_KEYS)
    attempt = new_attempt()
    quarantine_rows(readings, ("reading_id", "received_at")).write.mode("errorifexists").parquet(
        attempt_path(quarantine_path, 0, attempt)
    )
    log.mark_applied([0], 0, attempt)
    usable = valid_readings(readings, settings).select(
        "site_id", "ts_text", "outdoor_temp", "indoor_temp", "energy", _month_id("ts_text").alias("month")
    )
    contents = _month_contents(usable)
    finished = log.read_committed(join_path(table_path, "months"))
    done = {} if finished is None else {int(r[COMMIT]): r[CONTENT] for r in finished.select(COMMIT, CONTENT).distinct().collect()}
    todo = sorted(m for m, content in contents.items() if done.get(m) != content)[:max_months]
    if todo:
        attempt = new_attempt()
        staging = attempt_path(join_path(table_path, "staging"), STAGED, attempt)
        # One task for each month, or more for a large one, so that files stay few.
        usable.where(F.col("month").isin(todo)).hint("rebalance", F.col("month")).write.mode("errorifexists").partitionBy(
            "month"
        ).parquet(staging)
        log.mark_applied([STAGED], STAGED, attempt)
    for m in todo:
        attempt = new_attempt()
        month_rows = spark.read.parquet(join_path(staging, f"month={m}"))
        features = scaled_bucket_means(month_rows, ("site_id",), settings).withColumn(CONTENT, F.lit(contents[m]))
        features.write.mode("errorifexists").parquet(attempt_path(join_path(table_path, "months"), m, attempt))
        log.mark_applied([m], m, attempt)
    return backfilled_table(spark, table_path)


def backfilled_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The backfilled table: the recorded attempt of every finished month."""
    log = KeyedChangeLog(spark, table_path, BUCKET_KEYS)
    return log.read_committed(join_path(table_path, "months")).select(*FEATURE_COLUMNS)
