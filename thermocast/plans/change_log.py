"""A keyed table kept as a log of per-batch changes, written append-only.

Each batch writes, for the keys it touched, their complete new rows tagged
with its batch id.  A commit of one or more batches is written as a new
attempt folder ``changes/commit=<first batch>/attempt=<id>`` and then
recorded, with its attempt id, among the applied batches.  Readers use only
the latest recorded attempt of each commit, so:

* a batch is merged by key: touched keys are inserted or replaced, the rest stay;
* applying a batch again writes an equal attempt and records it; a stopped
  attempt that was never recorded is simply never read, and nothing is deleted;
* the state before batch ``n`` stays readable (``current(before=n)``), which is
  what makes recomputing a batch deterministic.

Batch ids are increasing integers (for daily batches, ``yyyymmdd``).  A key is
rewritten by every batch that touches it, so a log of many small batches outgrows
its table.  ``compact`` writes the table as it stands as a snapshot; from then on
readers take the snapshot and the commits after it, and skip all older changes.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocast.session import join_path, path_exists

BATCH = "batch"
COMMIT = "commit"
ATTEMPT = "attempt"

MARK_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.LongType()),
        T.StructField(COMMIT, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
        T.StructField("marked_at", T.DoubleType()),
    ]
)

#: One row for each commit whose changes a snapshot holds.
COVERED_SCHEMA = T.StructType(
    [
        T.StructField(COMMIT, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("last_batch", T.LongType()),
        T.StructField("marked_at", T.DoubleType()),
    ]
)


def new_attempt() -> str:
    """A fresh attempt id; the leading letter keeps it a string in partition discovery."""
    return "a" + uuid.uuid4().hex


def attempt_path(base: str, commit: int, attempt: str) -> str:
    return join_path(base, f"{COMMIT}={int(commit)}", f"{ATTEMPT}={attempt}")


class KeyedChangeLog:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    @property
    def changes_path(self) -> str:
        return join_path(self.path, "changes")

    @property
    def applied_path(self) -> str:
        return join_path(self.path, "applied")

    def write_commit(self, rows: DataFrame, commit: int, attempt: str | None = None) -> str:
        """Write rows carrying a ``batch`` column as a new attempt of commit ``commit``; returns the attempt id."""
        attempt = attempt or new_attempt()
        rows.write.mode("errorifexists").parquet(attempt_path(self.changes_path, commit, attempt))
        return attempt

    def write_batch(self, rows: DataFrame, batch: int) -> str:
        return self.write_commit(rows.withColumn(BATCH, F.lit(int(batch)).cast("long")), batch)

    def mark_applied(self, batches: Iterable[int], commit: int, attempt: str) -> None:
        """Record that ``attempt`` of ``commit`` holds ``batches``; only recorded attempts are read."""
        ids = sorted({int(b) for b in batches})
        if not ids:
            return
        now = time.time()
        marks = self.spark.createDataFrame([(b, int(commit), attempt, now) for b in ids], MARK_SCHEMA).coalesce(1)
        marks.write.mode("errorifexists").parquet(join_path(self.applied_path, new_attempt()))

    def _marks(self) -> DataFrame | None:
        if not path_exists(self.spark, self.applied_path):
            return None
        return self.spark.read.schema(MARK_SCHEMA).option("recursiveFileLookup", "true").parquet(self.applied_path)

    def applied(self) -> set[int]:
        marks = self._marks()
        if marks is None:
            return set()
        return {int(r[BATCH]) for r in marks.select(BATCH).distinct().collect()}

    def committed_attempts(self) -> DataFrame | None:
        """The latest recorded attempt of every commit: (commit, attempt)."""
        marks = self._marks()
        if marks is None:
            return None
        latest = marks.groupBy(COMMIT).agg(F.max_by(ATTEMPT, "marked_at").alias(ATTEMPT))
        return latest

    def read_committed(self, base: str) -> DataFrame | None:
        """Rows under ``base/commit=*/attempt=*`` that belong to recorded attempts."""
        attempts = self.committed_attempts()
        if attempts is None or not path_exists(self.spark, base):
            return None
        rows = self.spark.read.option("basePath", base).parquet(base)
        rows = rows.withColumn(COMMIT, F.col(COMMIT).cast("long")).withColumn(ATTEMPT, F.col(ATTEMPT).cast("string"))
        return rows.join(attempts, [COMMIT, ATTEMPT], "left_semi")

    def appended(self, before: int | None = None) -> DataFrame | None:
        """All rows of all commits (below ``before`` when given), for logs in which no key is written twice; None if empty."""
        rows = self.read_committed(self.changes_path)
        if rows is not None and before is not None:
            rows = rows.where(F.col(COMMIT) < F.lit(int(before)))
        return None if rows is None else rows.drop(BATCH, COMMIT, ATTEMPT)

    def compact(self) -> None:
        """Write the current table as a snapshot, so that reading it skips all changes up to now.

        Earlier changes stay on disk, and ``current(before=n)`` still answers for any batch.
        Call it between commits, from the process that writes them.
        """
        attempts = self.committed_attempts()
        if attempts is None:
            return
        snapshot = new_attempt()
        self._latest(None).drop(ATTEMPT).write.parquet(join_path(self.path, "snapshots", snapshot))
        last_batch = self._marks().agg(F.max(BATCH)).first()[0]
        covered = attempts.select(
            COMMIT, ATTEMPT, F.lit(snapshot).alias("snapshot"), F.lit(last_batch).alias("last_batch"), F.lit(time.time()).alias("marked_at")
        )
        # Written last: a snapshot counts once its commits are recorded.
        covered.coalesce(1).write.parquet(join_path(self.path, "covered", snapshot))

    def _covered(self, before: int | None) -> DataFrame | None:
        """The commits in the newest snapshot that holds no batch from ``before`` on; None without one."""
        path = join_path(self.path, "covered")
        if not path_exists(self.spark, path):
            return None
        covered = self.spark.read.schema(COVERED_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
        if before is not None:
            covered = covered.where(F.col("last_batch") < F.lit(int(before)))
        newest = covered.agg(F.max_by("snapshot", "marked_at").alias("snapshot")).first()["snapshot"]
        return None if newest is None else covered.where(F.col("snapshot") == newest)

    def _since_snapshot(self, before: int | None) -> DataFrame | None:
        """Changes that ``current`` has to look at: a snapshot and the commits it does not hold, or all."""
        covered = self._covered(before)
        if covered is None:
            return self.read_committed(self.changes_path)
        snapshot = covered.first()["snapshot"]
        rows = self.spark.read.parquet(join_path(self.path, "snapshots", snapshot)).withColumn(ATTEMPT, F.lit(snapshot))
        newer = self.committed_attempts().join(covered, [COMMIT, ATTEMPT], "left_anti").collect()
        if newer:
            # Only these folders are listed and read, as many as there were commits since the snapshot.
            paths = [attempt_path(self.changes_path, r[COMMIT], r[ATTEMPT]) for r in newer]
            changes = self.spark.read.option("basePath", self.changes_path).parquet(*paths)
            rows = changes.withColumn(COMMIT, F.col(COMMIT).cast("long")).unionByName(rows)
        return rows

    def _latest(self, before: int | None) -> DataFrame | None:
        changes = self._since_snapshot(before)
        if changes is None:
            return None
        if before is not None:
            changes = changes.where(F.col(BATCH) < F.lit(int(before)))
        latest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc(), F.col(COMMIT).desc())
        return changes.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank")

    def current(self, before: int | None = None) -> DataFrame | None:
        """Per key, the row of the latest batch (below ``before`` when given); None if empty."""
        rows = self._latest(before)
        return None if rows is None else rows.drop(BATCH, COMMIT, ATTEMPT)
