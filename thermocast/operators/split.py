"""Train/test splits and cross-validation folds.

``keyed_split`` decides each row from a seeded MD5 of its key columns, so the
split is the same on any partitioning, order or run, and repeated rows land on
the same side.  ``random_split`` draws per row with a seeded generator, as an
unkeyed table allows; it is repeatable for the same input and partitioning.
Both add an ``is_train`` column instead of returning two plans, so each row is
on exactly one side by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.hashing import keyed_fold, keyed_is_train
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

ARCHIVE_KEYS = ("site_id", "bucket_date", "day_period")

# DuckDB form of the keyed split of the feature archive with seed 42.
KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT *, CAST('0x' || substr(md5(concat_ws('|', '42', site_id, bucket_date, day_period)), 1, 8) AS BIGINT) % 100 < 70
          AS is_train
FROM feature_archive
"""


def keyed_split(
    df: DataFrame, keys: Sequence[str] = ARCHIVE_KEYS, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Adds ``is_train`` from the seeded hash of ``'seed|key1|key2|...'``."""
    return df.withColumn(
        "is_train",
        keyed_is_train([F.col(k) for k in keys], settings.split_seed, settings.train_fraction),
    )


def random_split(df: DataFrame, seed: int = 42, train_fraction: float = 0.7) -> DataFrame:
    """Adds ``is_train``, true with probability ``train_fraction`` under ``seed``."""
    return df.withColumn("is_train", F.rand(seed) < F.lit(train_fraction))


def with_folds(
    df: DataFrame, keys: Sequence[str] = ARCHIVE_KEYS, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Adds ``fold`` in ``0 .. num_folds-1`` from the hash of ``'fold|seed|keys...'``."""
    return df.withColumn("fold", keyed_fold([F.col(k) for k in keys], settings.split_seed, settings.num_folds))


def complete_rows(df: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows whose label and scaled outdoor value are both present (repeated rows kept)."""
    return df.where(F.col(settings.label).isNotNull() & F.col("norm_outdoor").isNotNull())


def training_rows(
    archive: DataFrame, keys: Sequence[str] = ARCHIVE_KEYS, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Complete archive rows on the training side of the keyed split."""
    return keyed_split(complete_rows(archive, settings), keys, settings).where("is_train")
