"""Seeded hash buckets that do not depend on partitioning, order or run.

A row's bucket is the first 8 hex digits of the MD5 of its key parts joined
with ``|``, read as an unsigned integer, modulo ``modulus``.  The same value is
easy to compute in any SQL engine, so splits and folds can be checked
independently.  Key parts must be non-null: ``concat_ws`` skips nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(part: Column | str | int) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def hash_bucket(parts: list[Column | str | int], modulus: int) -> Column:
    """Bucket in ``0 .. modulus-1`` of the text ``'p1|p2|...'``.

    Plain strings and integers are literal parts; pass ``F.col(name)`` for columns.
    """
    text = F.concat_ws("|", *[_as_text(p) for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(modulus)).cast("long")


def keyed_is_train(keys: list[Column], seed: int = 42, train_fraction: float = 0.7) -> Column:
    """True when the row's bucket of ``'seed|keys...'`` modulo 100 is below the training share."""
    return hash_bucket([seed, *keys], 100) < F.lit(int(round(train_fraction * 100)))


def keyed_fold(keys: list[Column], seed: int = 42, num_folds: int = 3) -> Column:
    """Fold number of ``'fold|seed|keys...'`` modulo ``num_folds``, as an int."""
    return hash_bucket(["fold", seed, *keys], num_folds).cast("int")
