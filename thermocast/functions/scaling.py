"""Fixed-range scaling of temperatures.

Scaling maps ``lower`` to 0 and ``upper`` to 1 with constant bounds (default
-40 and 44 degrees).  The bounds are never learned from the data and results
are never clamped, so sensor fault values such as 85 or -127 scale to values
outside 0..1.  Nulls stay null and NaN stays NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermocast.settings import LOWER_BOUND, UPPER_BOUND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale(value: Column | str, lower: float = LOWER_BOUND, upper: float = UPPER_BOUND) -> Column:
    """``(value - lower) / (upper - lower)``."""
    return (_col(value) - F.lit(float(lower))) / F.lit(float(upper - lower))


def unscale(value: Column | str, lower: float = LOWER_BOUND, upper: float = UPPER_BOUND) -> Column:
    """Inverse of :func:`scale`: ``value * (upper - lower) + lower``."""
    return _col(value) * F.lit(float(upper - lower)) + F.lit(float(lower))


def outside_range(value: Column | str, lower: float = LOWER_BOUND, upper: float = UPPER_BOUND) -> Column:
    """True for a non-null value beyond the bounds (the bounds themselves are inside)."""
    v = _col(value)
    return v.isNotNull() & ((v < F.lit(float(lower))) | (v > F.lit(float(upper))))
