"""Column expressions: calendar keys, scaling, seeded hashes and SQL functions."""

from thermocast.functions.hashing import hash_bucket, keyed_fold, keyed_is_train
from thermocast.functions.scaling import outside_range, scale, unscale
from thermocast.functions.sql import register_sql_functions
from thermocast.functions.timeparts import (
    calendar_columns,
    calendar_date,
    day_period,
    iso_weekday,
    measurement_time,
)

__all__ = [
    "calendar_columns",
    "calendar_date",
    "day_period",
    "hash_bucket",
    "iso_weekday",
    "keyed_fold",
    "keyed_is_train",
    "measurement_time",
    "outside_range",
    "register_sql_functions",
    "scale",
    "unscale",
]
