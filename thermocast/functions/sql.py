"""The calendar and scaling rules as functions callable by name from SQL.

``register_sql_functions`` creates six session-scoped SQL functions whose
bodies are plain SQL expressions.  Spark inlines them into the query plan, so
calling them from SQL costs the same as writing the expressions out, with no
Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

FUNCTION_NAMES = (
    "reading_date",
    "reading_week_day",
    "reading_day_period",
    "scale_indoor",
    "scale_outdoor",
    "unscale_temperature",
)


def _time_sql(arg: str) -> str:
    parts = ", ".join(
        f"CAST(substring({arg}, {start}, {length}) AS INT)"
        for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
    )
    return (
        f"CASE WHEN length({arg}) = 16 AND {arg} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}$' "
        f"THEN try_make_timestamp_ntz({parts}, 0) END"
    )


def _period_sql(ts: str, edges) -> str:
    branches = [f"WHEN hour({ts}) < {edges[0]} THEN 1"]
    branches += [f"WHEN hour({ts}) < {e} THEN {i}" for i, e in enumerate(edges[1:], start=2)]
    branches.append(f"WHEN hour({ts}) >= {edges[-1]} THEN {len(edges) + 1}")
    return "CASE " + " ".join(branches) + " END"


def function_definitions(settings: ModelSettings = DEFAULT_SETTINGS) -> dict[str, str]:
    """``CREATE TEMPORARY FUNCTION`` statements keyed by function name."""
    ts = _time_sql("ts_text")
    lo, span = settings.lower_bound, settings.span
    return {
        "reading_date": f"CREATE OR REPLACE TEMPORARY FUNCTION reading_date(ts_text STRING) RETURNS STRING "
        f"RETURN date_format({ts}, 'yyyy-MM-dd')",
        "reading_week_day": f"CREATE OR REPLACE TEMPORARY FUNCTION reading_week_day(ts_text STRING) RETURNS INT "
        f"RETURN CAST(weekday({ts}) + 1 AS INT)",
        "reading_day_period": f"CREATE OR REPLACE TEMPORARY FUNCTION reading_day_period(ts_text STRING) RETURNS INT "
        f"RETURN {_period_sql(ts, settings.period_edges)}",
        "scale_indoor": f"CREATE OR REPLACE TEMPORARY FUNCTION scale_indoor(t DOUBLE) RETURNS DOUBLE "
        f"RETURN (t - CAST({lo!r} AS DOUBLE)) / CAST({span!r} AS DOUBLE)",
        "scale_outdoor": f"CREATE OR REPLACE TEMPORARY FUNCTION scale_outdoor(t DOUBLE) RETURNS DOUBLE "
        f"RETURN (t - CAST({lo!r} AS DOUBLE)) / CAST({span!r} AS DOUBLE)",
        "unscale_temperature": f"CREATE OR REPLACE TEMPORARY FUNCTION unscale_temperature(x DOUBLE) RETURNS DOUBLE "
        f"RETURN x * CAST({span!r} AS DOUBLE) + CAST({lo!r} AS DOUBLE)",
    }


def register_sql_functions(spark: SparkSession, settings: ModelSettings = DEFAULT_SETTINGS) -> tuple[str, ...]:
    """Register the six rules for this session and return their names."""
    for statement in function_definitions(settings).values():
        spark.sql(statement)
    return FUNCTION_NAMES
