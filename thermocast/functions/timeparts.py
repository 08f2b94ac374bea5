"""Calendar keys of a measurement time, as column expressions.

A measurement time arrives as text in the layout ``yyyy-MM-dd'T'HH:mm``
(wall-clock minute, no zone).  Text is taken exactly as stored: it is valid
only when it has that layout, upper-case ``T`` included, and names a real
date, an hour 00-23 and a minute 00-59.  Anything else (surrounding spaces,
seconds, a zone suffix, ``24:00``, 30 February, the empty text) gives null.

Text of that layout is cast to ``TIMESTAMP_NTZ``, so no session time
zone or daylight-saving rule ever moves it.  Everything here is a native
Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermocast.settings import PERIOD_EDGES

# Exactly 16 characters: four-digit year, two-digit month, day, hour and minute.
TIME_LAYOUT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measurement_time(ts_text: Column | str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of valid time text, else null."""
    text = _col(ts_text)
    well_formed = (F.length(text) == 16) & text.rlike(TIME_LAYOUT_REGEX)
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a wall-clock time or a date as ``yyyy-MM-dd`` text.

    Goes through ``DATE`` and a cast, so no session time zone is involved.
    """
    return F.to_date(_col(ts)).cast("string")


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday: Monday 1 to Sunday 7 (``dayofweek`` would put Sunday first)."""
    return (F.weekday(_col(ts)) + F.lit(1)).cast("int")


def day_period(ts: Column | str, edges: Sequence[int] = PERIOD_EDGES) -> Column:
    """Part of the day, numbered from 1; ``edges`` are the hours where parts 2.. begin.

    With the default edges 6, 10 and 20: hours 0-5 give 1, 6-9 give 2, 10-19 give 3
    and 20-23 give 4.  A null time gives null, never the last part.
    """
    hour = F.hour(_col(ts))
    expr = F.when(hour < edges[0], F.lit(1))
    for i, edge in enumerate(edges[1:], start=2):
        expr = expr.when(hour < edge, F.lit(i))
    return expr.when(hour >= edges[-1], F.lit(len(edges) + 1)).cast("int")


def calendar_columns(ts: Column | str, edges: Sequence[int] = PERIOD_EDGES) -> dict[str, Column]:
    """``date``, ``week_day`` and ``day_period`` of a parsed time, for ``withColumns``."""
    return {
        "date": calendar_date(ts),
        "week_day": iso_weekday(ts),
        "day_period": day_period(ts, edges),
    }
