"""Quantiles from daily sketches against the sorted measurements."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import duckdb_frame
from thermocast import jobs
from thermocast.operators import temperature_quantiles as quantiles
from thermocast.operators.time_weighted import MEASUREMENTS_SQL

READINGS = "reading_id long, site_id long, ts_text string, outdoor_temp double, indoor_temp double, energy double, received_at timestamp_ntz"
MONTHS_SQL = f"""
SELECT site_id, substr(date, 1, 7) AS period, list(indoor_temp) AS temperatures FROM ({MEASUREMENTS_SQL})
WHERE ts IS NOT NULL AND indoor_temp BETWEEN -40 AND 44 GROUP BY ALL
"""


def ranks_are_right(row, values, error):
    for name, rank in (("low", 0.05), ("median", 0.5), ("high", 0.95)):
        below, up_to = np.mean(values < row[name]), np.mean(values <= row[name])
        assert below - error <= rank <= up_to + error


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_each_month_of_each_site(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = {(r["site_id"], r["period"]): r for r in jobs.site_temperature_quantiles(spark, folder).collect()}
    expected = {(site, month): np.array(values) for site, month, values in duckdb_frame(folder, MONTHS_SQL).itertuples(index=False)}
    assert found and found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key]["reading_rows"] == len(values)
        ranks_are_right(found[key], values, 0.02)


def test_any_range_of_days_of_a_busy_site(spark):
    rng = np.random.default_rng(6)
    start, values = datetime(2024, 3, 1), rng.gamma(2, 4, 40_000).round(2).clip(0, 44)
    rows = [(i, 1, (start + timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M"), 5.0, float(v), None, start) for i, v in enumerate(values)]
    rows += [(-1, 2, None, 5.0, 20.0, None, start), (-2, 2, "2024-03-01T00:00", 5.0, None, None, start), (-3, 2, "2024-03-01T00:00", 5.0, 85.0, None, start), rows[0]]
    sketches = quantiles.daily_sketches(spark.createDataFrame(rows, READINGS)).cache()
    for first, last in ((0, 0), (2, 11), (0, 27)):
        days = sketches.where(F.col("day").between(*[(start + timedelta(days=d)).date() for d in (first, last)]))
        (row,) = quantiles.temperature_quantiles(days, F.lit("all")).collect()
        chosen = values[first * 1440 : (last + 1) * 1440]
        assert (row["site_id"], row["reading_rows"]) == (1, len(chosen))
        ranks_are_right(row, chosen, 0.02)
    assert quantiles.temperature_quantiles(sketches.limit(0), F.lit("all")).count() == 0
