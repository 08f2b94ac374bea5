"""Helpers to compare Spark results with DuckDB results as unordered bags of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sites", "readings", "upload_lines", "scoring_requests", "feature_archive", "events")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class Rows:
    """Column names and row tuples, keeping null and NaN apart."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)

    def itertuples(self, index=False):
        return iter(self.rows)


def duckdb_frame(tables_dir: str, sql: str) -> Rows:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def _normalise(df) -> list[tuple]:
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if v is None:
                vals.append(("~", "null"))
            elif isinstance(v, float) and math.isnan(v):
                vals.append(("~", "nan"))
            elif isinstance(v, (pd.Timestamp, np.datetime64, datetime.datetime)):
                vals.append(("t", pd.Timestamp(v).isoformat()))
            elif isinstance(v, (list, tuple)):
                vals.append(("s", repr(list(v))))
            elif isinstance(v, (bool, np.bool_)):
                vals.append(("b", bool(v)))
            elif isinstance(v, (int, np.integer)):
                vals.append(("n", float(v)))
            elif isinstance(v, (float, np.floating)):
                vals.append(("n", float(v)))
            else:
                vals.append(("s", str(v)))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((k, round(v, 6) if isinstance(v, float) else v) for k, v in r))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a[1] == b[1]


def assert_same_rows(spark_df, expected, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    assert len(spark_df) == len(expected), (len(spark_df), len(expected))
    got, exp = _normalise(spark_df), _normalise(expected)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y, rel, abs_tol) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def to_pandas(df) -> Rows:
    return Rows(df.columns, df.collect())
