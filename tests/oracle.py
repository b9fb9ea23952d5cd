"""Run DuckDB SQL over the same Parquet tables and compare its rows with Spark rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TOLERANCE = 1e-9


def duck_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v):
    """Plain comparable value: Rows and dicts become tuples, NaN becomes None."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (4, str(v))


def close(a, b, tol: float = TOLERANCE) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, tables: str, sql: str, tol: float = TOLERANCE) -> None:
    cols, expected = duck_rows(tables, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = sorted((normal(tuple(r)) for r in spark_df.collect()), key=_sort_key)
    want = sorted((normal(r) for r in expected), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert close(g, w, tol), (g, w)
