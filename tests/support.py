"""Helpers: DuckDB views over a folder of tables, and order-insensitive frame comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    """A comparable, JSON-friendly form of one cell."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        value = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, np.ndarray):
        return [_plain(v) for v in value.tolist()]
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def spark_rows(df) -> list[list]:
    return [[_plain(v) for v in row] for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[list]]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = [[_plain(v) for v in row] for row in result.fetchall()]
    return names, rows


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    return a == b


def _rounded(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return [_rounded(v) for v in value]
    if isinstance(value, dict):
        return {k: _rounded(v) for k, v in value.items()}
    return value


def _sort_key(row):
    return json.dumps(_rounded(row), default=str, sort_keys=True)


def assert_same_rows(actual: list[list], expected: list[list], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    left = sorted(actual, key=_sort_key)
    right = sorted(expected, key=_sort_key)
    for a, b in zip(left, right):
        assert _close(a, b), f"{label}: row differs\n  got      {a}\n  expected {b}"
