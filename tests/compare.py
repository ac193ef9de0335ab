"""Helpers that compare Spark results with DuckDB statements of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["transactions", "purchase_rows", "reward_balances", "committed_offsets"]


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return ("bytes", bytes(v).hex())
    if isinstance(v, bool):
        return v
    if hasattr(v, "__float__") and not isinstance(v, int):
        return float(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) or not math.isnan(x) else float("inf")) for x in row)


def assert_same_rows(left, right, key_len=None):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    left = sorted(left, key=_sort_key)
    right = sorted(right, key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n{a}\n{b}"
