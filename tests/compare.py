"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["quotes", "quote_lines", "quote_messages", "symbol_lines", "bar_store", "alert_messages", "bar_versions"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(x) if isinstance(x, float) else x)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(spark_rows, duck_rows, key_cols: int | None = None) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats with a relative tolerance.

    Rows are matched after sorting on their non-float values (or on the
    first ``key_cols`` columns when given).
    """
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"

    def sort_key(r):
        cols = r[:key_cols] if key_cols else [x for x in r if not isinstance(x, float)]
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in cols) + (
            tuple(str(x) for x in r),
        )

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference:\n spark {ra}\n sql   {rb}"
    return True, ""
