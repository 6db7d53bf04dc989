"""Comparing a query's DataFrame with rows from its reference SQL.

Rows are compared as multisets after normalising values: decimals and
floats to a tolerance, timestamps to naive datetimes, nested rows to plain
tuples, maps to sorted pairs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from shoplens.schemas import TABLES


def duckdb_over(data_dir: str, tables=None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``data_dir`` as a view under its name."""
    import os

    con = duckdb.connect()
    for name in tables or TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted(((normalise(k), normalise(v)) for k, v in value.items()), key=lambda kv: str(kv[0])))
    if hasattr(value, "asDict"):
        return tuple(sorted(((k, normalise(v)) for k, v in value.asDict(recursive=False).items()), key=lambda kv: kv[0]))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(normalise(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = []
    for row in rel.fetchall():
        out.append(tuple(normalise(_duck_value(row[i])) for i in idx))
    return out


def _duck_value(v):
    if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
        return v
    return v


def multiset_diff(left, right, limit: int = 5):
    """Rows only in ``left`` and rows only in ``right`` (at most ``limit`` of each)."""
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``DataFrame.explain`` prints, as a string."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
