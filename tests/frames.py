"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck(folder: str | None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project tables of ``folder``, if given, as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("match_docs", "venue_map", "roster", "fixtures") if folder else ():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-6) -> str | None:
    """None when equal as multisets (doubles within ``tol``), else a short report."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    a = sorted(got, key=_key)
    b = sorted(want, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"width {len(x)} != {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(v)):
                    return f"row {x} != {y}"
            elif u != v:
                return f"row {x} != {y}"
    return None
