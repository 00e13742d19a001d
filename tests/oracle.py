"""Compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from halyard.plans import sql as reference_sql
from halyard.sources.tables import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 4):.4f}")
        return (1, repr(v))
    return tuple(k(v) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
            if math.isnan(fa) or math.isnan(fb):
                return math.isnan(fa) and math.isnan(fb)
            return math.isclose(fa, fb, rel_tol=1e-7, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, folder: str, name: str, sql: str | None = None) -> None:
    """Assert the DataFrame equals the reference SQL's rows, as a multiset."""
    statement = sql or reference_sql.load(name)
    con = duck(folder)
    cur = con.execute(statement)
    expected_cols = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    actual_cols = df.columns
    assert actual_cols == expected_cols, f"{name}: columns {actual_cols} != {expected_cols}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(actual) == len(expected), f"{name}: {len(actual)} rows != {len(expected)} expected"
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        if not _same(a, e):
            raise AssertionError(f"{name}: row {i} differs\n  spark:  {a}\n  oracle: {e}")
