"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "purchase_feed",
    "movie_users",
    "movie_titles",
    "movie_ratings",
    "labeled_pages",
    "regression_feed",
    "gps_fixes",
    "gps_payloads",
    "topic_records",
]


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, table_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Rows of ``spark_df`` equal rows of ``sql`` as a multiset (column order by name)."""
    cols, expected = duckdb_rows(table_dir, sql)
    got_cols = spark_df.columns
    assert set(cols) == set(got_cols), (cols, got_cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in row) for row in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_tol), (g, e)
