"""Comparing a Spark result with a DuckDB query of the expected result over the same tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "as_tuple"):  # Decimal
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        if v[0] == "f":
            out.append(("f", round(v[1], 6)))
        else:
            out.append(v)
    return repr(out)


def _close(a, b, tol):
    if a[0] == "f" and b[0] == "f":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(df, base_dir: str, sql: str, ordered: bool = False, tol: float = 1e-9):
    """The DataFrame and the SQL give the same multiset of rows (same column names)."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, ref_rows = duckdb_rows(base_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
