"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter


def duckdb_rows(data_dir: str, sql: str):
    """Column names and rows of ``sql`` run by DuckDB over a data folder's tables."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_bag(rows, digits: int = 9) -> Counter:
    """Rows as a multiset, floats rounded to ``digits`` significant digits."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Return (ok, message): same columns and the same multiset of rows.

    Rows are paired after sorting on a coarse rounding of their floats, then
    compared with a relative tolerance, so summation order cannot matter.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(_norm(v, 17) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, 17) for v in r) for r in expected]
    if len(got) != len(exp):
        return False, f"got {len(got)} rows, expected {len(exp)}"

    def key(row):
        return repr(tuple(_norm(v, digits) for v in row))

    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        if not _close(g, e, rel):
            return False, f"first difference: got {g}, expected {e}"
    return True, f"{len(exp)} rows match"
