"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

TABLES = ("drill_lines", "drill_cycles", "drill_units", "fault_codes")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:26]
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return _close(float(a), float(b), rel, abs_)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v, 12) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v, 12) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def mismatches(spark_df, con, sql: str, rel: float = 1e-5, abs_: float = 1e-9,
               abs_cols: dict | None = None, limit: int = 5) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        return problems
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    tol = [(abs_cols or {}).get(c, abs_) for c in cols]
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        bad = [cols[i] for i in range(len(cols)) if not _close(g[i], e[i], rel, tol[i])]
        if bad:
            problems.append(f"{bad}: spark={[g[cols.index(b)] for b in bad][:3]} "
                            f"duck={[e[cols.index(b)] for b in bad][:3]} row={g[:2]}")
            if len(problems) >= limit:
                break
    return problems
