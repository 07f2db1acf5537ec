"""Comparing a Spark result with rows from DuckDB as multisets, floats within a tolerance."""

from __future__ import annotations

import math

import duckdb

TABLES = ("customer_snapshots", "upload_lines", "score_requests", "model_versions", "drift_reports",
          "run_transforms", "stage_changes")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            if math.isnan(v):
                return (2, "nan")
            return (1, round(v, 6))
        if isinstance(v, tuple):
            return (3, tuple(k(x) for x in v))
        return (0, str(v)) if v is not None else (-1, "")
    return tuple(k(v) for v in row)


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return close(float(a), float(b), rel, abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_rows, duck_rows, rel=1e-6, abs_=1e-9) -> str | None:
    """None when both hold the same rows; else a short description of the first difference."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if not close(x, y, rel, abs_):
            return f"first differing row:\n spark {x}\n sql   {y}"
    return None
