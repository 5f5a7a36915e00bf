"""Comparison of Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("retail_lines", "product_labels", "customers_snapshot", "customers_monthly")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query, as messages (empty when equal)."""
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    spark_cols = spark_df.columns
    problems = []
    if duck_cols != spark_cols:
        problems.append(f"columns differ: spark={spark_cols} duck={duck_cols}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark={len(left)} duck={len(right)}")
    for a, b in zip(left, right):
        bad = [c for c, x, y in zip(spark_cols, a, b) if not _close(x, y, tol)]
        if bad:
            problems.append(f"row differs in {bad}: spark={a} duck={b}")
            if len(problems) > 5:
                break
    return problems
