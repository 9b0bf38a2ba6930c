"""Comparing a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from drawline.sources.tables import LENDING_TABLES


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LENDING_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def compare_rows(spark_cols, spark_rows, duck_cols, duck_rows, ordered: bool = False) -> list[str]:
    """Differences between two results (empty when equal); column names must match in order."""
    if list(spark_cols) != list(duck_cols):
        return [f"columns differ: {spark_cols} vs {duck_cols}"]
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(s) != len(d):
        return [f"row counts differ: spark {len(s)} vs duckdb {len(d)}"]
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    problems = []
    for i, (x, y) in enumerate(zip(s, d)):
        if not all(same(a, b) for a, b in zip(x, y)):
            problems.append(f"row {i}: spark {x} vs duckdb {y}")
            if len(problems) > 5:
                break
    return problems
