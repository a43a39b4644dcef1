"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("sanctioned_works", "recommended_works", "completed_works", "work_expenditure", "mp_allocation",
          "calamity_consent")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def compare(spark_rows, duck, columns, digits: int = 6, rel: float = 1e-9) -> list[str]:
    """Differences between two row lists (empty when they agree)."""
    a = sorted((tuple(_norm(r[c], digits) for c in columns) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
    for x, y in zip(a, b):
        if x == y:
            continue
        close = len(x) == len(y) and all(
            p == q or (isinstance(p, float) and isinstance(q, float)
                       and abs(p - q) <= max(abs(p), abs(q)) * rel + 10 ** -(digits - 1))
            for p, q in zip(x, y))
        if not close:
            problems.append(f"spark {x}\n  duck  {y}")
            if len(problems) > 5:
                break
    return problems
