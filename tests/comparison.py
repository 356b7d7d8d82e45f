"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("sale_records", "product_catalog", "growth_estimates", "estimate_periods", "transaction_feed")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def compare(spark_df, data_dir: str, sql: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    names, expected = duckdb_rows(data_dir, sql)
    got_names = spark_df.columns
    problems = []
    if list(names) != list(got_names):
        problems.append(f"columns differ: spark={got_names} duckdb={names}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} duckdb={len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if len(problems) >= max_report:
            break
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"spark={g}\n      duckdb={w}")
    return problems
