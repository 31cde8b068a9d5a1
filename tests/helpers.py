"""Comparison of Spark results with plain-SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("purchase_orders", "order_items", "order_status_feed")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(root: str, sql: str):
    con = duck(root)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same_rows(actual, expected, what=""):
    a, e = normalize(actual), normalize(expected)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"{what}: {len(a)} rows vs {len(e)} expected\nmissing: {missing}\nextra: {extra}")


def assert_matches_sql(df, root: str, sql: str, what: str = ""):
    assert_same_rows(spark_rows(df), sql_rows(root, sql), what)
