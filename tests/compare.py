"""Helpers to compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

RAW_TABLES = (
    "addresses",
    "users",
    "shop_orders",
    "order_items",
    "web_events",
    "products",
    "promos",
    "budget",
    "weather_responses",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same(df, con, sql, label=""):
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == list(cols), f"{label}: columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"{label}: {len(got)} rows, expected {len(expected)}"
    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    for g, e in zip(got, expected):
        assert g == e, f"{label}: {g} != {e}"
