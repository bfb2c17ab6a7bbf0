"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("corpus_lines", "host_links", "hosts", "link_feed", "search_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.8e}") if digits > 9 else round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_df, con, sql: str, digits: int = 9, show: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    a, b = spark_rows(spark_df, digits), duck_rows(con, sql, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only spark: {list(only_a.items())[:show]}; only sql: {list(only_b.items())[:show]}")
