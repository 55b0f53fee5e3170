"""Helpers that run a DuckDB statement over the stored tables and compare row multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["countries", "country_regions", "stop_words", "users", "search_pages", "tweets", "token_counts", "stream_posts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_cols, s_rows, duck_cols, d_rows, limit: int = 5) -> str | None:
    """None when both results hold the same rows (order ignored), else a short report."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = Counter(tuple(norm(x) for x in r) for r in s_rows)
    b = Counter(tuple(norm(x) for x in r) for r in d_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
