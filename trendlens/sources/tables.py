"""Reading the stored tables of a snapshot folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens import schemas

SCHEMAS = {
    "countries": schemas.COUNTRIES,
    "stop_words": schemas.STOP_WORDS,
    "users": schemas.USERS,
    "search_pages": schemas.SEARCH_PAGES,
    "stream_posts": schemas.STREAM_POSTS,
    "tweets": schemas.TWEETS,
    "token_counts": schemas.TOKEN_COUNTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def table_select(df: DataFrame, columns: list[str] | str = "*",
                 condition: Column | str | None = None) -> DataFrame:
    """Scan a table with the caller's columns and predicate; by default everything.

    The predicate and projection are plain DataFrame operations, so Catalyst pushes them
    into the scan (``PushedFilters`` / ``ReadSchema``) and prunes date partitions.
    """
    out = df
    if condition is not None:
        out = out.where(F.expr(condition) if isinstance(condition, str) else condition)
    if columns != "*":
        cols = [c.strip() for c in columns.split(",")] if isinstance(columns, str) else columns
        out = out.select(*cols)
    return out
