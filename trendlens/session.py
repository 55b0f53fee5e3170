"""Session-level helpers: the shared work folder, dates and size-checked broadcasts."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (countries, stop words) are broadcast only while they stay below this.
MAX_BROADCAST_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    It is the session's ``spark.checkpoint.dir``. When that is unset (a laptop run),
    a folder under the SQL warehouse is used and registered as the checkpoint folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        found = f"{base}/_trendlens_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint writes under the context's folder; point it at the same place.
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a session setting for the queries in the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Have each query in the block delete its shuffle files when it ends.

    Without it they stay until the JVM collects garbage, so the shuffles of all steps of a
    long job lie on disk at once.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def shuffle_partitions(spark: SparkSession, parts: int) -> AbstractContextManager[None]:
    """Have the queries in the block shuffle into ``parts`` partitions."""
    return setting(spark, "spark.sql.shuffle.partitions", str(parts))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used where one intermediate result feeds several branches of a plan, so it is not
    recomputed per branch; it also cuts the lineage a lost executor would replay.
    """
    shared_dir(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        # The setting holds for queries that are planned under it, so plan this one anew.
        return df.select("*").checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking its size; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def latest_date(df: DataFrame, column: Column | str) -> _dt.date:
    """The greatest value of a date column: the default 'today' of a daily job."""
    col = F.col(column) if isinstance(column, str) else column
    got = df.agg(F.max(col).alias("d")).first()["d"]
    if got is None:
        raise ValueError("no dated rows to take the processing date from")
    return as_date(got)
