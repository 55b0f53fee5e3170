"""Copying tables to and from a relational database over JDBC.

Writes go through Spark's JDBC writer in batches, from every task in parallel. Reads are
split into partitions on a column's range (``partitionColumn``/``lowerBound``/
``upperBound``/``numPartitions``); rows whose column is NULL land in the first partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the posts table in the relational store. Derby has no TEXT type and its
# JDBC driver rejects text bound to a CLOB, so TEXT becomes LONG VARCHAR (32,700 chars).
TWEETS_DDL = ("tweet_id VARCHAR(25) NOT NULL, author_id VARCHAR(50) NOT NULL, "
              "tweet LONG VARCHAR NOT NULL, tweet_date DATE, country_id VARCHAR(25)")


def execute_ddl(spark: SparkSession, url: str, statement: str, driver: str | None = None) -> None:
    """Run one DDL statement on the database from the Spark driver."""
    jvm = spark.sparkContext._jvm
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def write_table(df: DataFrame, url: str, table: str, driver: str | None = None,
                batch_size: int = 10_000, nullable_text: tuple[str, ...] = ()) -> None:
    """Append ``df`` to an existing table.

    Some dialects bind a NULL string with a type the database refuses for a VARCHAR
    column (Derby is one). For the ``nullable_text`` columns, rows are written in groups by
    which of those columns are NULL, and a NULL column is left out of the INSERT so the
    database stores its default NULL.
    """
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if driver:
        opts["driver"] = driver
    patterns = [()]
    for col in nullable_text:
        patterns = [p + (False,) for p in patterns] + [p + (True,) for p in patterns]
    for pattern in patterns:
        part = df
        for col, is_null in zip(nullable_text, pattern):
            part = part.where(F.col(col).isNull() if is_null else F.col(col).isNotNull())
        keep = [c for c in df.columns
                if not any(c == col and n for col, n in zip(nullable_text, pattern))]
        part.select(*keep).write.format("jdbc").options(**opts).mode("append").save()


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower=None, upper=None, num_partitions: int = 8, driver: str | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if driver:
        reader = reader.option("driver", driver)
    if partition_column and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
