"""The warehouse: a Spark SQL database of managed parquet tables under one root folder.

Tables (posts, dimensions and word documents):

* ``tweets``          posts, no key, partitioned by ``tweet_date``
* ``tweets_staging``  the batch of an upsert, one row per merge key
* ``countries``       the country dimension
* ``users``, ``user_countries``
* ``search_pages``    landed pages, partitioned by the date of landing
* ``token_counts``    word documents, partitioned by ``date`` (text)

Partition-level replacement uses dynamic partition overwrite, and partitions that a
recomputation leaves empty are dropped with ``ALTER TABLE ... DROP PARTITION``.

A replacement can be stopped at any point. Its rows are first written to a scratch table of
a new name, then recorded, then applied. ``recover`` applies what was recorded but not
finished; whatever was not recorded has changed nothing. Scratch tables (``_stage_*``) of
stopped runs stay until someone drops them.

Sessions whose catalog forgets its tables (those without a metastore) find them again by
their folders under the root. Such a table is external for the catalog, which then deletes
no files of its own accord, so rows are always removed by overwriting them first.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens import schemas

DDL = {
    "tweets": ("tweet_id STRING, author_id STRING, tweet STRING, country_id STRING, "
               "tweet_date DATE", "tweet_date"),
    "tweets_staging": ("tweet_id STRING, author_id STRING, tweet STRING, tweet_date DATE, "
                       "country_id STRING", None),
    "countries": ("country_id STRING, country_name STRING, latitude DECIMAL(9,6), "
                  "longitude DECIMAL(9,6)", None),
    "users": ("user_id STRING, user_name STRING", None),
    "user_countries": ("user_id STRING, country_id STRING", None),
    "search_pages": ("page_id BIGINT, query_country STRING, fetched_at TIMESTAMP_NTZ, body STRING, "
                     "fetched_on DATE", "fetched_on"),
    "token_counts": ("doc_id STRING, country STRING, tokens ARRAY<STRUCT<token: STRING, n: BIGINT>>, "
                     "inserted_at TIMESTAMP_NTZ, date STRING", "date"),
}

# Merges write posts several times over; this codec takes less space than Spark's default.
CODEC = "zstd"

DATE_PARTITIONS = ("tweet_date", "fetched_on")
# Partition columns that follow from another one and need not be given.
DERIVED = {"fetched_on": "to_date(fetched_at)"}

# One row when a replacement is staged and one when it is applied; without dates it is of the whole table.
REPLACEMENT = "table string, staged string, dates array<string>, applied boolean"

RELATIONAL = ["tweets", "tweets_staging", "countries", "users", "user_countries"]

PUBLIC_COLUMNS = {
    "tweets": [f.name for f in schemas.TWEETS.fields],
    "tweets_staging": [f.name for f in schemas.TWEETS.fields],
    "search_pages": [f.name for f in schemas.SEARCH_PAGES.fields],
    "token_counts": [f.name for f in schemas.TOKEN_COUNTS.fields],
}


class Warehouse:
    """Handle on the warehouse database rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._stages: dict[str, str] = {}
        self.database = database or "trendlens_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/db'")

    # names and paths -------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _folder(self, table: str) -> str:
        return self.path("db", table)

    def _known(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _on_disk(self, table: str) -> bool:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder(table))
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

    def exists(self, table: str) -> bool:
        return self._known(table) or self._on_disk(table)

    def read(self, table: str) -> DataFrame:
        df = self.spark.table(self.name(table))
        cols = PUBLIC_COLUMNS.get(table)
        return df.select(*cols) if cols else df

    # DDL -----------------------------------------------------------------------------
    def create(self, table: str) -> None:
        """Create a table, or find it again where an earlier session has left it."""
        if self._known(table):
            return
        cols, part = DDL[table]
        parted = f" PARTITIONED BY ({part})" if part else ""
        found = self._on_disk(table)
        at = f" LOCATION '{_sql_text(self._folder(table))}'" if found else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet "
                       f"OPTIONS (compression '{CODEC}'){parted}{at}")
        if found and part:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def drop(self, table: str) -> None:
        if table in DDL and self.exists(table):
            self.create(table)
            self._insert(table, self.spark.createDataFrame([], DDL[table][0]), "static")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def reset_tables(self) -> None:
        """Drop the five relational tables and recreate them empty; documents stay."""
        for t in RELATIONAL:
            self.recover(t)
            self.drop(t)
        for t in RELATIONAL:
            self.create(t)

    def ensure(self, *tables: str) -> None:
        for t in tables:
            self.create(t)

    # writes ------------------------------------------------------------------------
    def _ordered(self, table: str, df: DataFrame, by_date: bool = False) -> DataFrame:
        """Columns in table order; partitioned writes are rebalanced by the partition column.

        The rebalance hint lets adaptive execution coalesce small date groups into few files
        and split a very large date across several tasks. Rows that lie ``by_date`` already are left where they are.
        """
        cols = [c.strip().split(" ")[0] for c in _split_columns(DDL[table][0])]
        out = df.withColumns({c: F.expr(DERIVED[c]) for c in cols if c in DERIVED and c not in df.columns}).select(*cols)
        part = DDL[table][1]
        return out.hint("rebalance", part) if part and not by_date else out

    def append(self, table: str, df: DataFrame) -> None:
        self.recover(table)
        self._ordered(table, df).write.insertInto(self.name(table), overwrite=False)

    def load(self, table: str, df: DataFrame) -> None:
        """Create and fill a table; the rows are recorded first, so it never stays empty after a stop."""
        self.stage(df, "load")
        self._record(table, self._stages["load"], None, False)
        self.recover(table)
        self.drop_stage("load")

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a whole unpartitioned table (the input must not read the same table)."""
        self.create(table)
        self._insert(table, df, "static")

    def replace_partitions(self, table: str, label: str, touched: list, by_date: bool = False) -> None:
        """Replace the partitions present in the copy staged as ``label``; drop the ``touched`` ones it lacks.

        ``by_date`` says that each file of the copy holds few partitions, so that its rows need no shuffle.
        """
        self._replace(table, label, [None if v is None else str(v) for v in touched], by_date)

    def replace_all(self, table: str, result: Callable[[], DataFrame], label: str) -> None:
        """Replace a whole table by ``result()``, which may read that table."""
        self.recover(table)
        self.stage(result(), label)
        self._replace(table, label, None)

    def _replace(self, table: str, label: str, dates: list[str | None] | None, by_date: bool = False) -> None:
        staged = self._stages[label]
        self._record(table, staged, dates, False)
        self._apply(table, staged, dates, by_date)
        self._record(table, staged, dates, True)
        self.drop_stage(label)

    def recover(self, table: str) -> None:
        """Create ``table`` if needed and finish the replacement that a stopped run has recorded for it.

        Call it before reading a table whose new content depends on the old one.
        """
        self.create(table)
        try:
            known = self.spark.read.schema(REPLACEMENT).parquet(self.path("_replacements")).where(F.col("table") == table)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        for row in known.groupBy("staged").agg(F.first("dates").alias("dates"), F.max("applied").alias("applied")).where("NOT applied").collect():
            self._apply(table, row.staged, row.dates)
            self._record(table, row.staged, row.dates, True)

    def _record(self, table: str, staged: str, dates: list[str | None] | None, applied: bool) -> None:
        self.spark.createDataFrame([(table, staged, dates, applied)], REPLACEMENT).coalesce(1) \
            .write.mode("append").parquet(self.path("_replacements"))

    def _apply(self, table: str, staged: str, dates: list[str | None] | None, by_date: bool = False) -> None:
        """Overwrite a table, or only the partitions in the staged copy; doing it again changes nothing."""
        rows = self.spark.table(self.name(staged)) if self._known(staged) else self.spark.read.parquet(self._folder(staged))
        self._insert(table, rows, "static" if dates is None else "dynamic", by_date)
        if dates:
            present = {r[0] for r in rows.select(F.col(DDL[table][1]).cast("string")).distinct().collect()}
            for value in dates:
                if value not in present:
                    self.drop_partition(table, value)

    def _insert(self, table: str, rows: DataFrame, mode: str, by_date: bool = False) -> None:
        """Overwrite the whole table (``static``) or the partitions that ``rows`` has (``dynamic``)."""
        # insertInto ignores the writer option, so the session value is switched for this
        # write only and the caller's setting is restored afterwards.
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key, None)
        self.spark.conf.set(key, mode)
        try:
            self._ordered(table, rows, by_date).write.insertInto(self.name(table), overwrite=True)
        finally:
            if before is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, before)

    def partitions(self, table: str) -> list:
        """Partition values of a table, from the catalog (no data is read)."""
        part = DDL[table][1]
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect():
            text = row[0].split("=", 1)[1]
            out.append(None if text == "__HIVE_DEFAULT_PARTITION__" else _unescape(text))
        if part in DATE_PARTITIONS:
            out = [None if v is None else _dt.date.fromisoformat(v) for v in out]
        return out

    def drop_partition(self, table: str, value) -> None:
        part = DDL[table][1]
        if value is None:
            spec = f"{part}=NULL"
        elif part in DATE_PARTITIONS:
            spec = f"{part}=DATE'{value}'"
        else:
            spec = f"{part}='{_sql_text(value)}'"
        columns = [c for c in _split_columns(DDL[table][0]) if not c.startswith(part + " ")]
        nothing = ", ".join(f"CAST(NULL AS {c.split(' ', 1)[1]})" for c in columns)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({spec}) SELECT {nothing} WHERE false")
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({spec})")

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new scratch table and read it back (cuts lineage).

        It takes the place of the one that this warehouse object staged under ``label`` before.
        """
        staged = f"_stage_{label}_{uuid.uuid4().hex[:12]}"
        df.write.format("parquet").option("compression", CODEC).saveAsTable(self.name(staged))
        self.drop_stage(label)
        self._stages[label] = staged
        return self.spark.table(self.name(staged))

    def drop_stage(self, label: str) -> None:
        if label in self._stages:
            self.drop(self._stages.pop(label))


def _split_columns(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur)
    return [c.strip() for c in out]


def _unescape(text: str) -> str:
    """Undo the %XX escaping of partition directory names."""
    from urllib.parse import unquote
    return unquote(text)


def _sql_text(value: str) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")
