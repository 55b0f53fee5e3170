"""Storms in the post stream: many accounts mentioning the same account within minutes.

Posts arrive as parquet files in a landing folder, in order of delivery. Each micro-batch is handled
in ``foreachBatch``, and every write is keyed by the batch id:

* ``seen/batch_id=N``             the posts that the batch was the first to deliver;
* ``mentions/day=D/batch_id=N``   whom they name, once for each post and account;
* ``runs/batch_id=N``             runs of mentions that the batch began, changed or took up in others.

A late post may lengthen a run or join two, so a batch works out anew the runs that its mentions
touch, from the mentions of those accounts in that time. A batch that is repeated after a stop
overwrites its own output and reads only what earlier batches wrote. The stored tables are the
state, so no post is too late to count.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens import schemas
from trendlens.operators.reports import mentions
from trendlens.session import broadcast_if_small
from trendlens.streaming.pages import overwrite_partitions

SEEN = "post_id string, batch_id long"
MENTIONS = "user_id string, at timestamp_ntz, author_id string, post_id string, day date, batch_id long"
RUNS = "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, n_posts long, n_accounts long, gone boolean, batch_id long"


def named_accounts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Whom each post names: user_id, at, author_id and post_id, once for each post and account.

    A handle counts if exactly one user has it, in any case; authors who name themselves don't.
    """
    handles = (users.where("user_name IS NOT NULL").groupBy(F.lower("user_name").alias("handle"))
               .agg(F.count(F.lit(1)).alias("n"), F.first("user_id").alias("user_id")).where("n = 1").select("handle", "user_id"))
    found = mentions(posts.withColumnRenamed("text", "tweet"), ["post_id", "author_id", "created_at"])
    return (found.join(handles, "handle").where("user_id <> author_id")
            .select("user_id", F.col("created_at").alias("at"), "author_id", "post_id").distinct())


def mention_runs(named: DataFrame, gap: str) -> DataFrame:
    """Longest runs of posts naming an account, each at most ``gap`` after the one before.

    Runs are found among the different times only, so an account that everyone names at once
    adds no more rows to its window than there are seconds.
    """
    by_time = Window.partitionBy("user_id").orderBy("at")
    opens = F.coalesce(F.col("at") > F.lag("at").over(by_time) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    times = named.select("user_id", "at").distinct().withColumn("opens", F.when(opens, F.col("at")))
    starts = times.select("user_id", "at", F.last("opens", ignorenulls=True).over(by_time).alias("started_at"))
    return (named.join(starts, ["user_id", "at"]).groupBy("user_id", "started_at", "author_id")
            .agg(F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("n"))
            .groupBy("user_id", "started_at").agg(F.max("ended_at").alias("ended_at"), F.sum("n").alias("n_posts"),
                                                  F.count(F.lit(1)).alias("n_accounts")))


class MentionStream:
    """Paths and processing of one watch over the post stream, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, users: DataFrame, gap: str = "10 MINUTES", min_accounts: int = 5):
        self.spark, self.root, self.users = spark, root.rstrip("/"), users
        self.gap, self.min_accounts = gap, min_accounts

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def runs(self, before: int | None = None) -> DataFrame:
        """All runs as they stand now, or as they stood before a batch: the newest version of each."""
        rows = self._read("runs", RUNS)
        rows = rows if before is None else rows.where(F.col("batch_id") < before)
        newest = F.max(F.struct("batch_id", "ended_at", "n_posts", "n_accounts", "gone")).alias("r")
        return rows.groupBy("user_id", "started_at").agg(newest).where("NOT r.gone").select(
            "user_id", "started_at", "r.ended_at", "r.n_posts", "r.n_accounts")

    def storms(self) -> DataFrame:
        """Runs in which enough different accounts take part."""
        return self.runs().where(F.col("n_accounts") >= self.min_accounts)

    def process(self, posts: DataFrame, batch_id: int) -> None:
        batch = F.lit(batch_id).cast("long")
        first = (posts.groupBy("post_id").agg(F.min(F.struct("delivery_id", "author_id", "created_at", "text")).alias("p"))
                 .select("post_id", "p.author_id", "p.created_at", "p.text"))
        ids = broadcast_if_small(posts.select("post_id").distinct())
        earlier = self._read("seen", SEEN).where(F.col("batch_id") < batch_id).join(ids, "post_id", "left_semi").select("post_id")
        fresh = first.join(earlier, "post_id", "left_anti")
        named = named_accounts(fresh, self.users).withColumns({"day": F.to_date("at"), "batch_id": batch})
        overwrite_partitions(named, ["day", "batch_id"], self.path("mentions"))
        overwrite_partitions(fresh.select("post_id", batch.alias("batch_id")), "batch_id", self.path("seen"))
        self._update_runs(batch_id)

    def _update_runs(self, batch_id: int) -> None:
        known = self._read("mentions", MENTIONS).where(F.col("batch_id") <= batch_id)
        gap = F.expr(f"INTERVAL {self.gap}")
        touched = known.where(F.col("batch_id") == batch_id).groupBy("user_id").agg(F.min("at").alias("low"), F.max("at").alias("high"))
        near = (self.runs(batch_id).join(touched, "user_id")
                .where((F.col("ended_at") + gap >= F.col("low")) & (F.col("started_at") <= F.col("high") + gap))
                .select("user_id", "started_at", "ended_at"))
        # Runs lie more than a gap apart, so nothing outside these times belongs to a run that changes.
        spans = (touched.unionByName(near.select("user_id", F.col("started_at").alias("low"), F.col("ended_at").alias("high")))
                 .groupBy("user_id").agg(F.min("low").alias("low"), F.max("high").alias("high")))
        low, high = spans.agg(F.to_date(F.min("low")), F.to_date(F.max("high"))).first()
        if low is None:
            return
        named = (known.where(F.col("day").between(F.lit(low), F.lit(high))).join(spans, "user_id")
                 .where(F.col("at").between(F.col("low"), F.col("high"))).select("user_id", "at", "author_id", "post_id"))
        new = mention_runs(named, self.gap).withColumn("gone", F.lit(False))
        merged = near.join(new.select("user_id", "started_at"), ["user_id", "started_at"], "left_anti").select(
            "user_id", "started_at", "ended_at", F.lit(0).cast("long").alias("n_posts"), F.lit(0).cast("long").alias("n_accounts"),
            F.lit(True).alias("gone"))
        overwrite_partitions(new.unionByName(merged).withColumn("batch_id", F.lit(batch_id).cast("long")), "batch_id", self.path("runs"))

    def start(self, landing: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Start watching the landing folder (files are taken oldest first)."""
        reader = self.spark.readStream.schema(schemas.STREAM_POSTS).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        writer = reader.load(landing).writeStream.foreachBatch(self.process).option("checkpointLocation", self.path("_checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
