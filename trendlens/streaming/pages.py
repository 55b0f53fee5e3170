"""Continuous ingest of landed search pages.

Pages arrive as parquet files in a landing folder and are read with ``readStream``. Each
micro-batch is handled in ``foreachBatch`` and every write is keyed by the batch id:

* ``posts/batch_id=N``        the batch's new (post, country) rows, first arrival kept;
* ``quarantine/batch_id=N``   rejected pages and posts with the reason and raw item;
* ``count_deltas/date=D/batch_id=N`` word counts of the batch's new posts;
* ``docs/date=D``             ranked daily documents of the dates the batch touched;
* ``windows/window_end=D``    two-day top ten for windows ending on touched dates.

A replayed batch (after a stop, from the checkpoint) overwrites exactly its own output and
excludes itself when looking up earlier arrivals, so restarts neither lose nor repeat rows.
A stream writes only the results it is asked for and those that they are made from.
No streaming state store is needed: the stored tables are the state.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens import schemas
from trendlens.functions.text import clean_text, post_date
from trendlens.operators import tokens as TK
from trendlens.session import broadcast_if_small
from trendlens.sources import search_pages as SP

POSTS_SCHEMA = "tweet_id string, author_id string, tweet string, tweet_date date, country_id string, batch_id long"
DELTAS_SCHEMA = "country string, token string, n long, date date, batch_id long"

# Each result of a stream with the stored results it is made from.
RESULTS = {"quarantine": [], "posts": [], "counts": ["posts"], "docs": ["posts", "counts"],
           "windows": ["posts", "counts"]}


def overwrite_partitions(df: DataFrame, columns: str | list[str], path: str) -> None:
    """Replace only the partitions of ``path`` present in ``df`` (idempotent on replay)."""
    (df.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(columns).parquet(path))


class PageStream:
    """Paths and processing of one streaming ingest rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, stop_words: DataFrame,
                 min_count: int = 2, k: int = 10, days: int = 2, results: Iterable[str] = tuple(RESULTS)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stop_words = stop_words
        self.min_count, self.k, self.days = min_count, k, days
        results = list(results)
        self.results = {*results, *(source for r in results for source in RESULTS[r])}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reading stored state --------------------------------------------------------
    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def posts(self) -> DataFrame:
        return self._read("posts", POSTS_SCHEMA)

    def deltas(self) -> DataFrame:
        return self._read("count_deltas", DELTAS_SCHEMA)

    # -- one micro-batch -------------------------------------------------------------
    def process(self, pages: DataFrame, batch_id: int) -> None:
        bid = F.lit(batch_id).cast("long")

        # The batch is parsed once and kept for the two uses below; a micro-batch is bounded
        # by the trigger size, and a lost block is recomputed from the batch's files.
        parsed = SP.parsed_pages(pages).persist()
        if "quarantine" in self.results:
            overwrite_partitions(SP.quarantine(parsed).withColumn("batch_id", bid), "batch_id",
                                 self.path("quarantine"))
        if "posts" in self.results:
            self._store_posts(parsed, batch_id)
        parsed.unpersist()
        if "counts" in self.results:
            self._store_counts(batch_id)

    def _store_posts(self, parsed: DataFrame, batch_id: int) -> None:
        """Add the posts that no earlier batch has stored."""
        posts = SP.valid_posts(SP.page_posts(parsed))
        rows = posts.select(
            F.col("id").alias("tweet_id"), "author_id", clean_text("text").alias("tweet"),
            post_date("created_at").alias("tweet_date"), F.col("query_country").alias("country_id"),
            "fetched_at", "page_id", "pos")
        order = Window.partitionBy("tweet_id", "country_id").orderBy("fetched_at", "page_id", "pos")
        first = rows.withColumn("_r", F.row_number().over(order)).where("_r = 1")
        # Earlier posts are first narrowed to this batch's keys with a broadcast semi-join,
        # so the stored keys are only scanned, never shuffled, per micro-batch.
        keys = broadcast_if_small(first.select("tweet_id", "country_id"))
        earlier = (self.posts().where(F.col("batch_id") < batch_id).select("tweet_id", "country_id")
                   .join(keys, ["tweet_id", "country_id"], "left_semi"))
        new = (first.join(earlier, ["tweet_id", "country_id"], "left_anti")
               .select("tweet_id", "author_id", "tweet", "tweet_date", "country_id",
                       F.lit(batch_id).cast("long").alias("batch_id")))
        overwrite_partitions(new, "batch_id", self.path("posts"))

    def _store_counts(self, batch_id: int) -> None:
        """Count the words of the batch's new posts and refresh what depends on their dates."""
        added = self.posts().where(F.col("batch_id") == batch_id)
        words = TK.tokenize(added.where(F.col("country_id").isNotNull()), self.stop_words,
                            keep=["country_id", "tweet_date"])
        # By date first, so that a refresh reads the touched dates and not the whole history.
        deltas = TK.daily_counts(words).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(deltas, ["date", "batch_id"], self.path("count_deltas"))

        if not self.results & {"docs", "windows"}:
            return
        touched = [r[0] for r in added.select("tweet_date").distinct().collect() if r[0] is not None]
        if touched and "docs" in self.results:
            self._refresh_docs(touched)
        if touched and "windows" in self.results:
            self._refresh_windows(touched)

    def counts(self) -> DataFrame:
        """Current daily counts: the sum of all batches' deltas."""
        return self.deltas().groupBy("country", "date", "token").agg(F.sum("n").cast("long").alias("n"))

    def _refresh_docs(self, dates: list[_dt.date]) -> None:
        kept = self.counts().where(F.col("date").isin(dates) & (F.col("n") >= self.min_count))
        docs = TK.token_docs(kept)
        overwrite_partitions(docs, "date", self.path("docs"))

    def _refresh_windows(self, dates: list[_dt.date]) -> None:
        ends = sorted({d + _dt.timedelta(days=i) for d in dates for i in range(self.days)})
        span = sorted({e - _dt.timedelta(days=i) for e in ends for i in range(self.days)})
        kept = self.counts().where(F.col("date").isin(span) & (F.col("n") >= self.min_count))
        has_count = kept.select(F.col("date").alias("window_end")).distinct()
        shifted = kept.select("country", "token", "n", F.explode(F.array(
            *[F.date_add("date", i) for i in range(self.days)])).alias("window_end"))
        totals = (shifted.where(F.col("window_end").isin(ends))
                  .join(has_count, "window_end", "left_semi")
                  .groupBy("window_end", "country", "token").agg(F.sum("n").cast("long").alias("total")))
        ranked = TK.top_k(totals, ["window_end", "country"], "total", self.k)
        overwrite_partitions(
            ranked.select("country", F.col("rank").cast("int").alias("rank"), "token", "total", "window_end"),
            "window_end", self.path("windows"))

    # -- running -------------------------------------------------------------------------
    def start(self, landing: str, max_files_per_trigger: int | None = None, available_now: bool = True,
              file_glob: str | None = None):
        """Start the stream over the landing folder (files are taken oldest first)."""
        reader = self.spark.readStream.schema(schemas.SEARCH_PAGES).format("parquet")
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.load(landing)
        writer = (stream.writeStream.foreachBatch(lambda df, bid: self.process(df, bid))
                  .option("checkpointLocation", self.path("_checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_to_end(self, landing: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> None:
        """Process everything landed so far, then stop."""
        self.start(landing, max_files_per_trigger, file_glob=file_glob).awaitTermination()

    # -- results -------------------------------------------------------------------------
    def stored_posts(self) -> DataFrame:
        return self.posts().select("tweet_id", "author_id", "tweet", "tweet_date", "country_id")

    def quarantined(self) -> DataFrame:
        return self._read("quarantine", "page_id long, pos int, post_id string, reason string, raw string, batch_id long") \
            .select("page_id", "pos", "post_id", "reason")

    def documents(self) -> DataFrame:
        return self._read("docs", "country string, tokens array<struct<token:string,n:bigint>>, date string") \
            .select("country", "date", "tokens")

    def windows(self) -> DataFrame:
        return self._read("windows", "country string, rank int, token string, total long, window_end date") \
            .select("window_end", "country", "rank", "token", "total")
