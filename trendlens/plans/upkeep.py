"""Changes to posts that are already counted: late posts, erased accounts, replayed days.

Word documents are counts of posts, so a change of old posts must reach the documents of its
country and date. Each job first notes which of these it is about to touch, then changes the
posts, then recounts what is noted. A job that was stopped is run again: its notes are still
there, so nothing that it touched is missed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import clean_text, post_date
from trendlens.operators import posts as P
from trendlens.operators import tokens as TK
from trendlens.operators.quality import check_rules, tweet_write_rules
from trendlens.plans import pipelines as PL
from trendlens.plans.warehouse import Warehouse
from trendlens.session import broadcast_if_small
from trendlens.sources import search_pages as SP

POST_KEY = ["tweet_id", "country_id"]
# One row for each country and date to recount, and one (with neither) when a batch of them is done.
NOTES = "batch string, country string, date date, done boolean"
# One row when the results of some days are written, and one when their posts are merged.
RUNS = "batch string, runs array<date>, merged boolean"
TRENDS = "country string, rank int, token string, total long, run_date date"


def _read(wh: Warehouse, folder: str, schema: str) -> DataFrame:
    """Rows that earlier runs have written to a folder of the warehouse, if any."""
    try:
        return wh.spark.read.schema(schema).parquet(wh.path(folder))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return wh.spark.createDataFrame([], schema)


def _note(wh: Warehouse, touched: DataFrame) -> None:
    """Note the (country, date) pairs whose posts are about to change."""
    (touched.where("country IS NOT NULL AND date IS NOT NULL").distinct()
     .select(F.lit(uuid.uuid4().hex).alias("batch"), "country", "date", F.lit(False).alias("done"))
     .write.mode("append").parquet(wh.path("_recounts")))


def recount_noted(wh: Warehouse, stop_words: DataFrame, min_count: int = 2) -> DataFrame:
    """Replace the documents of every noted country and date by one counted from the posts as they are now.

    All other documents stay as they are. Only the dates that were noted are rewritten.
    """
    notes = _read(wh, "_recounts", NOTES)
    due = wh.stage(notes.join(notes.where("done").select("batch").distinct(), "batch", "left_anti"), "due")
    pairs = due.select("country", "date").distinct()
    dates = [row["date"] for row in pairs.select("date").distinct().collect()]
    wh.recover("token_counts")
    if dates:
        small = broadcast_if_small(pairs)
        posts = PL.stored_posts(wh).where(F.col("tweet_date").isin(dates)).join(
            small.select(F.col("country").alias("country_id"), F.col("date").alias("tweet_date")), ["country_id", "tweet_date"], "left_semi")
        counted = PL.with_doc_ids(PL.token_docs_from_posts(posts, stop_words, min_count=min_count))
        texts = [d.isoformat() for d in dates]
        others = wh.read("token_counts").where(F.col("date").isin(texts)).join(
            small.select("country", F.col("date").cast("string").alias("date")), ["country", "date"], "left_anti")
        wh.stage(others.unionByName(counted), "recount")
        wh.replace_partitions("token_counts", "recount", texts)
        (due.select("batch").distinct().select("batch", F.lit(None).cast("string").alias("country"), F.lit(None).cast("date").alias("date"),
                                               F.lit(True).alias("done")).write.mode("append").parquet(wh.path("_recounts")))
    wh.drop_stage("due")
    return wh.read("token_counts").select("country", "date", "tokens")


# --- late posts -------------------------------------------------------------------------
def moved_posts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The (country, date) pairs that merging ``batch`` gives a row or takes one from."""
    old = stored.select(*POST_KEY, F.col("tweet_date").alias("_old"), F.lit(True).alias("_stored"))
    change = batch.select(*POST_KEY, "tweet_date").join(old, POST_KEY, "left").where(
        F.col("_stored").isNull() | ~F.col("_old").eqNullSafe(F.col("tweet_date")))
    return change.select(F.col("country_id").alias("country"), F.explode(F.array("tweet_date", "_old")).alias("date"))


def recount_late_posts(wh: Warehouse, pages: DataFrame, stop_words: DataFrame, label: str = "late") -> DataFrame:
    """Merge landed pages into the posts and recount exactly the documents that this affects, however old.

    A post found again under its stored date affects none. Invalid pages and posts go to the
    quarantine folder ``label``. Returns the whole document store.
    """
    pages = PL.stage_pages(wh, pages, "late")
    PL.quarantine_pages(wh, pages, label)
    rows = PL.ingest_rows(pages)
    check_rules(rows, tweet_write_rules(), key="tweet_id")
    wh.overwrite("tweets_staging", P.upsert_batch(rows))
    _note(wh, moved_posts(PL.stored_posts(wh), wh.read("tweets_staging")))
    PL.merge_staged(wh, POST_KEY)
    wh.drop_stage("pages_late")
    return recount_noted(wh, stop_words)


# --- erasing accounts -------------------------------------------------------------------
def _erase(wh: Warehouse, table: str, part: str, found: DataFrame, rest: DataFrame, label: str) -> None:
    """Replace the partitions of ``table`` in which rows were ``found`` by their part of ``rest``."""
    values = [row[0] for row in found.select(part).distinct().collect()]
    if values:
        held = F.col(part).isin([v for v in values if v is not None])
        wh.stage(rest.where(held | F.col(part).isNull() if None in values else held), label)
        wh.replace_partitions(table, label, values)


def erase_authors(wh: Warehouse, author_ids: list[str], stop_words: DataFrame) -> DataFrame:
    """Remove accounts from posts, users and landed pages, and recount the documents with their posts.

    ``author_ids`` are compared as exact text; a request names at most some thousands. Posts of
    other accounts stay, also where they mention an erased one. Returns the whole document store.
    """
    ids = [str(i) for i in author_ids]
    posts, by_them = PL.stored_posts(wh), F.col("author_id").isin(ids)
    gone = posts.where(by_them)
    _note(wh, gone.select(F.col("country_id").alias("country"), F.col("tweet_date").alias("date")))
    _erase(wh, "tweets", "tweet_date", gone, posts.where(~by_them), "erased_posts")
    wh.replace_all("users", lambda: wh.read("users").where(~F.col("user_id").isin(ids)), "erased_users")
    wh.recover("search_pages")
    pages = wh.read("search_pages").withColumn("fetched_on", F.to_date("fetched_at"))
    _erase(wh, "search_pages", "fetched_on", pages.where(SP.names_author("body", ids)), SP.without_authors(pages, ids), "erased_pages")
    return recount_noted(wh, stop_words)


# --- replaying days ---------------------------------------------------------------------
def day_batches(pages: DataFrame) -> DataFrame:
    """What each day's pages bring: one row for each day (run_date), post and country."""
    posts = SP.valid_posts(SP.page_posts(pages)).select(
        F.to_date("fetched_at").alias("run_date"), F.col("id").alias("tweet_id"), F.col("query_country").alias("country_id"),
        F.struct(post_date("created_at").alias("tweet_date"), clean_text("text").alias("tweet"), "author_id").alias("post"))
    return posts.groupBy("run_date", *POST_KEY).agg(F.max("post").alias("post")).select("run_date", *POST_KEY, "post.*")


def counts_by_run(stored: DataFrame, batches: DataFrame, runs: list[_dt.date], stop_words: DataFrame, min_count: int = 2) -> DataFrame:
    """Daily word counts as each run finds them: run, country, date, token and n.

    A post keeps the text it was first stored with and takes the date of each run that finds it
    again, until the next one does. A run needs the counts of its own day and the day before;
    documents of a date need those of the last run that recounts it, which ``last_run`` names.
    """
    since, keys = runs[0] - _dt.timedelta(days=1), batches.select(*POST_KEY).distinct()
    recent = F.coalesce(F.col("tweet_date") >= F.lit(since), F.lit(False))
    known = stored.where(recent).unionByName(stored.where(~recent).join(keys, POST_KEY, "left_semi"))
    by_run = Window.partitionBy(*POST_KEY).orderBy(F.asc_nulls_first("run_date"))
    versions = known.withColumn("run_date", F.lit(None).cast("date")).unionByName(batches).select(
        "country_id", "tweet_date", "run_date", F.first("tweet").over(by_run).alias("tweet"), F.lead("run_date").over(by_run).alias("until"))
    needed = F.array_distinct(F.concat(
        F.filter(F.array("tweet_date", F.date_add("tweet_date", 1)), lambda r: F.array_contains(F.lit(runs), r)),
        F.array_compact(F.array(last_run("tweet_date", runs)))))
    held = F.filter(needed, lambda r: (F.col("run_date").isNull() | (r >= F.col("run_date"))) & (F.col("until").isNull() | (r < F.col("until"))))
    posts = versions.where("country_id IS NOT NULL AND tweet_date IS NOT NULL").withColumn("runs", held).where(F.size("runs") > 0)
    words = TK.tokenize(posts, stop_words, keep=["country_id", "tweet_date", "runs"])
    return (words.select(F.explode("runs").alias("run"), F.col("country_id").alias("country"), F.col("tweet_date").alias("date"), "token")
            .groupBy("run", "country", "date", "token").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def last_run(date: str, runs: list[_dt.date]) -> Column:
    """The last run that recounts a date: each run recounts from the day before it on."""
    return F.array_max(F.filter(F.lit(runs), lambda r: r <= F.date_add(date, 1)))


def _finish_replay(wh: Warehouse) -> None:
    """Merge the posts of days whose results are written, if a stopped call has left that open."""
    notes = _read(wh, "daily_runs", RUNS)
    for row in notes.groupBy("batch").agg(F.max("merged").alias("merged")).where("NOT merged").collect():
        PL._merge(wh, wh.spark.read.parquet(wh.path("daily_batches", row["batch"])), POST_KEY)
        _note_runs(wh, row["batch"], [], True)


def _note_runs(wh: Warehouse, batch: str, runs: list[_dt.date], merged: bool) -> None:
    wh.spark.createDataFrame([(batch, runs, merged)], RUNS).coalesce(1).write.mode("append").parquet(wh.path("daily_runs"))


def replay_daily_runs(wh: Warehouse, pages: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """The daily run for each day on which pages landed, as if made on that day.

    A run merges the pages of its day into the posts, recounts the documents from the day before
    on, and ranks the words of the last two days. All days that are due are worked out in one
    pass, however many they are: what a run sees of a post depends only on the runs that found it.
    Posts and documents stay in the warehouse, so a later call with the pages of further days
    goes on from there. Pages that land for a finished day later are left to ``recount_late_posts``.

    The results come first, then a note, then the merge of the posts. A call that was stopped
    before the note has changed no posts and is repeated; after it, only the merge is.

    Returns run_date, country, rank, token and total for all days so far.
    """
    wh.ensure("tweets", "token_counts")
    _finish_replay(wh)
    last = _read(wh, "daily_runs", RUNS).agg(F.max(F.array_max("runs"))).first()[0]
    pages = PL.stage_pages(wh, pages if last is None else pages.where(F.to_date("fetched_at") > F.lit(last)), "replay")
    runs = sorted(row[0] for row in pages.select(F.to_date("fetched_at")).distinct().collect())
    if runs:
        PL.quarantine_pages(wh, pages, f"replay-{runs[0]}")
        check_rules(PL.ingest_rows(pages), tweet_write_rules(), key="tweet_id")
        batches = wh.stage(day_batches(pages), "batches")
        counts = wh.stage(counts_by_run(PL.stored_posts(wh), batches, runs, stop_words), "run_counts")
        recent = counts.where(F.col("date").between(F.date_sub("run", 1), F.col("run")))
        totals = recent.groupBy("run", "country", "token").agg(F.sum("n").cast("long").alias("total"))
        top = TK.top_k(totals, ["run", "country"], "total", k).select(
            "country", F.col("rank").cast("int").alias("rank"), "token", "total", F.col("run").alias("run_date"))
        top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(wh.path("daily_trends"))
        PL.replace_docs_since(wh, TK.token_docs(counts.where(F.col("run") == last_run("date", runs)).drop("run")), runs[0] - _dt.timedelta(days=1))
        batch = uuid.uuid4().hex
        (batches.groupBy(*POST_KEY).agg(F.min(F.struct("run_date", "author_id", "tweet")).alias("first"),
                                        F.max(F.struct("run_date", "tweet_date"))["tweet_date"].alias("tweet_date"))
         .select(*POST_KEY, "first.author_id", "first.tweet", "tweet_date").write.parquet(wh.path("daily_batches", batch)))
        _note_runs(wh, batch, runs, False)
        _finish_replay(wh)
        wh.drop_stage("batches")
        wh.drop_stage("run_counts")
    wh.drop_stage("pages_replay")
    return _read(wh, "daily_trends", TRENDS).select("run_date", "country", "rank", "token", "total")
