"""Job entry points: each takes a SparkSession and a folder of stored tables.

The folder holds one parquet file (or folder) per table: ``countries``, ``country_regions``,
``stop_words``, ``users``, ``search_pages``, ``tweets``, ``token_counts`` and ``stream_posts``. Jobs that write start a fresh
warehouse under the session's shared folder (``spark.checkpoint.dir``), load the tables
they update into it, run the pipeline and return its result as a DataFrame.

``as_of`` defaults to the newest date present in the input the job ranks, which is the
'today' of a daily run over that snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.text import date_text_valid, post_date
from trendlens.operators import posts as P
from trendlens.operators import quality as Q
from trendlens.operators import reports as R
from trendlens.operators import tokens as TK
from trendlens.operators import trends as TR
from trendlens.plans import pipelines as PL
from trendlens.plans import upkeep as U
from trendlens.plans.warehouse import Warehouse
from trendlens.session import as_date, broadcast_if_small, latest_date, materialize, new_run_dir
from trendlens.sources import search_pages as SP
from trendlens.sources.sinks import read_csv_lines, write_dashboard_csv
from trendlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.page_posts(_t(spark, data_dir, "search_pages"))


def _valid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.valid_posts(_posts(spark, data_dir))


def _tweets_as_of(tweets: DataFrame, as_of) -> _dt.date:
    return as_date(as_of) if as_of is not None else latest_date(tweets, "tweet_date")


def _docs_as_of(docs: DataFrame, as_of) -> _dt.date:
    return as_date(as_of) if as_of is not None else latest_date(docs, date_text_valid("date"))


def fresh_warehouse(spark: SparkSession, data_dir: str, label: str,
                    load: tuple[str, ...] = (), root: str | None = None) -> Warehouse:
    """A warehouse with the named snapshot tables: a new one for this run, or the standing one at ``root``.

    A standing warehouse keeps its tables; the snapshot only fills those it does not have yet.
    """
    wh = Warehouse(spark, root or new_run_dir(spark, label))
    for name in load:
        if root is None:
            wh.append(name, _t(spark, data_dir, name))
        elif wh.exists(name):
            wh.recover(name)
        else:
            wh.load(name, _t(spark, data_dir, name))
    return wh


def _words(spark: SparkSession, data_dir: str, tweets: DataFrame | None = None,
           keep: tuple[str, ...] = ("tweet_id", "country_id", "tweet_date")) -> DataFrame:
    tweets = tweets if tweets is not None else _t(spark, data_dir, "tweets")
    return TK.tokenize(tweets, _t(spark, data_dir, "stop_words"), keep=list(keep))


def _daily(spark: SparkSession, data_dir: str, tweets: DataFrame | None = None) -> DataFrame:
    tweets = tweets if tweets is not None else _t(spark, data_dir, "tweets")
    rows = tweets.where(F.col("country_id").isNotNull() & F.col("tweet_date").isNotNull())
    return TK.daily_counts(_words(spark, data_dir, rows, ("country_id", "tweet_date")))


# --- landed pages ------------------------------------------------------------------------
def search_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages flattened to one row per post (bad bodies set aside)."""
    return SP.scan(_t(spark, data_dir, "search_pages"))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected page or post with its reason; raw items go to the quarantine folder."""
    rejected = SP.quarantine(_t(spark, data_dir, "search_pages"))
    wh = Warehouse(spark, new_run_dir(spark, "quarantine"))
    PL.write_quarantine(rejected, wh.path("quarantine", "pages"))
    return spark.read.schema("page_id bigint, pos int, post_id string, reason string, raw string") \
        .json(wh.path("quarantine", "pages")).select("page_id", "pos", "post_id", "reason")


def search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """English original posts with a hashtag."""
    return P.search_filter(_valid_posts(spark, data_dir)).select("page_id", "pos", "id", "query_country")


def country_mention_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid post paired with every country its words name."""
    return P.country_mentions(_valid_posts(spark, data_dir), _t(spark, data_dir, "countries"),
                              keep=["page_id", "pos", "id"])


def latest_posts_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most recent distinct posts per searched country."""
    return P.latest_posts(_valid_posts(spark, data_dir), k)


def late_posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a post's writing and its landing, per searched country."""
    return R.late_posts(_valid_posts(spark, data_dir))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each post language per searched country."""
    return R.language_mix(_valid_posts(spark, data_dir))


def retweet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of retweets among the posts found per country."""
    return R.retweet_share(_valid_posts(spark, data_dir))


def retweeted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each post spread: its retweets, the accounts behind them and the countries that found them."""
    return R.post_spread(_valid_posts(spark, data_dir), _t(spark, data_dir, "tweets"))


# --- pipelines ---------------------------------------------------------------------------
def pages_to_dashboard(spark: SparkSession, data_dir: str, as_of=None, days: int = 2,
                       min_count: int = 2, k: int = 10) -> DataFrame:
    """Flagship: landed pages to each country's two-day top ten with coordinates."""
    pages = _t(spark, data_dir, "search_pages")
    if as_of is None:
        as_of = latest_date(SP.valid_posts(SP.page_posts(pages)), post_date("created_at"))
    return PL.trending_from_pages(pages, _t(spark, data_dir, "countries"),
                                  _t(spark, data_dir, "stop_words"), as_of, days, min_count, k)


def build_dashboard(spark: SparkSession, data_dir: str, as_of=None, days: int = 2,
                    k: int = 10, warehouse: str | None = None) -> DataFrame:
    """Stored documents to dashboard rows; writes the CSV and quarantines unnamed documents."""
    wh = fresh_warehouse(spark, data_dir, "dashboard", ("token_counts",) if warehouse else (), warehouse)
    docs = None if warehouse else _t(spark, data_dir, "token_counts")
    as_of = _docs_as_of(wh.read("token_counts") if docs is None else docs, as_of)
    return PL.build_dashboard(wh, _t(spark, data_dir, "countries"), as_of, days, k, docs=docs)


def top_tokens_long(spark: SparkSession, data_dir: str, as_of=None, days: int = 2,
                    k: int = 10) -> DataFrame:
    """The dashboard's ranking in long form with the deciding totals."""
    docs = _t(spark, data_dir, "token_counts")
    return TR.top_tokens_long(docs, _docs_as_of(docs, as_of), days, k)


def dashboard_diff(spark: SparkSession, data_dir: str, as_of=None, days: int = 2,
                   k: int = 10) -> DataFrame:
    """Changes between the previous day's and today's top lists."""
    docs = _t(spark, data_dir, "token_counts")
    end = _docs_as_of(docs, as_of)
    today = TR.top_tokens_long(docs, end, days, k).select("country", "token", F.col("rank").alias("rank_today"))
    before = TR.top_tokens_long(docs, end - _dt.timedelta(days=1), days, k).select(
        "country", "token", F.col("rank").alias("rank_before"))
    both = today.join(before, ["country", "token"], "full")
    status = (F.when(F.col("rank_before").isNull(), "new")
              .when(F.col("rank_today").isNull(), "gone").otherwise("kept"))
    return both.select("country", "token", "rank_today", "rank_before", status.alias("status"))


def dashboard_csv_export(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the dashboard as one CSV file and return its lines."""
    docs = _t(spark, data_dir, "token_counts")
    rows = TR.dashboard_from_docs(docs, _t(spark, data_dir, "countries"), _docs_as_of(docs, as_of))
    path = write_dashboard_csv(rows, new_run_dir(spark, "dashboard-csv"))
    return read_csv_lines(spark, path)


def build_token_docs(spark: SparkSession, data_dir: str, as_of=None, min_count: int = 2,
                     warehouse: str | None = None) -> DataFrame:
    """Recent posts to daily word documents, replacing the recomputed dates in the store."""
    load = ("tweets", "token_counts") if warehouse else ("token_counts",)
    wh = fresh_warehouse(spark, data_dir, "token-docs", load, warehouse)
    tweets = PL.stored_posts(wh) if warehouse else _t(spark, data_dir, "tweets")
    as_of = _tweets_as_of(tweets, as_of)
    return PL.build_token_docs(wh, _t(spark, data_dir, "stop_words"), as_of, min_count, tweets=tweets)


def backfill_token_docs(spark: SparkSession, data_dir: str, min_count: int = 2,
                        warehouse: str | None = None) -> DataFrame:
    """All dates' documents rebuilt from stored posts; the store is replaced."""
    wh = fresh_warehouse(spark, data_dir, "backfill", ("tweets", "token_counts") if warehouse else (), warehouse)
    tweets = None if warehouse else _t(spark, data_dir, "tweets")
    return PL.backfill_token_docs(wh, _t(spark, data_dir, "stop_words"), min_count, tweets)


def token_docs_dedupe(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The latest document per (country, date); the store is rewritten with those only."""
    wh = fresh_warehouse(spark, data_dir, "dedupe", ("token_counts",), warehouse)
    return PL.dedupe_token_docs(wh)


def ingest_posts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Landed pages appended to the posts table as coded (repeats kept); returns the batch."""
    wh = fresh_warehouse(spark, data_dir, "ingest", ("tweets",), warehouse)
    return PL.ingest_posts(wh, _t(spark, data_dir, "search_pages"))


def ingest_posts_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Landed pages merged into the posts table by (tweet_id, country_id)."""
    wh = fresh_warehouse(spark, data_dir, "upsert", ("tweets",), warehouse)
    return PL.ingest_posts_upsert(wh, _t(spark, data_dir, "search_pages"))


def posts_upsert_by_id(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Landed pages merged into the posts table by tweet_id alone."""
    wh = fresh_warehouse(spark, data_dir, "upsert-id", ("tweets",), warehouse)
    return PL.posts_upsert_by_id(wh, _t(spark, data_dir, "search_pages"))


def load_users(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The users table refreshed from the author lists of landed pages."""
    wh = fresh_warehouse(spark, data_dir, "users", ("users",), warehouse)
    return PL.load_users(wh, _t(spark, data_dir, "search_pages"))


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts found again whose stored date or text differs from the new copy."""
    new = PL.ingest_rows(_t(spark, data_dir, "search_pages"))
    return Q.refetch_changes(new, _t(spark, data_dir, "tweets"))


def recount_late_posts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The word documents after landed pages were merged and the documents they affect recounted."""
    wh = fresh_warehouse(spark, data_dir, "late", ("tweets", "token_counts"), warehouse)
    return U.recount_late_posts(wh, _t(spark, data_dir, "search_pages"), _t(spark, data_dir, "stop_words"))


def erase_authors(spark: SparkSession, data_dir: str, author_ids: list[str] = ("1000",), warehouse: str | None = None) -> DataFrame:
    """The word documents after accounts were erased from posts, pages and users."""
    wh = fresh_warehouse(spark, data_dir, "erase", ("tweets", "token_counts", "users", "search_pages"), warehouse)
    return U.erase_authors(wh, list(author_ids), _t(spark, data_dir, "stop_words"))


def replay_daily_runs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each day's top words as they stood that day, from running the project day by day over all landed pages."""
    return U.replay_daily_runs(fresh_warehouse(spark, data_dir, "replay", root=warehouse),
                               _t(spark, data_dir, "search_pages"), _t(spark, data_dir, "stop_words"))


def resume_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next search for each country, going on where the landed pages end."""
    return SP.next_searches(_t(spark, data_dir, "countries"), _t(spark, data_dir, "search_pages"))


# --- words ---------------------------------------------------------------------------------
def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted word occurrence of every stored post."""
    return _words(spark, data_dir).select("tweet_id", "country_id", "tweet_date", "pos", "token")


def daily_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per (country, date, word) over all stored posts, no threshold."""
    return _daily(spark, data_dir)


def daily_top_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's most used word per day."""
    return R.daily_top_token(_daily(spark, data_dir))


def consolidate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals per (country, word) over every stored document."""
    docs = _t(spark, data_dir, "token_counts").where(F.col("country").isNotNull())
    entries = docs.select("country", "doc_id", F.explode("tokens").alias("e")).select(
        "country", "doc_id", F.col("e.token").alias("token"), F.col("e.n").alias("n"))
    return entries.groupBy("country", "token").agg(
        F.sum("n").cast("long").alias("total"), F.count_distinct("doc_id").alias("n_docs"))


def word_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day of each word per country, days used and total."""
    return _daily(spark, data_dir).groupBy("country", "token").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"), F.sum("n").cast("long").alias("total"))


def _ranked(df: DataFrame, value: str, k: int) -> DataFrame:
    return TK.top_k(df, ["country"], value, k).withColumn("rank", F.col("rank").cast("int"))


def rolling_trends(spark: SparkSession, data_dir: str, min_count: int = 2, k: int = 10) -> DataFrame:
    """The two-day top ten recomputed for every stored day."""
    kept = _daily(spark, data_dir).where(F.col("n") >= min_count)
    # A daily count feeds the windows ending on its own day and on the next day.
    shifted = kept.select("country", "token", "n", F.explode(F.array(
        F.col("date"), F.date_add("date", 1))).alias("as_of"))
    days = _t(spark, data_dir, "tweets").where(F.col("tweet_date").isNotNull()) \
        .select(F.col("tweet_date").alias("as_of")).distinct()
    totals = shifted.join(days, "as_of", "left_semi").groupBy("as_of", "country", "token") \
        .agg(F.sum("n").cast("long").alias("total"))
    ranked = TK.top_k(totals, ["as_of", "country"], "total", k)
    return ranked.select("as_of", "country", F.col("rank").cast("int").alias("rank"), "token", "total")


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each word trended in each country: unbroken runs of days in its top ten, with their peaks."""
    return TR.trend_episodes(rolling_trends(spark, data_dir))


def _recent_words(spark: SparkSession, data_dir: str, as_of, days: int = 2):
    tweets = _t(spark, data_dir, "tweets")
    end = _tweets_as_of(tweets, as_of)
    start = end - _dt.timedelta(days=days - 1)
    rows = tweets.where(F.col("country_id").isNotNull()
                        & F.col("tweet_date").between(F.lit(start), F.lit(end)))
    return _words(spark, data_dir, rows, ("tweet_id", "author_id", "country_id", "tweet_date")), end


def author_capped_trends(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Two-day top ten where an author counts once per word and day."""
    words, _ = _recent_words(spark, data_dir, as_of)
    daily = (words.groupBy(F.col("country_id").alias("country"), "tweet_date", "token")
             .agg(F.count_distinct("author_id").alias("n")).where(F.col("n") >= 2))
    totals = daily.groupBy("country", "token").agg(F.sum("n").cast("long").alias("total"))
    return _ranked(totals, "total", k).select("country", "rank", "token", "total")


def distinct_author_trends(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Two-day top ten by number of different authors using the word."""
    words, _ = _recent_words(spark, data_dir, as_of)
    per = (words.groupBy(F.col("country_id").alias("country"), "token")
           .agg(F.count_distinct("author_id").alias("n_authors")).where(F.col("n_authors") >= 2))
    return _ranked(per, "n_authors", k).select("country", "rank", "token", "n_authors")


def token_bursts(spark: SparkSession, data_dir: str, as_of=None, k: int = 10,
                 min_today: int = 5, baseline_days: int = 7) -> DataFrame:
    """Words whose count today jumps most above their recent daily average."""
    tweets = _t(spark, data_dir, "tweets")
    end = _tweets_as_of(tweets, as_of)
    start = end - _dt.timedelta(days=baseline_days)
    daily = _daily(spark, data_dir, tweets.where(F.col("tweet_date").between(F.lit(start), F.lit(end))))
    per = daily.groupBy("country", "token").agg(
        F.sum(F.when(F.col("date") == F.lit(end), F.col("n")).otherwise(0)).cast("long").alias("today"),
        (F.sum(F.when(F.col("date") < F.lit(end), F.col("n")).otherwise(0)) / baseline_days)
        .cast("double").alias("baseline"))
    scored = per.where(F.col("today") >= min_today).withColumn(
        "score", ((F.col("today") + 1) / (F.col("baseline") + 1)).cast("double"))
    return _ranked(scored, "score", k).select("country", "rank", "token", "today", "baseline", "score")


def new_tokens(spark: SparkSession, data_dir: str, as_of=None, min_count: int = 2,
               quiet_days: int = 7) -> DataFrame:
    """Words counted at least ``min_count`` times today and never in the week before."""
    tweets = _t(spark, data_dir, "tweets")
    end = _tweets_as_of(tweets, as_of)
    start = end - _dt.timedelta(days=quiet_days)
    daily = _daily(spark, data_dir, tweets.where(F.col("tweet_date").between(F.lit(start), F.lit(end))))
    per = daily.groupBy("country", "token").agg(
        F.sum(F.when(F.col("date") == F.lit(end), F.col("n")).otherwise(0)).cast("long").alias("n"),
        F.sum(F.when(F.col("date") < F.lit(end), F.col("n")).otherwise(0)).alias("_before"))
    return per.where((F.col("n") >= min_count) & (F.col("_before") == 0)).select("country", "token", "n")


def hashtag_trends(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Two-day top ten hashtags per country."""
    tweets = _t(spark, data_dir, "tweets")
    return R.hashtag_trends(tweets, _tweets_as_of(tweets, as_of), 2, k)


def mention_trends(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most mentioned accounts per country."""
    return R.mention_trends(_t(spark, data_dir, "tweets"), _t(spark, data_dir, "users"), k)


def link_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked web hosts per country."""
    return R.link_hosts(_t(spark, data_dir, "tweets"))


# --- reports over stored posts ---------------------------------------------------------------
def post_volume_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily post volume per country."""
    return R.post_volume(_t(spark, data_dir, "tweets"), _t(spark, data_dir, "countries"))


def top_authors_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most active authors per country with their handles."""
    return R.top_authors(_t(spark, data_dir, "tweets"), _t(spark, data_dir, "users"), k)


def bot_suspects(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Authors with the highest daily posting peaks."""
    return R.bot_suspects(_t(spark, data_dir, "tweets"), k)


def orphan_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post authors missing from the users table."""
    return Q.orphan_authors(_t(spark, data_dir, "tweets"), _t(spark, data_dir, "users"))


def country_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each stage holds per country."""
    return R.coverage(_t(spark, data_dir, "countries"), _t(spark, data_dir, "tweets"),
                      _t(spark, data_dir, "search_pages"), _t(spark, data_dir, "token_counts"))


def cross_country_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts stored under more than one country."""
    return R.cross_country_posts(_t(spark, data_dir, "tweets"))


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact post-length distribution per country."""
    return R.text_length_stats(_t(spark, data_dir, "tweets"))


def author_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose posts are stored under three or more countries."""
    return R.author_country_spread(_t(spark, data_dir, "tweets"))


def cross_country_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other countries named in each country's stored posts."""
    return R.cross_country_mentions(_t(spark, data_dir, "tweets"), _t(spark, data_dir, "countries"))


def validate_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the posts table's column rules."""
    return Q.validate_tweets(_t(spark, data_dir, "tweets"))


def tweets_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post keys stored more than once."""
    return Q.duplicate_report(_t(spark, data_dir, "tweets"))


def token_docs_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that break their writer's rules, with the first rule broken."""
    return Q.token_docs_violations(_t(spark, data_dir, "token_counts"), _t(spark, data_dir, "countries"))


def audit_token_docs(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """How the stored word documents of each country and date compare with the posts."""
    true = _daily(spark, data_dir).where(F.col("n") >= min_count)
    return Q.audit_docs(true, _t(spark, data_dir, "token_counts"))


# --- approximate and sampled ------------------------------------------------------------
def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct words per (country, day)."""
    from trendlens.operators.approx import approx_distinct
    tweets = _t(spark, data_dir, "tweets").where(
        F.col("country_id").isNotNull() & F.col("tweet_date").isNotNull())
    words = _words(spark, data_dir, tweets, ("country_id", "tweet_date"))
    out = approx_distinct(words, ["country_id", "tweet_date"], "token", "approx_distinct")
    return out.select(F.col("country_id").alias("country"), F.col("tweet_date").alias("date"),
                      "approx_distinct")


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors per (country, day)."""
    from trendlens.operators.approx import approx_distinct
    tweets = _t(spark, data_dir, "tweets").where(
        F.col("country_id").isNotNull() & F.col("tweet_date").isNotNull())
    out = approx_distinct(tweets, ["country_id", "tweet_date"], "author_id", "approx_authors")
    return out.select(F.col("country_id").alias("country"), F.col("tweet_date").alias("date"),
                      "approx_authors")


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length per country."""
    from trendlens.operators.approx import approx_length_quantiles
    return approx_length_quantiles(_t(spark, data_dir, "tweets"))


def approx_top_tokens(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """All-time heaviest words per country in one aggregation pass."""
    from trendlens.operators.approx import heavy_tokens
    tweets = _t(spark, data_dir, "tweets").where(F.col("country_id").isNotNull())
    return heavy_tokens(_words(spark, data_dir, tweets, ("country_id",)), k)


def sample_posts_per_country(spark: SparkSession, data_dir: str, k: int = 100,
                             seed: int = 17) -> DataFrame:
    """A seeded uniform sample of up to ``k`` distinct posts per country."""
    from trendlens.operators.approx import sample_per_group
    tweets = _t(spark, data_dir, "tweets")
    return sample_per_group(tweets, "country_id", "tweet_id", k, seed).select(
        F.col("country_id").alias("country"), "tweet_id")


# --- relational store and the daily run ---------------------------------------------------
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def jdbc_tweets_roundtrip(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Copy the posts table into an embedded database over JDBC and read it back split by date.

    The embedded in-memory database lives in this process only, which suits a single
    machine; on a cluster the same functions take a shared database URL and driver.
    """
    import uuid

    from trendlens.sources import jdbc
    url = f"jdbc:derby:memory:trendlens_{uuid.uuid4().hex[:12]};create=true"
    jdbc.execute_ddl(spark, url, f"CREATE TABLE tweets ({jdbc.TWEETS_DDL})", DERBY_DRIVER)
    tweets = _t(spark, data_dir, "tweets")
    jdbc.write_table(tweets, url, "tweets", DERBY_DRIVER, nullable_text=("country_id",))
    lo, hi = tweets.agg(F.min("tweet_date"), F.max("tweet_date")).first()
    back = jdbc.read_table(spark, url, "tweets", "tweet_date", lo,
                           (hi + _dt.timedelta(days=1)) if hi else None, partitions, DERBY_DRIVER)
    return back.select(*[F.col(c.upper()).alias(c) for c in
                         ("tweet_id", "author_id", "tweet", "tweet_date", "country_id")])


def daily_refresh(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """One day's run over a warehouse first loaded from the snapshot; returns the dashboard."""
    pages = _t(spark, data_dir, "search_pages")
    if as_of is None:
        as_of = latest_date(SP.valid_posts(SP.page_posts(pages)), post_date("created_at"))
    wh = fresh_warehouse(spark, data_dir, "daily", ("tweets", "token_counts"), warehouse)
    return PL.daily_refresh(wh, pages, _t(spark, data_dir, "countries"),
                            _t(spark, data_dir, "stop_words"), as_of)


# --- streaming ------------------------------------------------------------------------------
def _stream_all_pages(spark: SparkSession, data_dir: str, *results: str):
    """Stream every landed page of the snapshot through a fresh ingest of ``results`` and return it.

    Files of a snapshot are in no order of arrival, so they form one micro-batch, which sorts
    out what came first; pages that land file by file can be taken in smaller ones.
    """
    from trendlens.streaming.pages import PageStream
    stream = PageStream(spark, new_run_dir(spark, "stream"), _t(spark, data_dir, "stop_words"), results=results)
    stream.run_to_end(f"{data_dir.rstrip('/')}/search_pages.parquet*")  # a file or a folder of files
    return stream


def streaming_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts stored by the continuous ingest: one row per (post, country), first arrival."""
    return _stream_all_pages(spark, data_dir, "posts", "quarantine").stored_posts()


def streaming_daily_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily word counts kept current by the continuous ingest."""
    return _stream_all_pages(spark, data_dir, "counts").counts()


def streaming_trending_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-day sliding-window top ten per country, refreshed per micro-batch."""
    return _stream_all_pages(spark, data_dir, "windows").windows()


def streaming_token_docs_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily word documents upserted by (country, date) from the stream."""
    return _stream_all_pages(spark, data_dir, "docs").documents()


def streaming_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and posts the stream rejected, each once."""
    return _stream_all_pages(spark, data_dir, "quarantine").quarantined()


def streaming_dashboard(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The dashboard of a warehouse whose posts and documents a stream of landed pages keeps up to date."""
    from trendlens.streaming.dashboard import DashboardStream
    wh = fresh_warehouse(spark, data_dir, "live", ("tweets", "token_counts"), warehouse)
    stream = DashboardStream(wh, _t(spark, data_dir, "countries"), _t(spark, data_dir, "stop_words"))
    stream.start(f"{data_dir.rstrip('/')}/search_pages.parquet*").awaitTermination()
    return stream.dashboard()


def streaming_mention_storms(spark: SparkSession, data_dir: str, gap: str = "10 MINUTES", min_accounts: int = 5) -> DataFrame:
    """Storms of the post stream: many accounts mentioning the same account within minutes."""
    from trendlens.streaming.storms import MentionStream
    stream = MentionStream(spark, new_run_dir(spark, "storms"), _t(spark, data_dir, "users"), gap, min_accounts)
    stream.start(f"{data_dir.rstrip('/')}/stream_posts.parquet*").awaitTermination()
    return stream.storms()


# --- vocabulary comparisons ----------------------------------------------------------------
def _country_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    from trendlens.operators.similarity import country_term_freq
    tweets = _t(spark, data_dir, "tweets").where(F.col("country_id").isNotNull())
    return country_term_freq(_words(spark, data_dir, tweets, ("country_id",)))


def tfidf_country_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each country's most characteristic words by tf-idf over all stored posts."""
    from trendlens.operators.similarity import tfidf_terms
    return tfidf_terms(_country_tf(spark, data_dir), k)


def country_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every pair of countries' word totals."""
    from trendlens.operators.similarity import cosine_similarity
    return cosine_similarity(_country_tf(spark, data_dir))


def token_cooccurrence(spark: SparkSession, data_dir: str, as_of=None, min_n: int = 3,
                       k: int = 20) -> DataFrame:
    """Word pairs sharing the most posts per country over the last two days."""
    from trendlens.operators.similarity import cooccurring_pairs
    tweets = _t(spark, data_dir, "tweets")
    end = _tweets_as_of(tweets, as_of)
    rows = (tweets.where(F.col("country_id").isNotNull()
                         & F.col("tweet_date").between(F.lit(end - _dt.timedelta(days=1)), F.lit(end)))
            .withColumn("_row", F.monotonically_increasing_id()))
    words = _words(spark, data_dir, rows, ("_row", "country_id"))
    return cooccurring_pairs(words, ["_row", "country_id"], min_n, k)


# --- the mention graph ----------------------------------------------------------------------
def author_mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by PageRank over the mention graph."""
    from trendlens.operators.graph import mention_edges, pagerank
    return pagerank(mention_edges(_t(spark, data_dir, "tweets"), _t(spark, data_dir, "users")))


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of accounts connected by mentions in either direction."""
    from trendlens.operators.graph import connected_components, mention_edges
    return connected_components(mention_edges(_t(spark, data_dir, "tweets"), _t(spark, data_dir, "users")))


def near_duplicate_posts(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different posts of a country with nearly the same word set."""
    from trendlens.operators.similarity import near_duplicates
    tweets = _t(spark, data_dir, "tweets").where(F.col("country_id").isNotNull())
    texts = tweets.groupBy("country_id", "tweet_id").agg(F.max("tweet").alias("tweet"))
    words = _words(spark, data_dir, texts, ("country_id", "tweet_id"))
    return near_duplicates(words.select(F.col("country_id").alias("country"), "tweet_id", "token"), threshold)


def coordinated_accounts(spark: SparkSession, data_dir: str, minutes: int = 10, min_posts: int = 3) -> DataFrame:
    """Groups of accounts that keep posting nearly the same texts within minutes of each other."""
    from trendlens.operators import campaigns
    return campaigns.coordinated_accounts(_t(spark, data_dir, "stream_posts"), _t(spark, data_dir, "stop_words"), minutes, min_posts)


def campaign_driven_trends(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Each country's two-day top words with and without the posts of coordinated accounts."""
    from trendlens.operators import campaigns
    posts, stops = _t(spark, data_dir, "stream_posts"), _t(spark, data_dir, "stop_words")
    as_of = latest_date(posts, F.to_date("created_at")) if as_of is None else as_date(as_of)
    return campaigns.campaign_trends(posts, coordinated_accounts(spark, data_dir), stops, as_of, k=k)


# --- learning ---------------------------------------------------------------------------------
def country_from_tokens_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country of each newly landed post from its words (naive Bayes)."""
    from trendlens.functions.text import clean_text
    from trendlens.operators.learn import naive_bayes_predict, naive_bayes_train
    stops = _t(spark, data_dir, "stop_words")
    train = _t(spark, data_dir, "tweets").where(F.col("country_id").isNotNull())
    model = naive_bayes_train(TK.tokenize(train, stops, country=None, keep=["country_id"]), train)
    # Stored once, since both the words and the list of posts need the parsed pages.
    posts = materialize(_valid_posts(spark, data_dir).select(
        "page_id", F.col("pos").alias("post_pos"), clean_text("text").alias("tweet")))
    test_tokens = TK.tokenize(posts, stops, country=None, keep=["page_id", "post_pos"])
    key = ["page_id", "post_pos"]
    out = naive_bayes_predict(model, test_tokens.select(*key, "token"), posts.select(*key), key)
    return out.select("page_id", F.col("post_pos").alias("pos"), "predicted", "log_score")


def _trending_targets(daily: DataFrame, end, min_count: int = 2, k: int = 10) -> DataFrame:
    """The two-day top ten per country (daily counts >= min_count, summed)."""
    recent = daily.where(F.col("date").between(F.lit(end - _dt.timedelta(days=1)), F.lit(end))
                         & (F.col("n") >= min_count))
    totals = recent.groupBy("country", "token").agg(F.sum("n").alias("total"))
    return TK.top_k(totals, ["country"], "total", k).select("country", "token")


def trend_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Tomorrow's expected count of each currently trending word, from a linear trend."""
    from trendlens.operators.learn import forecast_next_day
    tweets = _t(spark, data_dir, "tweets")
    end = _tweets_as_of(tweets, as_of)
    daily = materialize(_daily(spark, data_dir, tweets.where(F.col("tweet_date") <= F.lit(end))))
    first_day = daily.agg(F.min("date")).first()[0] or end
    out = forecast_next_day(daily, _trending_targets(daily, end), end, first_day)
    return out.select("country", "token", "today", "slope", "forecast",
                      F.lit(end + _dt.timedelta(days=1)).alias("for_date"))


def topic_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Topics of stored posts by k-means over tf-idf vectors, named by their top words."""
    from trendlens.operators.learn import topic_clusters as cluster
    tweets = _t(spark, data_dir, "tweets")
    # One document per post id: its greatest text, tagged with its smallest country name.
    posts = tweets.groupBy("tweet_id").agg(F.max("tweet").alias("tweet"), F.min("country_id").alias("country_id"))
    words = _words(spark, data_dir, posts, ("tweet_id", "country_id"))
    docs = words.groupBy(F.col("tweet_id").alias("doc")).agg(F.collect_list("token").alias("tokens"))
    return cluster(docs, k)


def token_embeddings(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Word vectors learned from word order in stored posts, with each word's total."""
    from trendlens.operators.learn import word_vectors
    tweets = _t(spark, data_dir, "tweets")
    words = _words(spark, data_dir, tweets.withColumn("_row", F.monotonically_increasing_id()),
                   ("_row", "country_id"))
    sentences = words.groupBy("_row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda x: x["token"]).alias("tokens"))
    vectors = word_vectors(sentences, size)
    totals = words.groupBy("token").agg(F.count(F.lit(1)).alias("total"))
    return vectors.join(totals, "token").select("token", "total", "vector")


def near_duplicate_groups(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Every post with its group of copied and nearly copied posts of the same country."""
    from trendlens.operators.similarity import near_duplicate_groups as group
    tweets = _t(spark, data_dir, "tweets").where(F.col("country_id").isNotNull())
    texts = tweets.groupBy("country_id", "tweet_id").agg(F.max("tweet").alias("tweet"))
    words = _words(spark, data_dir, texts, ("country_id", "tweet_id"))
    return group(texts.select(F.col("country_id").alias("country"), "tweet_id"),
                 words.select(F.col("country_id").alias("country"), "tweet_id", "token"), threshold)


def trending_by_region(spark: SparkSession, data_dir: str, as_of=None, days: int = 2, k: int = 10) -> DataFrame:
    """The top words of each region over the last days, summed over all words of its countries."""
    docs = _t(spark, data_dir, "token_counts")
    end = _docs_as_of(docs, as_of)
    dates = [(end - _dt.timedelta(days=i)).isoformat() for i in range(days)]
    regions = _t(spark, data_dir, "country_regions").where(F.col("region").isNotNull())
    words = (docs.where(F.col("date").isin(dates))
             .join(regions.select(F.col("country_name").alias("country"), "region"), "country")
             .select("region", F.explode("tokens").alias("t")).select("region", "t.token", "t.n")
             .where(F.col("token").isNotNull() & F.col("n").isNotNull()))
    top = TK.top_k(words.groupBy("region", "token").agg(F.sum("n").alias("total")), ["region"], "total", k)
    return top.select("region", F.col("rank").cast("int").alias("rank"), "token", F.col("total").cast("long").alias("total"))


# --- cross-country views ---------------------------------------------------------------------
def shared_trends(spark: SparkSession, data_dir: str, as_of=None, days: int = 2, k: int = 10) -> DataFrame:
    """Words in the dashboard top ten of two or more countries, with those countries."""
    docs = _t(spark, data_dir, "token_counts")
    top = TR.top_tokens_long(docs, _docs_as_of(docs, as_of), days, k)
    return (top.groupBy("token").agg(F.array_sort(F.collect_set("country")).alias("countries"),
                                      F.sum("total").cast("long").alias("total"))
            .select("token", F.size("countries").cast("long").alias("n_countries"), "countries", "total")
            .where(F.col("n_countries") >= 2))


def hashtag_bursts(spark: SparkSession, data_dir: str, as_of=None, k: int = 10, min_today: int = 3,
                   baseline_days: int = 7) -> DataFrame:
    """Hashtags whose use on the latest day jumps most above their weekly average."""
    tweets = _t(spark, data_dir, "tweets")
    end = _tweets_as_of(tweets, as_of)
    start = end - _dt.timedelta(days=baseline_days)
    rows = tweets.where(F.col("country_id").isNotNull() & F.col("tweet_date").between(F.lit(start), F.lit(end)))
    tags = R.whitespace_pieces(rows, ["country_id", "tweet_date"]).where(F.col("piece").rlike(R.HASHTAG_PIECE)).select(
        F.col("country_id").alias("country"), "tweet_date",
        F.lower(F.substring("piece", 2, 1 << 30)).alias("hashtag"))
    per = tags.groupBy("country", "hashtag").agg(
        F.count_if(F.col("tweet_date") == F.lit(end)).alias("today"),
        (F.count_if(F.col("tweet_date") < F.lit(end)) / baseline_days).cast("double").alias("baseline"))
    scored = per.where(F.col("today") >= min_today).withColumn(
        "score", ((F.col("today") + 1) / (F.col("baseline") + 1)).cast("double"))
    ranked = TK.rank_within(scored, ["country"], [F.desc("score"), F.asc("hashtag")], k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "hashtag", "today", "baseline", "score")


def trending_by_language(spark: SparkSession, data_dir: str, as_of=None, days: int = 2,
                         min_count: int = 2, k: int = 10) -> DataFrame:
    """The flagship's two-day top ten from landed pages, split by post language.

    Posts are reduced to one per (id, country) as the merge stores them (newest date, then
    greatest text, author, language); a NULL language is its own group.
    """
    pages = _t(spark, data_dir, "search_pages")
    if as_of is None:
        as_of = latest_date(SP.valid_posts(SP.page_posts(pages)), post_date("created_at"))
    recent = PL.recent_posts_from_pages(pages, as_of, days, extra=("lang",))
    return PL.trending_long(recent, _t(spark, data_dir, "stop_words"), ["country_id", "lang"], min_count, k)


def trend_example_posts(spark: SparkSession, data_dir: str, as_of=None, k: int = 10, examples: int = 3) -> DataFrame:
    """The latest posts that use each word of a country's two-day top ten, to show why it trends."""
    tweets = _t(spark, data_dir, "tweets")
    end = _tweets_as_of(tweets, as_of)
    recent = tweets.where(F.col("country_id").isNotNull()
                          & F.col("tweet_date").between(F.lit(end - _dt.timedelta(days=1)), F.lit(end)))
    totals = (_daily(spark, data_dir, recent).where(F.col("n") >= 2)
              .groupBy("country", "token").agg(F.sum("n").alias("total")))
    trending = materialize(_ranked(totals, "total", k).select("country", "token", F.col("rank").alias("token_rank")))
    words = _words(spark, data_dir, recent, ("country_id", "tweet_id", "tweet_date", "tweet"))
    # The few trending words meet the posts before anything is shuffled; one row is left per post and word.
    posts = materialize(words.withColumnRenamed("country_id", "country")
                        .join(broadcast_if_small(trending), ["country", "token"])
                        .groupBy("country", "token", "token_rank", "tweet_id")
                        .agg(F.max(F.struct("tweet_date", "tweet")).alias("post"))
                        .select("country", "token", "token_rank", "tweet_id", "post.*"))
    latest = TK.rank_within(posts, ["country", "token"], [F.desc("tweet_date"), F.desc("tweet_id")], examples, "post_rank")
    counts = posts.groupBy("country", "token").agg(F.count(F.lit(1)).alias("n_posts"))
    return latest.join(counts, ["country", "token"]).select(
        "country", "token_rank", "token", "n_posts", F.col("post_rank").cast("int").alias("post_rank"),
        "tweet_id", "tweet_date", "tweet")
