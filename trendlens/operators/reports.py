"""Monitoring and analysis reports over posts, pages and documents.

All of them are grouped aggregations with partial (map-side) steps, windows with a
``WindowGroupLimit`` for top-k, or joins against the small country dimension.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import code_points, date_text_valid, post_date
from trendlens.operators.tokens import rank_within, top_k
from trendlens.session import as_date, date_lit

WHITESPACE_RUN = r"\s+"
HASHTAG_PIECE = r"\A#[\p{L}\p{N}_]+\z"
MENTION_PIECE = r"\A@([A-Za-z0-9_]+)[:,.!?]?\z"
LINK_PIECE = r"(?i)\Ahttps?://"


def _with_country(tweets: DataFrame) -> DataFrame:
    return tweets.where(F.col("country_id").isNotNull())


def _in_window(tweets: DataFrame, as_of, days: int = 2) -> DataFrame:
    end = as_date(as_of)
    start = end - _dt.timedelta(days=days - 1)
    return _with_country(tweets).where(F.col("tweet_date").between(date_lit(start), date_lit(end)))


def whitespace_pieces(tweets: DataFrame, keep: list[str]) -> DataFrame:
    """Pieces of each text split at runs of white space."""
    return tweets.select(*keep, F.explode(F.split("tweet", WHITESPACE_RUN, -1)).alias("piece")) \
        .where(F.col("piece") != "")


# --- feed monitoring -------------------------------------------------------------------
def post_volume(tweets: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows, distinct posts and authors per (country, day), zero-filled over the date range."""
    dated = tweets.where(F.col("tweet_date").isNotNull())
    lo, hi = dated.agg(F.min("tweet_date"), F.max("tweet_date")).first()
    names = countries.select(F.col("country_name").alias("country")).distinct()
    # Each country row expands to its own run of days: the grid needs no join.
    span = F.sequence(F.lit(lo), F.lit(hi)) if lo is not None else F.array().cast("array<date>")
    grid = names.select("country", F.explode(span).alias("date"))
    counts = (dated.groupBy(F.col("country_id").alias("country"), F.col("tweet_date").alias("date"))
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("tweet_id").alias("n_posts"),
                   F.count_distinct("author_id").alias("n_authors")))
    return (grid.join(counts, ["country", "date"], "left")
            .select("country", "date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("n_rows", "n_posts", "n_authors")]))


def late_posts(posts: DataFrame) -> DataFrame:
    """Occurrences per (searched country, whole days between writing and landing)."""
    lag = F.datediff(F.to_date("fetched_at"), post_date("created_at"))
    return posts.groupBy(F.col("query_country").alias("country"), lag.cast("int").alias("lag_days")) \
        .agg(F.count(F.lit(1)).alias("n"))


def language_mix(posts: DataFrame) -> DataFrame:
    """Share of each post language per searched country (NULL is its own language)."""
    counts = posts.groupBy(F.col("query_country").alias("country"), "lang").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("country").agg(F.sum("n").alias("_t"))
    return counts.join(totals, "country").select(
        "country", "lang", "n", (F.col("n") / F.col("_t")).cast("double").alias("share"))


def retweet_share(posts: DataFrame) -> DataFrame:
    return (posts.groupBy(F.col("query_country").alias("country"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count_if(F.col("is_retweet")).alias("n_retweets"))
            .withColumn("share", (F.col("n_retweets") / F.col("n_posts")).cast("double")))


def post_spread(posts: DataFrame, tweets: DataFrame) -> DataFrame:
    """Distinct retweets, retweeting accounts and searched countries of every retweeted post.

    ``author_id`` is the smallest one stored for the retweeted post, NULL if it is not stored.
    """
    retweets = (posts.select("id", F.col("author_id").alias("account"), "query_country",
                             F.explode("retweeted_ids").alias("tweet_id")).where(F.col("tweet_id").isNotNull()))
    spread = retweets.groupBy("tweet_id").agg(
        F.count_distinct("id").alias("n_retweets"), F.count_distinct("account").alias("n_accounts"),
        F.count_distinct("query_country").alias("n_countries"))
    authors = tweets.groupBy("tweet_id").agg(F.min("author_id").alias("author_id"))
    return spread.join(authors, "tweet_id", "left")


def coverage(countries: DataFrame, tweets: DataFrame, pages: DataFrame, docs: DataFrame) -> DataFrame:
    """How much each stage holds per country: pages, post rows, documents, last dates."""
    p = pages.groupBy(F.col("query_country").alias("country")).agg(F.count(F.lit(1)).alias("n_pages"))
    t = tweets.groupBy(F.col("country_id").alias("country")).agg(
        F.count(F.lit(1)).alias("n_tweet_rows"), F.max("tweet_date").alias("last_tweet_date"))
    d = docs.groupBy("country").agg(F.count(F.lit(1)).alias("n_docs"),
                                    F.max(date_text_valid("date")).alias("last_doc_date"))
    base = countries.select(F.col("country_name").alias("country"))
    out = base.join(p, "country", "left").join(t, "country", "left").join(d, "country", "left")
    return out.select("country",
                      F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
                      F.coalesce("n_tweet_rows", F.lit(0)).cast("long").alias("n_tweet_rows"),
                      "last_tweet_date",
                      F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
                      "last_doc_date")


# --- authors ---------------------------------------------------------------------------
def top_authors(tweets: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    per = (_with_country(tweets).groupBy(F.col("country_id").alias("country"), "author_id")
           .agg(F.count_distinct("tweet_id").alias("n_posts")))
    ranked = rank_within(per, ["country"], [F.desc("n_posts"), F.asc("author_id")], k)
    names = users.groupBy("user_id").agg(F.max("user_name").alias("user_name"))
    return ranked.join(names, ranked["author_id"] == names["user_id"], "left").select(
        "country", F.col("rank").cast("int").alias("rank"), "author_id", "n_posts", "user_name")


def bot_suspects(tweets: DataFrame, k: int = 20) -> DataFrame:
    daily = (tweets.where(F.col("tweet_date").isNotNull())
             .groupBy("author_id", "tweet_date").agg(F.count_distinct("tweet_id").alias("daily")))
    peak = daily.groupBy("author_id").agg(
        F.max(F.struct("daily", F.negative(F.datediff("tweet_date", F.lit("1970-01-01"))).alias("neg"))).alias("_p"))
    peak = peak.select("author_id", F.col("_p.daily").alias("max_daily"),
                       F.date_add(F.lit("1970-01-01").cast("date"), F.negative("_p.neg")).alias("peak_date"))
    totals = tweets.groupBy("author_id").agg(F.count_distinct("tweet_id").alias("n_posts"),
                                             F.count_distinct("tweet").alias("n_texts"))
    joined = peak.join(totals, "author_id")
    ranked = rank_within(joined, [], [F.desc("max_daily"), F.desc("n_posts"), F.asc("author_id")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "author_id", "max_daily",
                         "peak_date", "n_posts", "n_texts")


def author_country_spread(tweets: DataFrame, min_countries: int = 3) -> DataFrame:
    return (_with_country(tweets).groupBy("author_id")
            .agg(F.count_distinct("country_id").alias("n_countries"),
                 F.count_distinct("tweet_id").alias("n_posts"))
            .where(F.col("n_countries") >= min_countries))


def cross_country_posts(tweets: DataFrame) -> DataFrame:
    per = (_with_country(tweets).groupBy("tweet_id")
           .agg(F.array_sort(F.collect_set("country_id")).alias("countries")))
    return per.select("tweet_id", F.size("countries").cast("long").alias("n_countries"), "countries") \
        .where(F.col("n_countries") >= 2)


# --- text ----------------------------------------------------------------------------
def text_length_stats(tweets: DataFrame) -> DataFrame:
    """Exact length distribution per country; the median is the lower median."""
    rows = _with_country(tweets).select(F.col("country_id").alias("country"),
                                        code_points("tweet").alias("len"))
    hist = rows.groupBy("country", "len").agg(F.count(F.lit(1)).alias("c"))
    from pyspark.sql import Window
    w = Window.partitionBy("country").orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "tot", F.sum("c").over(Window.partitionBy("country")))
    median = cum.where(F.col("cum") * 2 >= F.col("tot")).groupBy("country").agg(F.min("len").alias("median_len"))
    stats = hist.groupBy("country").agg(
        F.sum("c").cast("long").alias("n"), F.min("len").cast("int").alias("min_len"),
        F.max("len").cast("int").alias("max_len"),
        (F.sum(F.col("len") * F.col("c")) / F.sum("c")).cast("double").alias("avg_len"))
    return stats.join(median, "country").select(
        "country", "n", "min_len", "max_len", "avg_len", F.col("median_len").cast("int"))


def hashtag_trends(tweets: DataFrame, as_of, days: int = 2, k: int = 10) -> DataFrame:
    pieces = whitespace_pieces(_in_window(tweets, as_of, days), ["country_id"])
    tags = pieces.where(F.col("piece").rlike(HASHTAG_PIECE)).select(
        F.col("country_id").alias("country"), F.lower(F.substring("piece", 2, 1 << 30)).alias("hashtag"))
    counts = tags.groupBy("country", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_within(counts, ["country"], [F.desc("n"), F.asc("hashtag")], k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "hashtag", "n")


def mentions(tweets: DataFrame, keep: list[str]) -> DataFrame:
    """One row per mention piece: the ``keep`` columns and ``handle`` (lower case)."""
    pieces = whitespace_pieces(tweets, keep)
    return pieces.where(F.col("piece").rlike(MENTION_PIECE)).select(
        *keep, F.lower(F.regexp_extract("piece", MENTION_PIECE, 1)).alias("handle"))


def mention_trends(tweets: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    m = mentions(_with_country(tweets), ["country_id"])
    counts = m.groupBy(F.col("country_id").alias("country"), "handle").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_within(counts, ["country"], [F.desc("n"), F.asc("handle")], k)
    handles = (users.where(F.col("user_name").isNotNull())
               .groupBy(F.lower("user_name").alias("handle")).agg(F.min("user_id").alias("user_id")))
    return ranked.join(handles, "handle", "left").select(
        "country", F.col("rank").cast("int").alias("rank"), "handle", "n", "user_id")


def link_hosts(tweets: DataFrame) -> DataFrame:
    pieces = whitespace_pieces(_with_country(tweets), ["country_id", "tweet_id"])
    links = pieces.where(F.col("piece").rlike(LINK_PIECE)).select(
        "country_id", "tweet_id",
        F.lower(F.regexp_extract("piece", r"(?i)\Ahttps?://([^/?#]*)", 1)).alias("host"))
    return (links.where(F.col("host") != "")
            .groupBy(F.col("country_id").alias("country"), "host")
            .agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("tweet_id").alias("n_posts")))


def cross_country_mentions(tweets: DataFrame, countries: DataFrame) -> DataFrame:
    from trendlens.operators.posts import country_mentions
    hits = country_mentions(_with_country(tweets), countries, text="tweet", keep=["country_id"])
    return (hits.where(F.col("country_name") != F.col("country_id"))
            .groupBy(F.col("country_id").alias("country"), F.col("country_name").alias("mentioned"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def daily_top_token(counts: DataFrame) -> DataFrame:
    ranked = top_k(counts, ["country", "date"], "n", 1)
    return ranked.select("country", "date", "token", "n")
