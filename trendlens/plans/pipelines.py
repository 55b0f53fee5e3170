"""The scheduled pipelines of the project, each a Spark job over a ``Warehouse``.

Daily order: ``ingest_posts_upsert`` (search pages to posts), ``build_token_docs`` (posts to
daily word documents), ``build_dashboard`` (documents to the map table and its CSV).
``pages_to_dashboard`` runs the same logic as one lazy plan without touching storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators import posts as P
from trendlens.operators import tokens as TK
from trendlens.operators import trends as TR
from trendlens.operators.quality import check_rules, tweet_write_rules
from trendlens.plans.warehouse import Warehouse
from trendlens.session import as_date, date_lit
from trendlens.sources import search_pages as SP
from trendlens.sources.countries_csv import read_countries_csv, to_table, validate_countries
from trendlens.sources.sinks import write_dashboard_csv, write_quarantine
from trendlens.functions.text import clean_text, post_date



# --- set-up -------------------------------------------------------------------------
def init_warehouse(wh: Warehouse, countries: DataFrame) -> DataFrame:
    """Validate the country dimension, reset the relational tables and load it.

    Validation runs before anything is dropped, so a bad file leaves every table as it was.
    """
    validate_countries(countries)
    staged = wh.stage(countries, "countries_load")
    wh.reset_tables()
    wh.append("countries", staged)
    wh.drop_stage("countries_load")
    return wh.read("countries")


def init_warehouse_from_csv(wh: Warehouse, path: str) -> DataFrame:
    """Parse the headerless country file, validate it, reset the tables and load it."""
    parsed = read_countries_csv(wh.spark, path)
    validate_countries(parsed)
    return init_warehouse(wh, to_table(parsed))


# --- ingest ---------------------------------------------------------------------------
def ingest_rows(pages: DataFrame) -> DataFrame:
    """Stored-post rows of all valid page posts (repeats kept), tagged by searched country."""
    return SP.post_rows(SP.page_posts(pages))


def stage_pages(wh: Warehouse, pages: DataFrame, label: str) -> DataFrame:
    """Parse the posts of landed pages once into a scratch table of this run; later steps read it."""
    if "data" in pages.columns:
        return pages
    return wh.stage(SP.parsed_pages(pages).drop("users"), f"pages_{label}")


def quarantine_pages(wh: Warehouse, pages: DataFrame, label: str) -> None:
    write_quarantine(SP.quarantine(pages), wh.path("quarantine", label))


def ingest_posts(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Append every valid page post to ``tweets`` as the original job does (no merge).

    Invalid pages and posts are written to the quarantine folder. Returns the batch.
    """
    pages = stage_pages(wh, pages, "ingest")
    quarantine_pages(wh, pages, "ingest")
    batch = wh.stage(ingest_rows(pages), "ingest_batch")
    check_rules(batch, tweet_write_rules(), key="tweet_id")
    wh.append("tweets", batch)
    return batch


def _merge(wh: Warehouse, batch: DataFrame, key: list[str]) -> None:
    """Merge a one-row-per-key batch into ``tweets``, rewriting only affected dates.

    1. stage the batch in ``tweets_staging``;
    2. find the stored dates of matched keys (a key-only scan of ``tweets``);
    3. recompute those date partitions plus the batch's dates and stage the result;
    4. replace the partitions, dropping any that came out empty.
    A merge that was stopped in step 4 is finished first. Merging the same batch again
    changes nothing, so a stopped job is simply run again.
    """
    wh.overwrite("tweets_staging", batch)
    merge_staged(wh, key)


def merge_staged(wh: Warehouse, key: list[str]) -> None:
    """Merge the batch that ``tweets_staging`` holds: steps 2 to 4 of a merge."""
    wh.recover("tweets")
    staged = wh.read("tweets_staging")
    tweets = wh.read("tweets")
    matched = P.matched_keys(tweets, staged, key)
    hit_dates = matched.select(F.col("stored_date").alias("tweet_date"))
    touched = [r[0] for r in hit_dates.unionByName(staged.select("tweet_date")).distinct().collect()]
    real = [d for d in touched if d is not None]
    cond = F.col("tweet_date").isin(real) if real else F.lit(False)
    if None in touched:
        cond = cond | F.col("tweet_date").isNull()
    stay, moved = P.split_moved(tweets.where(cond), matched, key)
    changed = P.merge_dates(moved, staged, key, matched)
    # Stored posts are read date by date, so only the others have to be brought together by date.
    wh.stage(stay.unionByName(changed.hint("rebalance", "tweet_date")), "merge")
    wh.replace_partitions("tweets", "merge", touched, by_date=True)


def ingest_posts_upsert(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Merge landed pages into ``tweets`` by (tweet_id, country_id); returns the table."""
    pages = stage_pages(wh, pages, "upsert")
    quarantine_pages(wh, pages, "upsert")
    rows = ingest_rows(pages)
    check_rules(rows, tweet_write_rules(), key="tweet_id")
    _merge(wh, P.upsert_batch(rows), ["tweet_id", "country_id"])
    wh.drop_stage("pages_upsert")
    return wh.read("tweets")


def posts_upsert_by_id(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Merge keyed by tweet_id alone, updating only the date of known posts."""
    rows = ingest_rows(stage_pages(wh, pages, "upsert_id"))
    check_rules(rows, tweet_write_rules(), key="tweet_id")
    _merge(wh, P.staging_by_id(rows), ["tweet_id"])
    wh.drop_stage("pages_upsert_id")
    return wh.read("tweets")


def load_users(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Refresh ``users`` from the author lists of the pages: the latest handle per id wins."""
    seen = (SP.page_users(pages).groupBy("user_id")
            .agg(F.max(F.struct("fetched_at", "page_id", "user_name")).alias("_b"))
            .select("user_id", F.col("_b.user_name").alias("user_name")))

    def merged() -> DataFrame:
        return wh.read("users").join(seen.select("user_id"), "user_id", "left_anti").unionByName(seen)

    wh.replace_all("users", merged, "users")
    return wh.read("users")


# --- word documents --------------------------------------------------------------------
def token_docs_from_posts(tweets: DataFrame, stop_words: DataFrame, since=None,
                          min_count: int = 2) -> DataFrame:
    """Ranked daily documents ``{country, date, tokens}`` from stored posts.

    ``since`` keeps posts dated on or after it (no upper bound); ``None`` keeps all dates.
    Text is used as stored; repeated rows each count.
    """
    rows = tweets.where(F.col("country_id").isNotNull() & F.col("tweet_date").isNotNull())
    if since is not None:
        rows = rows.where(F.col("tweet_date") >= date_lit(since))
    words = TK.tokenize(rows, stop_words, keep=["country_id", "tweet_date"])
    counts = TK.daily_counts(words, min_count=min_count)
    return TK.token_docs(counts)


def with_doc_ids(docs: DataFrame) -> DataFrame:
    """Give documents a stable 24-hex id and a write time (midnight after their date)."""
    key = F.concat_ws("\u0001", F.coalesce("country", F.lit("")), F.col("date"))
    return docs.select(
        F.substring(F.sha2(key, 256), 1, 24).alias("doc_id"), "country", "date", "tokens",
        F.to_timestamp_ntz(F.date_add(F.to_date("date"), 1)).alias("inserted_at"))


def replace_docs_since(wh: Warehouse, docs: DataFrame, since) -> None:
    """Replace every stored document dated on or after ``since`` by ``docs``.

    Partitions with a valid date from ``since`` on that the new documents lack are dropped.
    """
    wh.recover("token_counts")
    staged = wh.stage(with_doc_ids(docs), "docs")
    start = as_date(since).isoformat()
    old = wh.partitions("token_counts")
    touched = [d for d in old if _valid_iso(d) and d >= start]
    touched += [r[0] for r in staged.select("date").distinct().collect()]
    wh.replace_partitions("token_counts", "docs", sorted(set(touched)))


def stored_posts(wh: Warehouse) -> DataFrame:
    """The posts table, after finishing a merge that was stopped halfway."""
    wh.recover("tweets")
    return wh.read("tweets")


def build_token_docs(wh: Warehouse, stop_words: DataFrame, as_of, min_count: int = 2,
                     lookback_days: int = 1, tweets: DataFrame | None = None) -> DataFrame:
    """Count words of posts dated from ``as_of - lookback_days`` on and store the documents.

    The posts are those of the warehouse unless ``tweets`` is given.
    """
    since = as_date(as_of) - _dt.timedelta(days=lookback_days)
    tweets = stored_posts(wh) if tweets is None else tweets
    docs = token_docs_from_posts(tweets, stop_words, since, min_count)
    replace_docs_since(wh, docs, since)
    return wh.read("token_counts").where(F.col("date") >= since.isoformat()) \
        .where(F.col("date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")) \
        .select("country", "date", "tokens")


def backfill_token_docs(wh: Warehouse, stop_words: DataFrame, min_count: int = 2,
                        tweets: DataFrame | None = None) -> DataFrame:
    """Rebuild the documents of every date from all stored posts; replace the whole store."""
    tweets = stored_posts(wh) if tweets is None else tweets
    docs = with_doc_ids(token_docs_from_posts(tweets, stop_words, None, min_count))
    wh.replace_all("token_counts", lambda: docs, "backfill")
    return wh.read("token_counts").select("country", "date", "tokens")


def dedupe_token_docs(wh: Warehouse) -> DataFrame:
    """Keep only the latest document per (country, date); the store is rewritten."""
    from trendlens.operators.quality import latest_docs
    wh.replace_all("token_counts", lambda: latest_docs(wh.read("token_counts")), "dedupe")
    return wh.read("token_counts")


# --- dashboard ----------------------------------------------------------------------------
def build_dashboard(wh: Warehouse, countries: DataFrame, as_of, days: int = 2, k: int = 10,
                    csv_path: str | None = None, docs: DataFrame | None = None) -> DataFrame:
    """Rank documents of the last ``days`` dates into the dashboard and write its CSV.

    The documents are those of the warehouse unless ``docs`` is given.
    """
    if docs is None:
        wh.recover("token_counts")
        docs = wh.read("token_counts")
    recent = TR.recent_token_docs(docs, as_of, days)
    write_quarantine(recent.where(F.col("country").isNull())
                     .select("doc_id", F.lit("null_country").alias("reason"),
                             F.to_json(F.struct("doc_id", "date", "tokens")).alias("raw")),
                     wh.path("quarantine", "dashboard"))
    rows = wh.stage(TR.dashboard_from_docs(docs, countries, as_of, days, k), "dashboard")
    write_dashboard_csv(rows, csv_path or wh.path("exports", "dashboard"))
    return rows


def recent_posts_from_pages(pages: DataFrame, as_of, days: int = 2,
                            extra: tuple[str, ...] = ()) -> DataFrame:
    """Posts of the ``days`` dates ending at ``as_of``, one per (id, country) as a merge
    into an empty posts table would store them (newest date, then greatest text, author).

    ``extra`` page-post columns (such as ``lang``) ride along, taken from the chosen copy.
    The newest copy of a post decides its date, so copies older than the window are
    dropped before the per-key reduction (the newest copy, if in the window, survives);
    the upper bound applies after it, so a post whose newest copy is later drops out.
    """
    end = as_date(as_of)
    start = end - _dt.timedelta(days=days - 1)
    posts = SP.valid_posts(SP.page_posts(pages))
    rows = posts.select(
        F.col("id").alias("tweet_id"), "author_id", clean_text("text").alias("tweet"),
        post_date("created_at").alias("tweet_date"), F.col("query_country").alias("country_id"),
        *extra).where(F.col("tweet_date") >= date_lit(start))
    order = ["tweet_date", "tweet", "author_id", *extra]
    best = F.max(F.struct(*order)).alias("_b")
    return (rows.groupBy("tweet_id", "country_id").agg(best)
            .select("tweet_id", "country_id", *[F.col(f"_b.{c}").alias(c) for c in order])
            .where(F.col("tweet_date") <= date_lit(end)))


def trending_from_pages(pages: DataFrame, countries: DataFrame, stop_words: DataFrame, as_of,
                        days: int = 2, min_count: int = 2, k: int = 10) -> DataFrame:
    """Flagship plan: landed pages straight to dashboard rows, with no stored state.

    Posts are reduced to one per (id, country) as the upsert would store them; posts dated
    from ``as_of - (days - 1)`` to ``as_of`` are tokenized, counted per day (keeping
    ``n >= min_count``), summed per country and ranked; the top ``k`` get coordinates.
    """
    recent = recent_posts_from_pages(pages, as_of, days)
    top = trending_long(recent, stop_words, ["country_id"], min_count, k)
    return TR.dashboard_rows(top, countries)


def trending_long(posts: DataFrame, stop_words: DataFrame, group: list[str], min_count: int = 2,
                  k: int = 10) -> DataFrame:
    """Daily counts (n >= min_count) summed per group and word, top ``k`` per group.

    ``group`` starts with the country column; output: country, the other group columns,
    rank, token, total.
    """
    words = TK.tokenize(posts, stop_words, keep=[*group, "tweet_date"])
    daily = (words.groupBy(*group, "tweet_date", "token").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_count))
    totals = (daily.groupBy(*group, "token").agg(F.sum("n").cast("long").alias("total"))
              .withColumnRenamed(group[0], "country"))
    keys = ["country", *group[1:]]
    ranked = TK.rank_within(totals, keys, [F.desc("total"), F.asc("token")], k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "token", "total")


def _valid_iso(text) -> bool:
    try:
        return text is not None and len(text) == 10 and _dt.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


# --- the daily entry point --------------------------------------------------------------
def daily_refresh(wh: Warehouse, pages: DataFrame, countries: DataFrame, stop_words: DataFrame,
                  as_of, csv_path: str | None = None) -> DataFrame:
    """One day's run: merge new pages, rebuild recent documents, rebuild the dashboard.

    Run it again after a stop, or when more pages have landed. A table that was being
    replaced is finished first, and merging known pages again changes nothing.
    """
    day = as_date(as_of)
    since = day - _dt.timedelta(days=1)
    ingest_posts_upsert(wh, pages)
    replace_docs_since(wh, token_docs_from_posts(wh.read("tweets"), stop_words, since), since)
    return build_dashboard(wh, countries, day, csv_path=csv_path)
