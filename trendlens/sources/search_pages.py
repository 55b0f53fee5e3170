"""Landed responses of the recent-search service.

Each landed page is one row ``(page_id, query_country, fetched_at, body)`` whose ``body``
is the raw JSON text. Bodies are parsed with a declared schema; a body that does not
parse is set aside (quarantined) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens import schemas
from trendlens.functions.text import clean_text, post_date

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT}

# What every search asks for besides the country's name: English original posts with a hashtag.
SEARCH_RULES = "has:hashtags -is:retweet lang:en"

POST_COLUMNS = ["page_id", "pos", "query_country", "id", "author_id", "text",
                "created_at", "lang", "is_retweet"]


def valid_body(body: str = "body") -> Column:
    """Whether a body is one JSON object with nothing after it.

    A field of an unexpected type doesn't make a body invalid: it is read as null.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    return F.coalesce(one_value & F.rtrim(F.col(body)).endswith("}"), F.lit(False))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``parsed`` (a valid body as a struct) and ``bad_json`` to every landed page."""
    parsed = F.from_json("body", schemas.PAGE_BODY, PARSE_OPTIONS)
    return (pages.withColumn("bad_json", ~valid_body())
            .withColumn("parsed", F.when(~F.col("bad_json"), parsed)))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed parts, ready to stage so the JSON is parsed only once.

    Columns: page_id, query_country, fetched_at, bad_json, data (posts), users (authors) and
    body, kept only for pages that did not parse (the quarantine needs their raw text).
    """
    p = parse_pages(pages)
    return p.select("page_id", "query_country", "fetched_at", "bad_json",
                    F.col("parsed.data").alias("data"), F.col("parsed.includes.users").alias("users"),
                    F.when(F.col("bad_json"), F.col("body")).alias("body"))


def page_posts(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every parseable page (``pos`` is 0-based).

    Pages without ``data`` or with an empty array give no rows; landed-twice pages give
    their rows twice. ``fetched_at`` is kept for the jobs that need arrival order.
    Accepts raw landed pages or the output of ``parsed_pages``.
    """
    if "data" in pages.columns:
        parsed = pages
    else:
        # An invalid body has no ``data``, so it yields no posts without a separate filter;
        # the outer explode keeps the parse to one evaluation per page.
        parsed = pages.withColumn(
            "data", F.when(valid_body(), F.from_json("body", schemas.PAGE_BODY, PARSE_OPTIONS)["data"]))
    exploded = (parsed.select("page_id", "query_country", "fetched_at",
                              F.posexplode_outer("data").alias("pos", "post"))
                .where(F.col("pos").isNotNull()))
    return exploded.select(
        "page_id", F.col("pos").cast("int").alias("pos"), "query_country",
        F.col("post.id").alias("id"),
        F.col("post.author_id").alias("author_id"),
        F.col("post.text").alias("text"),
        F.col("post.created_at").alias("created_at"),
        F.col("post.lang").alias("lang"),
        F.coalesce(F.exists("post.referenced_tweets", lambda r: r["type"] == "retweeted"),
                   F.lit(False)).alias("is_retweet"),
        F.transform(F.filter("post.referenced_tweets", lambda r: r["type"] == "retweeted"),
                    lambda r: r["id"]).alias("retweeted_ids"),
        "fetched_at",
    )


def scan(pages: DataFrame) -> DataFrame:
    """The flattened posts with the public column set."""
    return page_posts(pages).select(*POST_COLUMNS)


def reject_reason():
    """First failing rule of a page post, or NULL for a valid page post."""
    return (F.when(F.col("id").isNull(), "missing_id")
            .when(F.col("author_id").isNull(), "missing_author")
            .when(F.col("text").isNull(), "missing_text")
            .when(post_date("created_at").isNull(), "bad_created_at"))


def valid_posts(posts: DataFrame) -> DataFrame:
    """Page posts with id, author and text present and a valid date before ``T``."""
    return posts.where(reject_reason().isNull())


def quarantine(pages: DataFrame) -> DataFrame:
    """Every page or post ingestion rejects, with the raw item and the reason.

    Columns: page_id, pos (NULL for a whole page), post_id, reason, raw. Accepts raw
    landed pages or the output of ``parsed_pages``.
    """
    parsed = pages if "data" in pages.columns else parsed_pages(pages)
    bad_pages = parsed.where("bad_json").select(
        "page_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("post_id"),
        F.lit("bad_json").alias("reason"), F.col("body").alias("raw"))
    posts = (parsed.where(~F.col("bad_json"))
             .select("page_id", F.posexplode("data").alias("pos", "post"))
             .select("page_id", F.col("pos").cast("int").alias("pos"), "post.*",
                     F.to_json("post").alias("raw")))
    bad_posts = (posts.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
                 .select("page_id", "pos", F.col("id").alias("post_id"), "reason", "raw"))
    return bad_pages.unionByName(bad_posts)


def post_rows(posts: DataFrame) -> DataFrame:
    """Stored-post rows of valid page posts: cleaned text, date, and the searched country."""
    return valid_posts(posts).select(
        F.col("id").alias("tweet_id"), "author_id",
        clean_text("text").alias("tweet"),
        post_date("created_at").alias("tweet_date"),
        F.col("query_country").alias("country_id"),
    )


def page_users(pages: DataFrame) -> DataFrame:
    """Author entries (``includes.users``) of parseable pages with the page's arrival order."""
    parsed = (pages if "data" in pages.columns else parsed_pages(pages)).where(~F.col("bad_json"))
    return (parsed.select("page_id", "fetched_at", F.explode("users").alias("u"))
            .select("page_id", "fetched_at", F.col("u.id").alias("user_id"),
                    F.col("u.username").alias("user_name"))
            .where(F.col("user_id").isNotNull()))


def names_author(body: str, author_ids: list[str]) -> Column:
    """Whether a body holds one of the ids as a whole JSON string, wherever it stands, or is cut off after it."""
    def named(i: Column) -> Column:
        return F.col(body).contains(F.concat(F.lit('"'), i, F.lit('"'))) | F.col(body).endswith(F.concat(F.lit('"'), i))

    return F.coalesce(F.exists(F.lit(author_ids), named), F.lit(False))


def without_authors(pages: DataFrame, author_ids: list[str]) -> DataFrame:
    """Landed pages without the posts and user entries of some accounts; everything else stays.

    A body that isn't valid JSON can't be taken apart, so it is emptied if it names one of them.
    """
    ids = F.lit(author_ids)

    def others(items: Column, key: str) -> Column:
        listed = F.variant_get(items, "$", "array<variant>")
        kept = F.filter(listed, lambda x: ~F.coalesce(F.array_contains(ids, F.try_variant_get(x, f"$.{key}", "string")), F.lit(False)))
        return F.to_variant_object(kept)

    def within(whole: Column, name: str, change) -> Column:
        """An object with the value of ``name`` changed, where it has one."""
        fields = F.variant_get(whole, "$", "map<string,variant>")
        return F.to_variant_object(F.transform_values(fields, lambda k, v: F.when(k == name, change(v)).otherwise(v)))

    page = F.try_parse_json("body")
    edited = within(page, "data", lambda posts: others(posts, "author_id"))
    edited = within(edited, "includes", lambda more: within(more, "users", lambda users: others(users, "id")))
    body = F.when(valid_body() & page.isNotNull(), F.to_json(edited)).otherwise(F.lit(""))
    return pages.withColumn("body", F.when(names_author("body", author_ids), body).otherwise(F.col("body")))


def next_searches(countries: DataFrame, pages: DataFrame) -> DataFrame:
    """One search for each country that goes on where its landed pages end.

    ``since_id`` is the greatest post id of all its pages, as a number; ``next_token`` that of its
    latest page. Both are null for a country without them. Only valid pages count.
    """
    landed = F.from_json("body", "data array<struct<id: string>>, meta struct<next_token: string>")
    ids = F.transform(F.filter("page.data", lambda p: p["id"].rlike(r"\A[0-9]{1,25}\z")), lambda p: p["id"].cast("decimal(25,0)"))
    found = (pages.where(valid_body()).select("query_country", "fetched_at", "page_id", landed.alias("page"))
             .groupBy(F.col("query_country").alias("country"))
             .agg(F.max(F.array_max(ids)).cast("string").alias("since_id"),
                  F.max(F.struct("fetched_at", "page_id", "page.meta.next_token"))["next_token"].alias("next_token")))
    names = countries.select(F.col("country_name").alias("country")).distinct()
    return names.join(found, "country", "left").select(
        "country", F.concat("country", F.lit(f" {SEARCH_RULES}")).alias("query"), "since_id", "next_token")


def read_landed_json(spark, root: str) -> DataFrame:
    """Landed raw responses, one JSON document per file under ``root/country=<name>/``.

    Returns the landed-page shape (page_id, query_country, fetched_at, body): the body is
    the whole file, the country comes from the folder name, the landing time from the
    file's modification time and the id from a 64-bit hash of the file path. Several
    landing folders can be read in one scan by passing a glob; duplicates are kept.
    """
    raw = (spark.read.option("wholetext", True).option("recursiveFileLookup", False)
           .text(root).select("value", "country", "_metadata"))
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("country").cast("string").alias("query_country"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"))
