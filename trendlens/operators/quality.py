"""Data-quality checks: column rules, document rules, duplicates, orphans and refetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import date_text_valid, is_alphabetic
from trendlens.session import broadcast_if_small


class RuleViolation(ValueError):
    """Raised when data breaks a rule that must hold before a write."""


def first_broken(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule a row breaks (a NULL test counts as broken), else NULL."""
    expr = None
    for rule, ok in rules:
        broken = ~F.coalesce(ok, F.lit(False))
        expr = F.when(broken, F.lit(rule)) if expr is None else expr.when(broken, F.lit(rule))
    return expr


def fail_on_first(df: DataFrame, rules: list[tuple[str, Column]], name_col: str) -> None:
    """Raise naming a row (by ``name_col``) that breaks a rule, and the rule.

    All rules are tested in one filtered scan that stops at the first offending row.
    """
    bad = (df.select(first_broken(rules).alias("_rule"), F.col(name_col).cast("string").alias("_name"))
           .where(F.col("_rule").isNotNull()).limit(1).collect())
    if bad:
        raise RuleViolation(f"{bad[0]['_rule']}: {bad[0]['_name']!r}")


def check_rules(df: DataFrame, rules: list[tuple[str, Column]], key: str) -> None:
    """Check not-null and length rules before a write; fail naming the offending key."""
    fail_on_first(df, rules, key)


def tweet_write_rules() -> list[tuple[str, Column]]:
    """Not-null and length rules of the posts table (lengths in code points)."""
    return [
        ("tweet_id", F.col("tweet_id").isNotNull() & (F.length("tweet_id") <= 25)),
        ("author_id", F.col("author_id").isNotNull() & (F.length("author_id") <= 50)),
        ("tweet", F.col("tweet").isNotNull()),
        ("country_id", F.col("country_id").isNull() | (F.length("country_id") <= 25)),
    ]


def tweet_column_rules() -> list[tuple[str, Column]]:
    """The write rules plus a required date, as the posts report checks them."""
    return tweet_write_rules() + [("tweet_date", F.col("tweet_date").isNotNull())]


def validate_tweets(tweets: DataFrame) -> DataFrame:
    """One row per (distinct row value, broken rule) with the number of identical rows."""
    cols = tweets.columns
    rules = tweet_column_rules()
    # Only rows breaking a rule are grouped, so clean rows never reach the shuffle.
    any_broken = F.lit(False)
    for _, ok in rules:
        any_broken = any_broken | ~ok
    grouped = tweets.where(any_broken).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    broken = F.array_compact(F.array(*[F.when(~ok, F.lit(rule)) for rule, ok in rules]))
    return (grouped.select("tweet_id", "country_id", "tweet_date", "n_rows",
                           F.explode(broken).alias("rule"))
            .select("tweet_id", "country_id", "tweet_date", "rule", "n_rows"))


def duplicate_report(tweets: DataFrame) -> DataFrame:
    """Keys (tweet_id, country_id) stored more than once, exact repeats vs conflicting rows.

    Keys are counted first; only rows of repeated keys (a small share) are then reduced to
    distinct whole rows, from which the distinct dates and texts are counted per key.
    """
    key = ["tweet_id", "country_id"]
    repeated = (tweets.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))
    rows = tweets.join(repeated.select(*key), [tweets[k].eqNullSafe(repeated[k]) for k in key], "left_semi")
    distinct_rows = rows.groupBy(*tweets.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = distinct_rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("tweet_date").alias("n_dates"),
        F.count_distinct("tweet").alias("n_texts"))
    joined = repeated.join(per_key, [repeated[k].eqNullSafe(per_key[k]) for k in key])
    return joined.select(*[repeated[k] for k in key], "n_rows", "n_distinct", "n_dates", "n_texts")


def orphan_authors(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Authors of stored posts with no users row of equal id, with their row counts."""
    counts = tweets.groupBy("author_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(users.select(F.col("user_id").alias("author_id")).distinct(),
                       "author_id", "left_anti")


def refetch_changes(new_rows: DataFrame, tweets: DataFrame) -> DataFrame:
    """Pairs of a new copy and a stored row of the same key whose date or text differ."""
    new = new_rows.select("tweet_id", "country_id", F.col("tweet_date").alias("new_date"),
                          F.col("tweet").alias("new_text")).distinct()
    old = tweets.select("tweet_id", "country_id", F.col("tweet_date").alias("old_date"),
                        F.col("tweet").alias("old_text"), "author_id").distinct()
    pairs = new.join(old, ["tweet_id", "country_id"], "inner")
    return (pairs.select("tweet_id", "country_id", "old_date", "new_date",
                         (~F.col("old_date").eqNullSafe(F.col("new_date"))).alias("date_changed"),
                         (F.col("old_text") != F.col("new_text")).alias("text_changed"))
            .where(F.col("date_changed") | F.col("text_changed")))


def latest_docs(docs: DataFrame) -> DataFrame:
    """One document per (country, date): greatest inserted_at, then greatest doc_id."""
    named = docs.where(F.col("country").isNotNull())
    best = F.max(F.struct("inserted_at", "doc_id", "tokens")).alias("_b")
    return (named.groupBy("country", "date").agg(best)
            .select(F.col("_b.doc_id").alias("doc_id"), "country", "date",
                    F.col("_b.tokens").alias("tokens"), F.col("_b.inserted_at").alias("inserted_at")))


def token_docs_violations(docs: DataFrame, countries: DataFrame) -> DataFrame:
    """The first rule each stored word document breaks, if any."""
    names = countries.select(F.col("country_name").alias("_name")).distinct()
    known = docs.join(broadcast_if_small(names), docs["country"] == names["_name"], "left") \
        .withColumn("_known", F.col("_name").isNotNull())
    toks = F.col("tokens")
    n_vals = F.transform(toks, lambda e: e["n"])
    t_vals = F.transform(toks, lambda e: e["token"])
    sorted_ok = F.col("tokens") == F.transform(
        F.array_sort(F.transform(toks, lambda e: F.struct(F.negative(e["n"]).alias("a"), e["token"].alias("b")))),
        lambda e: F.struct(e["b"].alias("token"), F.negative(e["a"]).alias("n")))
    rule = (F.when(~F.col("_known"), "country")
            .when(date_text_valid("date").isNull(), "date")
            .when(F.coalesce(F.size(toks), F.lit(0)) <= 0, "empty")
            .when(~F.forall(n_vals, lambda n: n.isNotNull() & (n >= 2)), "count")
            .when(~F.forall(t_vals, lambda t: t.isNotNull() & is_alphabetic(t) & (t == F.lower(t))), "token")
            .when(F.size(F.array_distinct(t_vals)) != F.size(t_vals), "repeat")
            .when(~sorted_ok, "order"))
    return known.select("doc_id", rule.alias("rule")).where(F.col("rule").isNotNull())


def audit_docs(true_counts: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare stored word documents with the true daily counts, per country and date.

    ``true_counts`` has (country, date, token, n); stored counts of a country and date add up over
    its documents, as the dashboard adds them. ``status`` tells documents that are missing, have no
    posts behind them (unfounded), agree (equal) or don't (different). Documents without a country
    or a valid date are left out. One grouping by word and one by country and date, no join.
    """
    valid = docs.where(F.col("country").isNotNull()).withColumn("date", date_text_valid("date")).where("date IS NOT NULL")
    zero = F.lit(0).cast("long")
    true = true_counts.select("country", "date", "token", F.col("n").alias("true"), zero.alias("stored"), zero.alias("docs"))
    stored = (valid.select("country", "date", F.explode("tokens").alias("t")).where("t.token IS NOT NULL AND t.n IS NOT NULL")
              .select("country", "date", "t.token", zero.alias("true"), F.col("t.n").alias("stored"), zero.alias("docs")))
    # Documents themselves count under a null word, also those without words.
    number = valid.select("country", "date", F.lit(None).cast("string").alias("token"), zero.alias("true"), zero.alias("stored"),
                          F.lit(1).cast("long").alias("docs"))
    words = (true.unionByName(stored).unionByName(number).groupBy("country", "date", "token")
             .agg(*(F.sum(c).alias(c) for c in ("true", "stored", "docs"))))
    days = words.groupBy("country", "date").agg(
        F.sum("docs").alias("n_docs"), F.count_if(F.col("true") > 0).alias("n_words"), F.count_if(F.col("true") != F.col("stored")).alias("n_wrong"),
        F.sum("true").alias("true_total"), F.sum("stored").alias("stored_total"))
    status = (F.when(F.col("n_docs") == 0, "missing").when(F.col("n_words") == 0, "unfounded")
              .when(F.col("n_wrong") == 0, "equal").otherwise("different"))
    return days.select("country", F.date_format("date", "yyyy-MM-dd").alias("date"), "n_docs", "n_words", "n_wrong",
                       "true_total", "stored_total", status.alias("status"))
