"""Word extraction, daily counts, ranked documents and top-k.

Everything stays in long form (one row per word occurrence or per counted word) so that
work spreads over all tasks; arrays are built only for the finished documents and for the
final top ten, whose sizes are bounded by a country's daily vocabulary and by ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import is_alphabetic, split_pieces
from trendlens.session import broadcast_if_small


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words as a one-column ``word`` DataFrame, size-checked for broadcast."""
    return broadcast_if_small(stop_words.select("word").where(F.col("word").isNotNull()).distinct())


def tokenize(rows: DataFrame, stop_words: DataFrame, text: str = "tweet",
             country: str | None = "country_id", keep: list[str] | None = None) -> DataFrame:
    """One row per counted word occurrence.

    A text splits at single spaces. A piece counts when it is non-empty, only Unicode
    letters, its lower case is not a stop word, and it is not exactly (case-sensitively)
    the row's country name; a NULL country removes nothing. The token is the lower case.
    Output: the ``keep`` columns, ``pos`` (index among all pieces) and ``token``.
    """
    keep = list(keep or [])
    pieces = rows.select(*keep, *([F.col(country).alias("_country")] if country else []),
                         F.posexplode(split_pieces(text)).alias("pos", "piece"))
    cond = is_alphabetic("piece")
    if country:
        cond = cond & (F.col("_country").isNull() | (F.col("piece") != F.col("_country")))
    words = (pieces.where(cond)
             .select(*keep, F.col("pos").cast("int").alias("pos"),
                     F.lower("piece").alias("token")))
    stops = stop_word_set(stop_words)
    return words.join(stops, words["token"] == stops["word"], "left_anti")


def daily_counts(tokens: DataFrame, country: str = "country_id", date: str = "tweet_date",
                 min_count: int = 1) -> DataFrame:
    """Occurrences per (country, date, token), keeping ``n >= min_count``.

    A partial aggregate runs before the shuffle, so a country that holds a third of all
    posts sends at most one row per (date, token) from each task.
    """
    counts = (tokens.groupBy(F.col(country).alias("country"), F.col(date).alias("date"), "token")
              .agg(F.count(F.lit(1)).alias("n")))
    if min_count > 1:
        counts = counts.where(F.col("n") >= min_count)
    return counts


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int | None,
                rank_col: str = "rank") -> DataFrame:
    """1-based ``row_number`` per group in the given order, keeping ranks ``1..k``.

    With a ``k`` Spark plans a ``WindowGroupLimit`` on both sides of the shuffle, so each
    task forwards only its own top ``k`` per group even for a very large group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def top_k(totals: DataFrame, group: list[str], value: str, k: int,
          tie: str = "token") -> DataFrame:
    """Top ``k`` rows per group by ``value`` descending, ties by ``tie`` ascending."""
    return rank_within(totals, group, [F.desc(value), F.asc(tie)], k)


def ranked_token_list(counts: DataFrame, group: list[str], token: str = "token",
                      n: str = "n") -> DataFrame:
    """Collect (token, n) pairs per group ordered by n descending, then token."""
    return (counts.groupBy(*group)
            .agg(F.collect_list(F.struct(F.negative(F.col(n)).alias("neg"), F.col(token).alias("token")))
                 .alias("_pairs"))
            .withColumn("tokens", F.transform(
                F.array_sort("_pairs"),
                lambda p: F.struct(p["token"].alias("token"), F.negative(p["neg"]).alias("n"))))
            .drop("_pairs"))


def token_docs(counts: DataFrame) -> DataFrame:
    """Documents ``{country, date, tokens}`` with the date as ``yyyy-MM-dd`` text."""
    docs = ranked_token_list(counts, ["country", "date"])
    return docs.select("country", F.date_format("date", "yyyy-MM-dd").alias("date"), "tokens")


def doc_entries(docs: DataFrame) -> DataFrame:
    """One row per (document, token entry): country, date, token, n, idx (0-based)."""
    return docs.select("country", "date", F.posexplode("tokens").alias("idx", "e")).select(
        "country", "date", "idx", F.col("e.token").alias("token"), F.col("e.n").alias("n"))


def consolidate(entries: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Sum n per (country, token) over all given document entries."""
    group = group or ["country", "token"]
    return entries.groupBy(*group).agg(F.sum("n").cast("long").alias("total"))


def ordered_tokens(ranked: DataFrame, group: list[str], rank: str = "rank",
                   token: str = "token") -> DataFrame:
    """Gather at most ``k`` ranked tokens per group into an array in rank order."""
    return (ranked.groupBy(*group)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(token).alias("t"))))
                 .alias("_l"))
            .withColumn("tokens", F.transform("_l", lambda x: x["t"]))
            .drop("_l"))
