"""Dashboard ranking: recent documents, totals per country, top ten, coordinates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import format_tokens
from trendlens.operators.geo import geo_join
from trendlens.operators.tokens import consolidate, doc_entries, ordered_tokens, top_k
from trendlens.session import as_date


def window_dates(as_of, days: int) -> list[str]:
    """The ``days`` dates ending at ``as_of`` as ``yyyy-MM-dd`` text, newest first."""
    end = as_date(as_of)
    return [(end - _dt.timedelta(days=i)).isoformat() for i in range(days)]


def recent_token_docs(docs: DataFrame, as_of, days: int = 2) -> DataFrame:
    """Documents whose date text is one of the ``days`` dates ending at ``as_of``.

    The test is on the stored text, so ``None`` and other bad dates never match, and on a
    date-partitioned store it prunes partitions.
    """
    return docs.where(F.col("date").isin(window_dates(as_of, days)))


def with_country(docs: DataFrame) -> DataFrame:
    """Documents that name a country; the others go to quarantine."""
    return docs.where(F.col("country").isNotNull())


def top_tokens_long(docs: DataFrame, as_of, days: int = 2, k: int = 10) -> DataFrame:
    """Per country the ``k`` highest two-day totals: country, rank, token, total."""
    recent = with_country(recent_token_docs(docs, as_of, days))
    totals = consolidate(doc_entries(recent))
    return top_k(totals, ["country"], "total", k).select(
        "country", F.col("rank").cast("int").alias("rank"), "token", "total")


def dashboard_rows(top_long: DataFrame, countries: DataFrame) -> DataFrame:
    """Format the ranked tokens as ``{a, b}`` and attach coordinates by country name."""
    lists = ordered_tokens(top_long, ["country"])
    rows = lists.select("country", format_tokens("tokens").alias("Tokens"))
    located = geo_join(rows, countries, "country")
    return located.select(F.col("country").alias("Country"), "Latitude", "Longitude", "Tokens")


def dashboard_from_docs(docs: DataFrame, countries: DataFrame, as_of, days: int = 2,
                        k: int = 10) -> DataFrame:
    """Dashboard rows from stored word documents (all documents of the window count)."""
    return dashboard_rows(top_tokens_long(docs, as_of, days, k), countries)


def trend_episodes(rolling: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a word stands in its country's top list.

    ``rolling`` has (as_of, country, rank, token, total), one row per day and rank. Within a run
    the day minus its number in the word's own order stays the same, which names the run.
    """
    order = Window.partitionBy("country", "token").orderBy("as_of")
    runs = rolling.withColumn("_run", F.date_sub("as_of", F.row_number().over(order)))
    # The greatest total comes with its earliest day: the smallest pair of (-total, day).
    peak = F.min(F.struct((-F.col("total")).alias("less"), "as_of"))
    return runs.groupBy("country", "token", "_run").agg(
        F.min("as_of").alias("first_date"), F.max("as_of").alias("last_date"), F.count(F.lit(1)).alias("n_days"),
        F.min("rank").alias("best_rank"), F.max("total").alias("peak_total"), peak["as_of"].alias("peak_date")).drop("_run")
