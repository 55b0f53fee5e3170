"""Approximate and sampled summaries that stay cheap over the full history.

* distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), merged map-side;
  their list mode keeps small groups exact, where a register collision would otherwise
  cost a whole unit of a tiny count;
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* heavy hitters use the exact partial/final hash aggregate, whose per-task memory is
  bounded by spilling, so the estimate carries no error;
* samples rank rows by a seeded hash, which is uniform and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import code_points
from trendlens.operators.tokens import rank_within

# log2 of the HLL sketch size: about 0.8% relative standard error, 16 KiB per sketch.
DISTINCT_LG_K = 14
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: list[str], value: str, name: str,
                    lg_k: int = DISTINCT_LG_K) -> DataFrame:
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return df.groupBy(*group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def approx_length_quantiles(tweets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = tweets.where(F.col("country_id").isNotNull()).select(
        F.col("country_id").alias("country"), code_points("tweet").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("country").agg(q.alias("_q")).select(
        "country", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_tokens(tokens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest words per country: country, rank, token, est_total."""
    totals = tokens.groupBy(F.col("country_id").alias("country"), "token").agg(
        F.count(F.lit(1)).cast("double").alias("est_total"))
    ranked = rank_within(totals, ["country"], [F.desc("est_total"), F.asc("token")], k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "token", "est_total")


def sample_per_group(df: DataFrame, group: str, item: str, k: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``k`` distinct items per group, chosen uniformly at random without replacement.

    Each distinct item gets a seeded 64-bit hash; the ``k`` smallest per group form the
    sample. Ranking keeps only ``k`` rows per group in each task before the shuffle.
    """
    items = df.where(F.col(group).isNotNull()).select(group, item).distinct()
    keyed = items.withColumn("_h", F.xxhash64(F.lit(seed), F.col(group), F.col(item)))
    ranked = rank_within(keyed, [group], [F.asc("_h"), F.asc(item)], k)
    return ranked.select(group, item)
