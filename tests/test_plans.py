"""Physical plans: no Python UDFs or cartesian products; date filters prune partitions."""

import os

import pytest
from pyspark.sql import functions as F

from trendlens.plans import jobs
from trendlens.session import materialize
from trendlens.sources.tables import read_table

PLANNED = ["pages_to_dashboard", "top_tokens_long", "tokenize_posts", "daily_token_counts",
           "rolling_trends", "country_mention_join", "search_filter", "latest_posts_per_country",
           "author_capped_trends", "distinct_author_trends", "token_bursts", "tfidf_country_terms",
           "token_cooccurrence", "post_volume_by_country_day", "cross_country_mentions",
           "tweets_duplicate_report", "validate_tweets", "approx_distinct_tokens", "sample_posts_per_country"]
SLOW_NODES = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in SLOW_NODES if n in plan], plan


def test_top_k_limits_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.top_tokens_long(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.daily_token_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "author_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_recent_posts_prune_date_partitions(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    wh = jobs.fresh_warehouse(spark, sf, "prune", ("tweets",))
    recent = wh.read("tweets").where(F.col("tweet_date") >= F.lit("2024-03-29").cast("date"))
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(tweet_date" in plan and "2024-03-29" in plan
    assert recent.count() == read_table(spark, sf, "tweets").where("tweet_date >= DATE'2024-03-29'").count()


def test_stored_results_leave_no_shuffle_files(spark):
    def shuffles():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {b for b in blocks.mkString(" ").split() if b.startswith("shuffle_")}

    before = shuffles()
    assert materialize(spark.range(1000).repartition(4, "id").groupBy("id").count()).count() == 1000
    # Counting the result makes at most one shuffle of its own, for the last sum.
    names = {b.split("_")[1] for b in shuffles() - before}
    assert len(names) <= 1
