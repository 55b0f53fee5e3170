"""The streaming ingest gives the same tables when stopped and restarted mid-way."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import norm
from trendlens.plans import jobs
from trendlens.session import new_run_dir
from trendlens.sources.tables import read_table
from trendlens.streaming.pages import PageStream


def _bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _land(spark, pages, folder, days):
    """Land the pages of the given fetch days as one file per day, oldest first."""
    for d in days:
        (pages.where(F.to_date("fetched_at") == F.lit(d)).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"day={d}")))


def test_restart_matches_single_run(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    pages = read_table(spark, sf, "search_pages")
    stops = read_table(spark, sf, "stop_words")
    days = sorted(r[0].isoformat() for r in pages.select(F.to_date("fetched_at")).distinct().collect())
    half = len(days) // 2

    single = PageStream(spark, new_run_dir(spark, "single"), stops)
    single.run_to_end(sf, file_glob="search_pages*.parquet")

    landing = new_run_dir(spark, "landing")
    stream = PageStream(spark, new_run_dir(spark, "restart"), stops)
    _land(spark, pages, landing, days[:half])
    stream.run_to_end(landing + "/*", max_files_per_trigger=2)
    _land(spark, pages, landing, days[half:])
    # A new run of the same stream resumes from its checkpoint.
    PageStream(spark, stream.root, stops).run_to_end(landing + "/*", max_files_per_trigger=3)

    assert _bag(stream.stored_posts()) == _bag(single.stored_posts())
    assert _bag(stream.counts()) == _bag(single.counts())
    assert _bag(stream.documents()) == _bag(single.documents())
    assert _bag(stream.windows()) == _bag(single.windows())
    assert _bag(stream.quarantined()) == _bag(single.quarantined())


def test_registered_stream_reads_a_folder_of_files(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/search_pages.parquet").repartition(3).write.parquet(str(tmp_path / "search_pages.parquet"))
    spark.read.parquet(f"{source}/stop_words.parquet").write.parquet(str(tmp_path / "stop_words.parquet"))
    keys = lambda folder: sorted((r.tweet_id, r.country_id) for r in jobs.streaming_ingest_posts(spark, folder).collect())
    assert keys(str(tmp_path)) == keys(source) != []


def test_stream_writes_only_what_is_asked_for(spark, data_root):
    source = f"{data_root}/sf0.001"
    stops = read_table(spark, source, "stop_words")
    written = {}
    for result in ("quarantine", "posts", "counts", "docs", "windows"):
        stream = PageStream(spark, new_run_dir(spark, result), stops, results=[result])
        stream.run_to_end(f"{source}/search_pages.parquet*")
        written[result] = {name for name in os.listdir(stream.root) if not name.startswith("_")}
    assert written == {
        "quarantine": {"quarantine"},
        "posts": {"posts"},
        "counts": {"posts", "count_deltas"},
        "docs": {"posts", "count_deltas", "docs"},
        "windows": {"posts", "count_deltas", "windows"},
    }


def test_refresh_reads_the_counts_of_its_dates_only(spark, data_root):
    source = f"{data_root}/sf0.001"
    stream = PageStream(spark, new_run_dir(spark, "pruned"), read_table(spark, source, "stop_words"), results=["counts"])
    stream.run_to_end(f"{source}/search_pages.parquet*")
    dates = sorted(r.date for r in stream.deltas().select("date").distinct().collect())
    assert len(dates) > 1
    plan = stream.counts().where(F.col("date").isin(dates[:1]))._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "date" in filters
