"""Late posts, erased accounts and replayed days: stops, repeats and what else changes."""

import json
import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from trendlens.plans import jobs, pipelines, upkeep
from trendlens.plans.warehouse import Warehouse
from trendlens.session import new_run_dir
from trendlens.sources.search_pages import next_searches, without_authors
from trendlens.sources.tables import read_table


def _bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _stores(wh):
    return _bag(wh.read("tweets")), _bag(wh.read("token_counts").select("country", "date", "tokens"))


class Stopped(Exception):
    """Stands for a job that is ended from outside."""


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def inputs(spark, sf):
    return read_table(spark, sf, "search_pages"), read_table(spark, sf, "stop_words")


@pytest.fixture(scope="module")
def replayed(spark, inputs):
    wh = Warehouse(spark, new_run_dir(spark, "replay-once"))
    return _bag(upkeep.replay_daily_runs(wh, *inputs)), _stores(wh)


def test_replay_in_parts_and_after_a_stop(spark, inputs, replayed, monkeypatch):
    pages, stops = inputs
    wh = Warehouse(spark, new_run_dir(spark, "replay-parts"))
    upkeep.replay_daily_runs(wh, pages.where("fetched_at < '2024-03-11'"), stops)
    for method in ("_note_runs", "_finish_replay"):  # before and after the point from which only the merge is left
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            original, calls = getattr(upkeep, method), []

            def stop(*args, original=original, calls=calls):
                calls.append(1)
                if len(calls) == (1 if original.__name__ == "_note_runs" else 2):
                    raise Stopped
                return original(*args)
            patch.setattr(upkeep, method, stop)
            upkeep.replay_daily_runs(wh, pages, stops)
    wh = Warehouse(spark, wh.root)
    assert _bag(upkeep.replay_daily_runs(wh, pages, stops)) == replayed[0]
    assert _stores(wh) == replayed[1]


def test_replay_equals_running_each_day(spark, inputs):
    pages, stops = inputs
    few = pages.where("fetched_at < '2024-03-05'")
    wh, daily = (Warehouse(spark, new_run_dir(spark, name)) for name in ("replay-few", "daily"))
    got = _bag(upkeep.replay_daily_runs(wh, few, stops))
    want = Counter()
    for day in sorted(r[0] for r in few.select(F.to_date("fetched_at")).distinct().collect()):
        pipelines.ingest_posts_upsert(daily, few.where(F.to_date("fetched_at") == F.lit(day)))
        pipelines.build_token_docs(daily, stops, day)
        want += _bag(upkeep.TK.top_k(daily.read("token_counts").where(F.col("date").isin(str(day), str(day - upkeep._dt.timedelta(days=1))))
                                     .select("country", F.explode("tokens").alias("t")).groupBy("country", "t.token").agg(F.sum("t.n").alias("total")),
                                     ["country"], "total", 10).select(F.lit(day), "country", "rank", "token", "total"))
    assert got == want and got and _stores(wh) == _stores(daily)


def test_late_posts_after_a_stop(spark, sf, inputs, monkeypatch):
    want = _bag(jobs.recount_late_posts(spark, sf))
    wh = jobs.fresh_warehouse(spark, sf, "late-stop", ("tweets", "token_counts"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        def stop(*args):
            raise Stopped
        patch.setattr(upkeep, "recount_noted", stop)  # the posts are merged, the documents are not recounted
        upkeep.recount_late_posts(wh, *inputs)
    wh = Warehouse(spark, wh.root)
    assert _bag(upkeep.recount_late_posts(wh, *inputs)) == want
    assert _bag(upkeep.recount_late_posts(wh, *inputs)) == want


def test_erased_accounts_are_gone_everywhere(spark, sf, inputs, monkeypatch):
    _, stops = inputs
    ids = ["1000"] + [r[0] for r in read_table(spark, sf, "tweets").select("author_id").distinct().orderBy("author_id").limit(3).collect()]
    wh = jobs.fresh_warehouse(spark, sf, "erase-stop", ("tweets", "token_counts", "users", "search_pages"))
    before = {t: _bag(wh.read(t)) for t in ("tweets", "users", "search_pages")}
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        def stop(self, table, *args):
            raise Stopped
        patch.setattr(Warehouse, "replace_all", stop)  # the posts are gone, the users are not
        upkeep.erase_authors(wh, ids, stops)
    wh = Warehouse(spark, wh.root)
    docs = _bag(upkeep.erase_authors(wh, ids, stops))
    assert docs == _bag(jobs.erase_authors(spark, sf, ids)) == _bag(upkeep.erase_authors(wh, ids, stops))
    assert _bag(wh.read("tweets")) == Counter({r: n for r, n in before["tweets"].items() if r[1] not in ids})
    assert _bag(wh.read("users")) == Counter({r: n for r, n in before["users"].items() if r[0] not in ids})
    left = {r.page_id: r.body for r in wh.read("search_pages").collect()}
    assert len(left) == sum(before["search_pages"].values())
    for page_id, _, _, body in before["search_pages"]:
        try:
            old = json.loads(body)
        except ValueError:
            assert left[page_id] == ("" if any(f'"{i}"' in body or body.endswith(f'"{i}') for i in ids) else body)
            continue
        if "data" in old:
            old["data"] = [p for p in old["data"] if p.get("author_id") not in ids]
        if "users" in old.get("includes", {}):
            old["includes"]["users"] = [u for u in old["includes"]["users"] if u["id"] not in ids]
        # A field that is null may also be left out.
        clean = lambda x: {k: clean(v) for k, v in x.items() if v is not None} if isinstance(x, dict) else [clean(v) for v in x] if isinstance(x, list) else x
        assert clean(json.loads(left[page_id])) == clean(old)


def test_pages_of_unusual_form_lose_only_the_account(spark):
    # Made-up bodies.
    bodies = ['{"data":[{"id":"1","author_id":"7"},{"id":"2","author_id":"8","n":1.5}],"meta":{"next_token":"t"}}',
              '{"data":null,"x":"7"}', '{"includes":{"users":[{"id":"7"}],"media":[1]}}', '{"data":[{"id":"7', "{}", None]
    pages = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "page_id long, body string")
    got = {r.page_id: r.body for r in without_authors(pages, ["7"]).collect()}
    assert json.loads(got[0]) == {"data": [{"id": "2", "author_id": "8", "n": 1.5}], "meta": {"next_token": "t"}}
    assert json.loads(got[1])["x"] == "7" and json.loads(got[2]) == {"includes": {"users": [], "media": [1]}}
    assert (got[3], got[4], got[5]) == ("", "{}", None)


def test_next_searches_take_the_greatest_number_and_the_latest_page(spark):
    # Made-up pages.
    rows = [("A", 1, "2024-03-01", '{"data":[{"id":"9"},{"id":"0010"},{"id":"x1"}],"meta":{"next_token":"old"}}'),
            ("A", 2, "2024-03-02", '{"data":[{"id":"3"}],"meta":{}}'), ("A", 3, "2024-03-03", '{"data":[{"id":"99"}'), ("a", 4, "2024-03-01", "{}")]
    pages = spark.createDataFrame(rows, "query_country string, page_id long, fetched_at string, body string").withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    countries = spark.createDataFrame([("A",), ("A",), ("B",)], "country_name string")
    assert {tuple(r) for r in next_searches(countries, pages).collect()} == {
        ("A", "A has:hashtags -is:retweet lang:en", "10", None), ("B", "B has:hashtags -is:retweet lang:en", None, None)}


REOPEN = """
import sys
from pyspark.sql import SparkSession
from trendlens.plans.warehouse import Warehouse
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.warehouse.dir", sys.argv[1] + "-spark").getOrCreate())
wh = Warehouse(spark, sys.argv[1])
wh.recover("users")
print("rows", wh.read("users").count(), wh.read("users").where("user_name = 'new'").count())
wh.reset_tables()
print("reset", wh.read("users").count())
"""


def test_a_new_process_finds_the_tables_and_finishes_a_stopped_replacement(spark, sf, monkeypatch):
    wh = jobs.fresh_warehouse(spark, sf, "other-process", ("users",))
    n = wh.read("users").count()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        def stop(*args):
            raise Stopped
        patch.setattr(Warehouse, "_apply", stop)
        wh.replace_all("users", lambda: wh.read("users").withColumn("user_name", F.lit("new")), "renamed")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "PYSPARK_DRIVER"))} | {"PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", REOPEN, wh.root.removeprefix("file:")], env=env, capture_output=True, text=True, timeout=300)
    assert f"rows {n} {n}" in run.stdout and "reset 0" in run.stdout, run.stderr[-2000:]
