"""Round trips and exact checks of jobs that have no DuckDB statement."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from trendlens import schemas
from trendlens.plans import jobs, pipelines
from trendlens.plans.warehouse import Warehouse
from trendlens.session import new_run_dir
from trendlens.sources.tables import read_table
from trendlens.sources.token_docs import read_token_docs_json, token_docs_json_lines


def _bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_jdbc_round_trip_keeps_every_row(spark, sf):
    back = jobs.jdbc_tweets_roundtrip(spark, sf)
    assert back.rdd.getNumPartitions() > 1
    assert _bag(back.collect()) == _bag(read_table(spark, sf, "tweets").collect())


def test_json_lines_round_trip(spark, sf):
    docs = read_table(spark, sf, "token_counts")
    folder = new_run_dir(spark, "json-test")
    token_docs_json_lines(docs).write.text(folder)
    back = read_token_docs_json(spark, folder)
    assert _bag(back.collect()) == _bag(docs.drop("inserted_at").collect())


def test_json_bad_line_fails_naming_it(spark, tmp_path):
    path = tmp_path / "docs.json"
    path.write_text('{"_id":{"$oid":"a"},"country":"X","date":"2024-03-01","tokens":[["a",2]]}\n'
                    '{"_id":{"$oid":"b"},"country":"X","da\n')
    with pytest.raises(Exception, match="da"):
        read_token_docs_json(spark, str(path)).collect()


def test_countries_csv_load_and_rejects(spark, sf, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("AA,1.5,2.25,Alpha  \nBB,-3.000001,4,Beta\r\n")
    wh = Warehouse(spark, new_run_dir(spark, "csv-test"))
    rows = sorted(tuple(r) for r in pipelines.init_warehouse_from_csv(wh, str(good)).collect())
    assert [(r[0], r[1], float(r[2]), float(r[3])) for r in rows] == [
        ("AA", "Alpha", 1.5, 2.25), ("BB", "Beta", -3.000001, 4.0)]
    for text, reason in [("AA,1,2,Alpha\nAA,3,4,Beta\n", "repeated"), ("AAA,1,2,Alpha\n", "over 2"),
                         ("AA,x,2,Alpha\n", "non-numeric"), ("AA,x1.5,2,Alpha\n", "non-numeric"),
                         (",1,2,Alpha\n", "empty country_id")]:
        bad = tmp_path / "bad.csv"
        bad.write_text(text)
        with pytest.raises(Exception, match=reason):
            pipelines.init_warehouse_from_csv(wh, str(bad))
    # A rejected file leaves the loaded table as it was.
    assert wh.read("countries").count() == 2
    # An empty coordinate loads as NULL.
    empty = tmp_path / "empty.csv"
    empty.write_text("CC,,5.5,Gamma\n")
    row = pipelines.init_warehouse_from_csv(wh, str(empty)).first()
    assert row.latitude is None and float(row.longitude) == 5.5


def test_upsert_is_idempotent(spark, sf):
    wh = jobs.fresh_warehouse(spark, sf, "idem", ("tweets",))
    pages = read_table(spark, sf, "search_pages")
    once = _bag(pipelines.ingest_posts_upsert(wh, pages).collect())
    twice = _bag(pipelines.ingest_posts_upsert(wh, pages).collect())
    assert once == twice


def test_daily_refresh_from_empty_equals_flagship_and_reruns(spark, sf):
    pages = read_table(spark, sf, "search_pages")
    countries = read_table(spark, sf, "countries")
    stops = read_table(spark, sf, "stop_words")
    wh = jobs.fresh_warehouse(spark, sf, "empty")
    first = _bag(pipelines.daily_refresh(wh, pages, countries, stops, "2024-03-30").collect())
    assert first == _bag(jobs.pages_to_dashboard(spark, sf, "2024-03-30").collect())
    tweets = _bag(wh.read("tweets").collect())
    again = _bag(pipelines.daily_refresh(wh, pages, countries, stops, "2024-03-30").collect())
    assert again == first and _bag(wh.read("tweets").collect()) == tweets


class Stopped(Exception):
    """Stands for a job that is ended from outside."""


def _stop_at(monkeypatch, step, table):
    """End the next job when it comes to ``step`` of replacing ``table``."""
    def stop_in(method, when):
        original = getattr(Warehouse, method)

        def run(self, *args):
            if args[0] == table and when(args):
                raise Stopped
            return original(self, *args)
        monkeypatch.setattr(Warehouse, method, run)

    if step == "staged":
        stop_in("_record", lambda args: not args[3])
    elif step == "recorded":
        stop_in("_apply", lambda args: True)
    elif step == "half applied":
        original = Warehouse._apply

        def half(self, name, staged, dates):
            if name != table:
                return original(self, name, staged, dates)
            # Part of the rows are in place, and emptied partitions are still there.
            rows = self.spark.table(self.name(staged))
            original_mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static" if dates is None else "dynamic")
            self._ordered(name, rows.limit(rows.count() // 2)).write.insertInto(self.name(name), overwrite=True)
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", original_mode)
            raise Stopped
        monkeypatch.setattr(Warehouse, "_apply", half)
    else:
        stop_in("_record", lambda args: args[3])


@pytest.fixture(scope="module")
def uninterrupted(spark, data_root):
    """The dashboard and tables after a run that nothing has stopped."""
    sf = f"{data_root}/sf0.001"
    inputs = [read_table(spark, sf, name) for name in ("search_pages", "countries", "stop_words")]
    wh = jobs.fresh_warehouse(spark, sf, "straight", ("tweets", "token_counts"))
    rows = _bag(pipelines.daily_refresh(wh, *inputs, "2024-03-30").collect())
    return rows, {name: _bag(wh.read(name).collect()) for name in ("tweets", "token_counts")}


def test_daily_refresh_takes_pages_that_land_later(spark, data_root):
    sf = f"{data_root}/sf0.001"
    pages, countries, stops = [read_table(spark, sf, name) for name in ("search_pages", "countries", "stop_words")]
    once, twice = jobs.fresh_warehouse(spark, sf, "once"), jobs.fresh_warehouse(spark, sf, "twice")
    expect = _bag(pipelines.daily_refresh(once, pages, countries, stops, "2024-03-30").collect())
    pipelines.daily_refresh(twice, pages.where("page_id % 2 = 0"), countries, stops, "2024-03-30")
    assert _bag(pipelines.daily_refresh(twice, pages, countries, stops, "2024-03-30").collect()) == expect
    assert _bag(twice.read("tweets").collect()) == _bag(once.read("tweets").collect())


def test_emptied_date_is_dropped_after_a_stop(spark, monkeypatch):
    # Made-up post that a later page moves from one date to another.
    row = "tweet_id string, author_id string, tweet string, country_id string, tweet_date string"
    def posts(date):
        return spark.createDataFrame([("1", "a", "hi", "JP", date)], row).withColumn("tweet_date", F.to_date("tweet_date"))
    wh = Warehouse(spark, new_run_dir(spark, "moved"))
    wh.append("tweets", posts("2024-03-01"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        def stop(self, table, value):
            raise Stopped
        patch.setattr(Warehouse, "drop_partition", stop)
        pipelines._merge(wh, posts("2024-03-02"), ["tweet_id", "country_id"])
    assert wh.read("tweets").count() == 2
    wh = Warehouse(spark, wh.root)
    pipelines._merge(wh, posts("2024-03-02"), ["tweet_id", "country_id"])
    assert [str(r.tweet_date) for r in wh.read("tweets").collect()] == ["2024-03-02"]


def test_approx_within_bounds(spark, sf):
    con = duckdb.connect()
    exact_authors = dict(((c, d), n) for c, d, n in con.execute(
        f"SELECT country_id, tweet_date, count(DISTINCT author_id) FROM '{sf}/tweets.parquet' "
        "WHERE country_id IS NOT NULL AND tweet_date IS NOT NULL GROUP BY ALL").fetchall())
    got = {(r.country, r.date): r.approx_authors for r in jobs.approx_distinct_authors(spark, sf).collect()}
    assert set(got) == set(exact_authors)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact_authors.items())
    exact_tokens = {(r.country, r.date): r.n for r in jobs.daily_token_counts(spark, sf)
                     .groupBy("country", "date").agg(F.count("*").alias("n")).collect()}
    got_tokens = {(r.country, r.date): r.approx_distinct for r in jobs.approx_distinct_tokens(spark, sf).collect()}
    assert set(got_tokens) == set(exact_tokens)
    assert all(abs(got_tokens[k] - v) <= 0.05 * v for k, v in exact_tokens.items())
    lens = {}
    for c, n in con.execute(f"SELECT country_id, length(tweet) FROM '{sf}/tweets.parquet' "
                            "WHERE country_id IS NOT NULL").fetchall():
        lens.setdefault(c, []).append(n)
    for r in jobs.approx_text_length_quantiles(spark, sf).collect():
        values = sorted(lens[r.country])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_sample_is_uniform_size_and_real(spark, sf):
    tweets = read_table(spark, sf, "tweets")
    sample = jobs.sample_posts_per_country(spark, sf)
    per = {r.country: r.n for r in tweets.where("country_id IS NOT NULL").groupBy(
        F.col("country_id").alias("country")).agg(F.countDistinct("tweet_id").alias("n")).collect()}
    got = {r.country: r.c for r in sample.groupBy("country").agg(F.count("*").alias("c")).collect()}
    assert got == {c: min(100, n) for c, n in per.items()}
    assert sample.distinct().count() == sample.count()
    assert sample.join(tweets.select(F.col("country_id").alias("country"), "tweet_id"),
                       ["country", "tweet_id"], "left_anti").count() == 0
    assert sorted(sample.collect()) == sorted(jobs.sample_posts_per_country(spark, sf).collect())


def test_dashboard_csv_is_one_file(spark, sf, tmp_path):
    from trendlens.operators import trends
    from trendlens.sources.sinks import write_dashboard_csv
    rows = trends.dashboard_from_docs(read_table(spark, sf, "token_counts"),
                                      read_table(spark, sf, "countries"), "2024-03-30")
    folder = tmp_path / "dash"
    path = write_dashboard_csv(rows, str(folder))
    csvs = [p for p in os.listdir(folder) if not p.startswith((".", "_"))]
    assert csvs == ["country_tokens.csv"] and path.endswith("country_tokens.csv")
    lines = (folder / "country_tokens.csv").read_text(encoding="utf-8").split("\n")
    assert lines[0] == ",Country,Latitude,Longitude,Tokens" and lines[-1] == ""
    body = lines[1:-1]
    assert [line.split(",")[0] for line in body] == [str(i) for i in range(len(body))]
    countries = [line.split(",")[1] for line in body]
    assert countries == sorted(countries) and len(body) == rows.count()
    # Written again, the folder still holds exactly one CSV file.
    write_dashboard_csv(rows, str(folder))
    assert [p for p in os.listdir(folder) if not p.startswith((".", "_"))] == ["country_tokens.csv"]


def test_landed_json_files_read_as_pages(spark, tmp_path):
    from trendlens.sources.search_pages import read_landed_json, scan
    # Made-up responses of the search service, one file per response.
    (tmp_path / "country=Japan").mkdir()
    (tmp_path / "country=Brazil").mkdir()
    (tmp_path / "country=Japan" / "a.json").write_text(
        '{"data":[{"id":"1","author_id":"u","text":"rain rain","created_at":"2024-03-01T00:00:00.000Z",'
        '"lang":"en"}],"meta":{"result_count":1}}')
    (tmp_path / "country=Japan" / "b.json").write_text('{"meta":{"result_count":0}}')
    (tmp_path / "country=Brazil" / "c.json").write_text('{"data":[{"id":"2","te')
    pages = read_landed_json(spark, str(tmp_path))
    rows = pages.collect()
    assert sorted(r.query_country for r in rows) == ["Brazil", "Japan", "Japan"]
    assert len({r.page_id for r in rows}) == 3 and all(r.fetched_at is not None for r in rows)
    posts = scan(pages).collect()
    assert [(p.query_country, p.id, p.text) for p in posts] == [("Japan", "1", "rain rain")]


def test_pages_are_stored_or_rejected_but_not_both(spark):
    # Made-up bodies: a good one, one with text after its end, one cut off, one with a number for a text.
    post = '{"id":"1","author_id":"2","text":"hi","created_at":"2024-03-05T10:11:12.000Z"}'
    bodies = ['{"data":[%s]}' % post, '{"data":[%s]} trailing' % post, '{"data":[%s' % post,
              '{"data":[%s],"meta":7}' % post, '{"data":[%s]}]' % post, None]
    pages = spark.createDataFrame([(i, "A", b) for i, b in enumerate(bodies)], "page_id long, query_country string, body string") \
        .selectExpr("*", "timestamp_ntz'2024-03-06' AS fetched_at")
    from trendlens.sources import search_pages
    stored = {r.page_id for r in search_pages.scan(pages).collect()}
    rejected = {r.page_id for r in search_pages.parse_pages(pages).where("bad_json").collect()}
    assert (stored, rejected) == ({0, 3}, {1, 2, 4, 5})


def test_runs_share_a_standing_warehouse(spark, data_root):
    sf, root = f"{data_root}/sf0.001", new_run_dir(spark, "standing")
    merged = _bag(jobs.ingest_posts_upsert(spark, sf, warehouse=root).collect())
    jobs.build_token_docs(spark, sf, "2024-03-30", warehouse=root)
    wh = Warehouse(spark, root)
    assert _bag(wh.read("tweets").collect()) == merged
    shown = _bag(jobs.build_dashboard(spark, sf, "2024-03-30", warehouse=root).collect())
    assert shown == _bag(jobs.daily_refresh(spark, sf, "2024-03-30").collect())


def test_first_load_survives_a_stop(spark, data_root, monkeypatch):
    sf, root = f"{data_root}/sf0.001", new_run_dir(spark, "first-load")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_at(patch, "recorded", "users")
        jobs.fresh_warehouse(spark, sf, "load", ("users",), root)
    wh = jobs.fresh_warehouse(spark, sf, "load", ("users",), root)
    assert _bag(wh.read("users").collect()) == _bag(read_table(spark, sf, "users").collect())


def test_posts_are_stored_in_little_space(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "small"))
    posts = spark.createDataFrame([("1", "2", "made up for the test", dt.date(2024, 3, 1), "X")], schemas.TWEETS)
    wh.append("tweets", posts)
    wh.stage(posts, "copy")
    files = [f.name for f in (tmp_path / "small").rglob("*.parquet") if f.is_file()]
    assert len(files) >= 2 and all(".zstd." in name for name in files)
