"""Hand-worked cases: small posts built here, including odd rows.

All post texts, ids and names below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from trendlens import schemas
from trendlens.operators import tokens as TK
from trendlens.operators import trends as TR
from trendlens.plans import pipelines as PL
from trendlens.sources import search_pages as SP
from trendlens.stopwords import ENGLISH

RAW = [
    ("1", "u1", "Japan japan JAPAN Rain rain the #rain", "2022-07-17T01:00:00.000Z", "Japan"),
    ("2", "u2", "I'm sure I'm late, $tea tea", "2022-07-17T02:00:00.000Z", "Japan"),
    ("3", "u1", "rain rain rain sure would would", "2022-07-16T23:59:59.000Z", "Japan"),
    ("4", "u3", "old old", "2022-07-15T12:00:00.000Z", "Japan"),
    ("5", "u4", "Japan Japan café  café a1 a1 sol\n sol\n", "2022-07-17T09:00:00.000Z", "Brazil"),
    ("6", "u5", "lonely word", "2022-07-17T10:00:00.000Z", "Iceland"),
    ("7", "u4", "future future", "2022-07-18T00:00:00.000Z", "Brazil"),
]


def _stops(spark):
    return spark.createDataFrame([(w,) for w in ENGLISH], schemas.STOP_WORDS)


def _countries(spark):
    return spark.createDataFrame(
        [("JP", "Japan", 36.2, 138.25), ("BR", "Brazil", -14.235, -51.9253), ("IS", "Iceland", 64.96, -19.02)],
        "country_id string, country_name string, latitude double, longitude double",
    ).select("country_id", "country_name", F.col("latitude").cast("decimal(9,6)"),
             F.col("longitude").cast("decimal(9,6)"))


def _pages(spark, rows):
    """Land each post as its own page, searched for the post's country."""
    import json
    pages = []
    for i, (pid, author, text, created, country) in enumerate(rows):
        body = json.dumps({"data": [{"id": pid, "author_id": author, "text": text, "created_at": created,
                                     "lang": "en"}], "meta": {"result_count": 1}})
        pages.append((i, country, dt.datetime(2022, 7, 18, 12), body))
    return spark.createDataFrame(pages, schemas.SEARCH_PAGES)


def _tweets(spark, rows):
    pages = _pages(spark, rows)
    return PL.ingest_rows(pages)


def test_docs_golden(spark):
    tweets = _tweets(spark, RAW)
    docs = PL.token_docs_from_posts(tweets, _stops(spark), since="2022-07-16")
    got = {(r.country, r.date): [(e.token, e.n) for e in r.tokens] for r in docs.collect()}
    assert got == {
        ("Brazil", "2022-07-17"): [("café", 2), ("japan", 2)],
        ("Brazil", "2022-07-18"): [("future", 2)],
        ("Japan", "2022-07-16"): [("rain", 3), ("would", 2)],
        ("Japan", "2022-07-17"): [("im", 2), ("japan", 2), ("rain", 2), ("tea", 2)],
    }
    # Posts have only a lower bound: the 07-18 post stays above; with no bound 07-15 joins.
    every = PL.token_docs_from_posts(tweets, _stops(spark), since=None)
    assert {(r.country, r.date) for r in every.collect()} == set(got) | {("Japan", "2022-07-15")}


def test_dashboard_golden(spark):
    tweets = _tweets(spark, RAW)
    docs = PL.with_doc_ids(PL.token_docs_from_posts(tweets, _stops(spark), since="2022-07-16"))
    rows = TR.dashboard_from_docs(docs, _countries(spark), "2022-07-17").collect()
    assert {(r.Country, r.Tokens) for r in rows} == {
        ("Brazil", "{café, japan}"), ("Japan", "{rain, im, japan, tea, would}")}
    brazil = [r for r in rows if r.Country == "Brazil"][0]
    assert brazil.Latitude == -14.235 and brazil.Longitude == -51.9253


def test_flagship_equals_pipeline(spark):
    pages = _pages(spark, RAW)
    rows = PL.trending_from_pages(pages, _countries(spark), _stops(spark), "2022-07-17").collect()
    assert {(r.Country, r.Tokens) for r in rows} == {
        ("Brazil", "{café, japan}"), ("Japan", "{rain, im, japan, tea, would}")}


def test_tokenize_rules(spark):
    rows = [("a", "u", "Name name NAME Name's #Name Name, late, a1 word\n x y İstanbul ΟΔΟΣ  two", None, "Name")]
    df = spark.createDataFrame(rows, schemas.TWEETS)
    got = [r.token for r in TK.tokenize(df, _stops(spark), keep=["tweet_id"]).orderBy("pos").collect()]
    # 'Name' (exact country) drops; NAME and name stay; punctuation, digits, line breaks and
    # no-break spaces remove the whole piece; İ keeps its dot, a final capital sigma is final.
    assert got == ["name", "name", "i̇stanbul", "οδος", "two"]


def test_null_country_removes_nothing(spark):
    df = spark.createDataFrame([("a", "u", "Rain rain", None, None)], schemas.TWEETS)
    assert [r.token for r in TK.tokenize(df, _stops(spark), keep=[]).collect()] == ["rain", "rain"]


def test_top_ten_breaks_ties_by_code_point(spark):
    words = [chr(ord("a") + i) * 3 for i in range(12)][::-1] + ["Zed".lower()]
    rows = [("c", "2024-03-30", [{"token": w, "n": 2} for w in words])]
    docs = spark.createDataFrame(rows, schemas.TOKEN_DOCS)
    top = TR.top_tokens_long(docs, "2024-03-30").orderBy("rank").collect()
    assert [r.token for r in top] == sorted(words)[:10]


def test_page_without_data_and_bad_json(spark):
    pages = spark.createDataFrame([
        (1, "Japan", dt.datetime(2024, 3, 1), '{"meta":{"result_count":0}}'),
        (2, "Japan", dt.datetime(2024, 3, 1), '{"data":[{"id":"9","te'),
        (3, "Japan", dt.datetime(2024, 3, 1),
         '{"data":[{"id":"5","author_id":"u","created_at":"2024-13-01T00:00:00.000Z","text":"x"},'
         '{"author_id":"u","text":"y","created_at":"2024-03-01T00:00:00.000Z"}]}'),
    ], schemas.SEARCH_PAGES)
    assert SP.scan(pages).count() == 2
    q = {(r.page_id, r.pos, r.reason) for r in SP.quarantine(pages).collect()}
    assert q == {(2, None, "bad_json"), (3, 0, "bad_created_at"), (3, 1, "missing_id")}
