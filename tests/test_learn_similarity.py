"""Near-duplicates against brute force; learning jobs against direct computations.

Post texts and ids here are made up for the tests.
"""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.operators import learn
from trendlens.operators.learn import forecast_next_day, naive_bayes_predict, naive_bayes_train
from trendlens.plans import jobs

WORDS = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(10) for j in range(10)]


def test_forecast_is_least_squares(spark):
    end = dt.date(2024, 3, 30)
    hist = {end - dt.timedelta(days=i): n for i, n in enumerate([9, 7, 0, 5, 4, 0, 2, 1])}
    daily = spark.createDataFrame([("X", d, "rain", n) for d, n in hist.items() if n],
                                  "country string, date date, token string, n long")
    targets = spark.createDataFrame([("X", "rain")], "country string, token string")
    # With a very long half-life all days weigh the same.
    for days, half_life in [(14, 1e12), (14, 7.0), (300, 7.0)]:
        r = forecast_next_day(daily, targets, end, end - dt.timedelta(days=days - 1), half_life).first()
        t = np.arange(days)
        y = np.array([hist.get(end - dt.timedelta(days=days - 1 - i), 0) for i in range(days)], dtype=float)
        slope, intercept = np.polyfit(t, y, 1, w=np.sqrt(0.5 ** ((days - 1 - t) / half_life)))
        assert abs(r.slope - slope) < 1e-7 and abs(r.forecast - max(0.0, intercept + slope * days)) < 1e-7
    one = forecast_next_day(daily, targets, end, end).first()
    assert (one.slope, one.forecast) == (0.0, 9.0)
    assert r.today == 9


def test_topics_and_vectors_cover_the_posts(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    topics = jobs.topic_clusters(spark, sf, k=4)
    tweets = jobs.read_table(spark, sf, "tweets")
    texts = tweets.groupBy("tweet_id").agg(F.max("tweet").alias("tweet"), F.min("country_id").alias("country_id"))
    stops = jobs.read_table(spark, sf, "stop_words")
    posts = jobs.TK.tokenize(texts, stops, keep=["tweet_id"]).select("tweet_id").distinct().count()
    assert topics.agg(F.sum("n_posts")).first()[0] == posts
    assert topics.where(F.col("top_words").isNull()).count() == 0
    vectors = jobs.token_embeddings(spark, sf)
    assert vectors.where(F.size("vector") != 32).count() == 0
    # Every word has a vector, rare ones too.
    words = jobs.TK.tokenize(tweets, stops, keep=[])
    assert {(r.token, r.total) for r in vectors.collect()} == {tuple(r) for r in words.groupBy("token").count().collect()}


def test_topics_take_no_pass_to_choose_a_solver(spark, monkeypatch):
    from pyspark.ml.clustering import KMeans
    solvers, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, *args: solvers.append(self.getSolver()) or fit(self, *args))
    docs = spark.createDataFrame([(i, ["rain", "storm"] if i % 2 else ["match"]) for i in range(8)], "doc long, tokens array<string>")
    found = {(r.n_posts, r.top_words) for r in learn.topic_clusters(docs, k=2, width=64).collect()}
    assert found == {(4, "rain, storm"), (4, "match")}
    assert solvers == ["row"]


def test_forecast_covers_each_trending_word(spark):
    rows = jobs.trend_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "2024-03-30").collect()
    assert rows and all(r.forecast >= 0 and str(r.for_date) == "2024-03-31" for r in rows)


def test_classifier_scores_many_classes_in_few_rows(spark):
    rng = random.Random(8)
    posts = [(f"c{rng.randrange(19):02d}", [rng.choice(WORDS[:30]) for _ in range(6)]) for _ in range(300)]
    rows = spark.createDataFrame([(c,) for c, _ in posts], "country_id string")
    words = spark.createDataFrame([(c, w) for c, ws in posts for w in ws], "country_id string, token string")
    new = {i: [rng.choice(WORDS[:40]) for _ in range(i % 5)] for i in range(40)}
    docs = spark.createDataFrame([(i,) for i in new], "doc long")
    tokens = spark.createDataFrame([(i, w) for i, ws in new.items() for w in ws], "doc long, token string")
    found = naive_bayes_predict(naive_bayes_train(words, rows), tokens, docs, ["doc"])
    got = {r.doc: (r.predicted, r.log_score) for r in found.collect()}
    of = {c: [w for d, ws in posts if d == c for w in ws] for c, _ in posts}
    known = {w for ws in of.values() for w in ws}
    for doc, ws in new.items():
        best = min((-math.log(sum(d == c for d, _ in posts) / len(posts))
                    - sum(math.log((of[c].count(w) + 1) / (len(of[c]) + len(known))) for w in ws if w in known), c) for c in of)
        assert got[doc][0] == best[1] and abs(got[doc][1] + best[0]) < 1e-9
    # Posts are never grouped by single classes.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [doc" in plan and not any("Aggregate [doc" in line and "cls#" in line.split("]")[0] for line in plan.splitlines())
