"""Copied posts and coordinated accounts against comparing all posts. All posts are made up."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from trendlens.functions.text import wall_micros
from trendlens.operators import campaigns as C
from trendlens.plans import jobs

START = dt.datetime(2024, 3, 10, 1, 55)
SCHEMA = "country string, post_id string, author_id string, created_at timestamp_ntz, words array<long>"


def test_copies_equal_comparing_all_posts(spark):
    r = random.Random(3)
    texts = [r.sample(range(60), r.randrange(5, 25)) for _ in range(8)]
    rows = []
    for i in range(500):
        words = set(r.choice(texts))
        for _ in range(r.randrange(4)):
            words.discard(r.randrange(60))
            words.add(r.randrange(60))
        rows.append((r.choice("XY"), str(i), f"a{r.randrange(25)}", START + dt.timedelta(seconds=r.randrange(9000)), sorted(words)))
    got = {tuple(row) for row in C.copied_posts(spark.createDataFrame(rows, SCHEMA), 600, 80, 1).collect()}
    want = {(a[0], a[1], a[2], b[1], b[2]) for a in rows for b in rows
            if a[0] == b[0] and a[2] != b[2] and abs(a[3] - b[3]) <= dt.timedelta(minutes=10)
            and 5 * len({*a[4]} & {*b[4]}) >= 4 * len({*a[4]} | {*b[4]})}
    assert got == want and len(got) > 1000


def test_a_text_that_many_share_once_makes_no_pairs(spark):
    rows = [("X", str(i), f"a{i}", START, [1, 2, 3, 4, 5]) for i in range(20_000)]
    assert C.copied_posts(spark.createDataFrame(rows, SCHEMA), 600, 80, 3).count() == 0


def test_wall_clock_has_no_gaps(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skip an hour that night
    try:
        times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), dt.datetime(2024, 3, 10, 1, 59), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 1, 2, 3)]
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(wall_micros("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [row[0] for row in rows] == [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in times]


def test_the_stream_has_campaigns(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    groups = jobs.coordinated_accounts(spark, sf)
    assert groups.count() > 0
    moved = jobs.campaign_driven_trends(spark, sf, "2024-03-30").where(~F.col("rank_all").eqNullSafe(F.col("rank_clean")))
    assert moved.count() > 0


def test_only_texts_of_the_two_days_are_shuffled(spark, monkeypatch):
    # Made-up posts, the second delivered again a month later; its first delivery counts.
    late = START + dt.timedelta(days=30)
    posts = spark.createDataFrame([(1, "p", "a", "sun sun", START, "X"), (2, "q", "a", "sun moon moon", START, "X"), (3, "q", "a", "rain rain", late, "X"),
                                   (4, "r", "a", "snow snow", late, "X")],
                                  "delivery_id long, post_id string, author_id string, text string, created_at timestamp_ntz, country_name string")
    given, first = [], C.first_deliveries
    monkeypatch.setattr(C, "first_deliveries", lambda df: given.append(df) or first(df))
    none = spark.createDataFrame([], "country string, author_id string")
    got = C.campaign_trends(posts, none, spark.createDataFrame([], "word string"), START.date())
    assert sorted((r.token, r.total_all) for r in got.collect()) == [("moon", 2), ("sun", 3)]
    assert {r.delivery_id for r in given[0].where("text IS NOT NULL").collect()} == {1, 2}


def test_meeting_places_carry_no_word_sets(spark):
    sets = spark.createDataFrame([], SCHEMA).withColumn("row", F.lit(1))
    assert "words" not in C._meeting_places(sets, 600, 80).columns
