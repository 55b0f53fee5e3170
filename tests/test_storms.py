"""Mention storms give the same result however the stream is cut, stopped and repeated."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendlens.plans import jobs
from trendlens.session import new_run_dir
from trendlens.sources.tables import read_table
from trendlens.streaming.storms import MentionStream, mention_runs


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_batches_and_a_stop_equal_one_run(spark, data_root, monkeypatch):
    sf = os.path.join(data_root, "sf0.01")
    posts, users = read_table(spark, sf, "stream_posts"), read_table(spark, sf, "users")
    landing, root = new_run_dir(spark, "storm-landing"), new_run_dir(spark, "storm-parts")
    cuts = posts.approxQuantile("delivery_id", [0.3, 0.6], 0.01)
    parts = [posts.where(F.col("delivery_id") <= cuts[0]), posts.where(F.col("delivery_id").between(cuts[0] + 1, cuts[1])), posts.where(F.col("delivery_id") > cuts[1])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{landing}/part={i}")
        if i == 1:
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
                def stop(self, batch_id):
                    raise RuntimeError("stopped")
                patch.setattr(MentionStream, "_update_runs", stop)  # its mentions are written, its runs are not
                MentionStream(spark, root, users).start(landing + "/*").awaitTermination()
        MentionStream(spark, root, users).start(landing + "/*").awaitTermination()
    want = _bag(jobs.streaming_mention_storms(spark, sf))
    assert _bag(MentionStream(spark, root, users).storms()) == want and want


def test_late_mentions_join_two_runs(spark):
    # Made-up posts; the last one stands exactly a gap from both neighbours.
    root = new_run_dir(spark, "storm-late")
    users = spark.createDataFrame([("1", "Ann"), ("2", "bob"), ("3", "BOB")], "user_id string, user_name string")
    stream = MentionStream(spark, root, users, min_accounts=2)
    rows = [[(1, "p1", "8", "2024-03-01 10:00:00", "hi @ann!"), (2, "p2", "9", "2024-03-01 10:20:00", "@ANN, @ann @bob"), (3, "p3", "1", "2024-03-01 10:21:00", "I, @Ann")],
            [(4, "p4", "7", "2024-03-01 10:10:00", "@ann"), (5, "p2", "6", "2024-03-01 10:22:00", "@ann again")]]
    found = []
    for i, batch in enumerate(rows):
        df = spark.createDataFrame(batch, "delivery_id long, post_id string, author_id string, created_at string, text string")
        df = df.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
        stream.process(df, i)
        stream.process(df, i)  # a repeated batch changes nothing
        found.append([(r.user_id, str(r.started_at)[11:], str(r.ended_at)[11:], r.n_posts, r.n_accounts) for r in stream.runs().orderBy("started_at").collect()])
    assert found == [[("1", "10:00:00", "10:00:00", 1, 1), ("1", "10:20:00", "10:20:00", 1, 1)], [("1", "10:00:00", "10:20:00", 3, 3)]]
    assert stream.storms().count() == 1 and mention_runs(spark.createDataFrame([], "user_id string, at timestamp_ntz, author_id string, post_id string"), "1 MINUTE").count() == 0
