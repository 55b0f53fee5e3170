"""Graph jobs against brute-force versions on a small mention graph built here.

Account ids, handles and post texts are made up for the tests.
"""

import numpy as np
from pyspark.sql.classic.dataframe import DataFrame

from trendlens import schemas
from trendlens.operators.graph import connected_components, mention_edges, pagerank

USERS = [("1", "Ann"), ("2", "bob"), ("3", "cy"), ("4", "dee"), ("5", "eve"), ("6", "twin"), ("7", "TWIN"),
         ("8", "solo")]
POSTS = [
    ("p1", "1", "hi @bob and @CY!", "X"), ("p2", "2", "@cy: ok", "X"), ("p3", "3", "@ann", "X"),
    ("p4", "1", "@bob again @bob", "X"), ("p5", "4", "@eve, hello", None), ("p6", "5", "@twin @nobody", "Y"),
    ("p7", "2", "me @bob", "Y"), ("p8", "4", "@ann.", "Y"), ("p9", "8", "@dee@eve not a mention", "Y"),
]


def _frames(spark):
    users = spark.createDataFrame(USERS, schemas.USERS)
    tweets = spark.createDataFrame([(i, a, t, None, c) for i, a, t, c in POSTS], schemas.TWEETS)
    return tweets, users


def test_edges(spark):
    tweets, users = _frames(spark)
    got = sorted(tuple(r) for r in mention_edges(tweets, users).collect())
    # 'twin' is ambiguous, 'nobody' unknown, '@bob' by bob is a self-loop, '@dee@eve' is no mention.
    assert got == [("1", "2"), ("1", "3"), ("2", "3"), ("3", "1"), ("4", "1"), ("4", "5")]


def _brute_pagerank(edges, d=0.85):
    nodes = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {v: [b for a, b in edges if a == v] for v in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        new = np.full(n, (1 - d) / n + d * dangling / n)
        for v in nodes:
            for w in out[v]:
                new[idx[w]] += d * r[idx[v]] / len(out[v])
        if np.abs(new - r).sum() < 1e-12:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    tweets, users = _frames(spark)
    edges = mention_edges(tweets, users)
    expect = _brute_pagerank([tuple(r) for r in edges.collect()])
    got = {r.user_id: r.score for r in pagerank(edges).collect()}
    assert set(got) == set(expect)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[k] - expect[k]) < 1e-9 for k in expect)


def test_pagerank_takes_many_steps_per_query(spark, monkeypatch):
    # Even this loose limit takes more than 40 steps.
    stored = []
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True, keep=DataFrame.checkpoint: stored.append(df) or keep(df, eager))
    monkeypatch.setattr(DataFrame, "cache", lambda df, keep=DataFrame.cache: stored.append(df) or keep(df))
    tweets, users = _frames(spark)
    scores = pagerank(mention_edges(tweets, users), tol=1e-3)
    assert abs(scores.groupBy().sum("score").first()[0] - 1.0) < 1e-9
    assert len(stored) < 20


def test_components_match_union_find(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("z", "y"), ("m", "n"), ("n", "m")],
                                  "src string, dst string")
    got = {r.user_id: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "x", "m": "m", "n": "m"}


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("lpad(id, 4, '0') AS src", "lpad(id + 1, 4, '0') AS dst")
    got = connected_components(edges).collect()
    assert len(got) == 301 and {r.component for r in got} == {"0000"}
