"""Ranked search against scoring every document for every item. All texts are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import frame, odd, phrase, rng
from trendlens.llm import search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(TERM.findall(text or ""))).split(" ") if TERM.search(text or "") else []


def brute(docs, items, k):
    found = {i: Counter(terms(t)) for i, t in docs}
    n_docs, total = sum(bool(c) for c in found.values()), sum(sum(c.values()) for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in found.items():
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, total)
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in set(terms(text)) if c[t]), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("cells, chars", [(4_000_000, 1_000_000), (3000, 400)])
def test_search_equals_scoring_everything(spark, monkeypatch, cells, chars):
    monkeypatch.setattr(S, "BLOCK_CELLS", cells)
    monkeypatch.setattr(S, "BLOCK_CHARS", chars)
    r = rng()
    texts = [phrase(r, r.randrange(60), 80).replace("w1", "É1").replace("w2", "W2-x_") for _ in range(300)]
    texts += [None, "", "...", texts[5], texts[5], texts[7]]
    items = [(i, phrase(r, r.choice([3, 15, 90]), 80)) for i in range(20)] + [(50, None), (51, "?"), (52, texts[7]), (53, "unheard of")]
    got = S.search(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == brute(list(enumerate(texts)), items, 7)


def test_shared_sums_add_up():
    r = rng()
    common = [r.sample(range(200), 12) for _ in range(6)]
    queries = [sorted({*r.choice(common), *r.choice(common), *r.sample(range(200), r.choice([0, 5, 150]))}) for _ in range(40)]
    sums = S.share_sums(queries, 200)
    values = np.array([[r.randrange(10**12) for _ in range(5)] for _ in range(200)], np.int64)
    nodes = np.vstack([values, np.zeros((len(sums.pairs), 5), np.int64)])
    assert (S.query_sums(sums, nodes) == np.stack([values[q].sum(axis=0) for q in queries])).all()
    # Fewer additions than without sharing.
    assert len(sums.pairs) + sum(map(len, sums.queries)) < 0.8 * sum(map(len, queries))


def test_odd_tables(spark):
    docs = odd(spark)
    items = docs.selectExpr("doc_id AS item_id", "text", "1 AS score", "2 AS rank")
    rows = S.search(docs, items).collect()
    assert {row["doc_id"] for row in rows if row["item_id"] == 6} == {6, 5}  # both hold an x
    assert None in {row["doc_id"] for row in S.search(docs, spark.createDataFrame([(1, "lost")], "item_id long, text string")).collect()}
    assert S.search(docs.where("false"), items).count() == 0 and S.search(docs, items.where("false")).count() == 0
