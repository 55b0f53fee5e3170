"""Properties: the word rules equal a plain-Python statement of them on generated text, and
results do not depend on how the input is partitioned. Generated texts are made up."""

import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from trendlens import schemas
from trendlens.operators import tokens as TK
from trendlens.plans import jobs, pipelines
from trendlens.sources.tables import read_table
from trendlens.stopwords import ENGLISH

STOPS = set(ENGLISH)
# Letters common to every Unicode version in use, plus separators and punctuation.
ALPHABET = "aAbBzZéÉçÇßøİıΣσςΟΔあ日本" + "  \t\n ​" + "',.#@$1-_!"


def python_tokens(text, country):
    out = []
    for pos, piece in enumerate(text.split(" ")):
        if piece and piece.isalpha() and piece.lower() not in STOPS and (country is None or piece != country):
            out.append((pos, piece.lower()))
    return out


@settings(max_examples=40, deadline=None)
@given(texts=st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=8),
       country=st.sampled_from([None, "Japan", "ΟΔΟΣ", "İz"]))
def test_tokenize_equals_python_rules(spark, texts, country):
    rows = [(str(i), "u", t, None, country) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.TWEETS)
    stops = spark.createDataFrame([(w,) for w in ENGLISH], schemas.STOP_WORDS)
    got = Counter((r.tweet_id, r.pos, r.token) for r in TK.tokenize(df, stops, keep=["tweet_id"]).collect())
    want = Counter((str(i), p, tok) for i, t in enumerate(texts) for p, tok in python_tokens(t, country))
    assert got == want


def test_dashboard_ignores_partitioning(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    pages = read_table(spark, sf, "search_pages")
    countries = read_table(spark, sf, "countries")
    stops = read_table(spark, sf, "stop_words")
    a = pipelines.trending_from_pages(pages, countries, stops, "2024-03-30").collect()
    b = pipelines.trending_from_pages(pages.repartition(13).orderBy("body"), countries.repartition(3),
                                      stops, "2024-03-30").collect()
    assert sorted(a) == sorted(b) == sorted(jobs.pages_to_dashboard(spark, sf, "2024-03-30").collect())
