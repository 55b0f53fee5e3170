"""Small document tables for tests. All texts are made up."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, start=0, partitions=3):
    """Documents with ids from ``start`` and texts as given."""
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def odd(spark):
    """Null, empty, blank, short and long texts, repeated rows and ids, and a clashing extra column."""
    texts = [None, "", " \t\n", "a", "A b", "x " * 30_000, "é ü\u000bß 漢字\n\nx", "a"]
    rows = [(i, t, None, None, 7, 1) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "lost id", "en", "s", 1, 1), (None,) * 6]
    return spark.createDataFrame(rows, SCHEMA + ", row int")


def words(text):
    return WORD.findall(text or "")


def phrase(rng, n, vocabulary=300):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def rng(seed=1):
    return random.Random(seed)
