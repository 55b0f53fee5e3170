"""Find documents that contain passages of a benchmark, also with words replaced.

Windows of words are hashed through fixed masks that leave some positions out, so a
replaced word at such a position changes nothing. Equal hashes in a document and in a
benchmark item are joined. All hits of a pair that have the same distance between document
and item belong to one passage; the words that their masks compared add up to the overlap,
which is verified against the length of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.session import broadcast_if_small

# Words that are compared (1) and ignored (0) in a window. An item is searched with the longest
# masks that fit into it, so one of up to five words is compared as a whole.
MASKS = ["11011011011", "11100101111", "110111", "111011", "11111", "1111", "111", "11", "1"]
# Scripts written without spaces between words; each of their characters counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# Hashes of the benchmark are broadcast up to this number of rows (about 100 MB).
MAX_BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Hashes of the runs of letters and digits, in lower case; see UNSPACED for scripts without spaces."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    found = F.split(spaced, r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w))


def _windows(words: Column, mask: str) -> Column:
    """The hash of every window of ``words`` under one mask."""
    def window(start):
        return F.xxhash64(*[F.get(words, start + i) for i, bit in enumerate(mask) if bit == "1"])

    starts = F.sequence(F.lit(0), F.size(words) - len(mask))
    return (F.when(F.size(words) >= len(mask), F.transform(starts, window))
            .otherwise(F.array().cast("array<bigint>")))


def _longest(words: Column, mask: str) -> Column:
    """The windows of ``words`` under ``mask``, if no longer mask fits."""
    longer = min((len(m) for m in MASKS if len(m) > len(mask)), default=None)
    windows = _windows(words, mask)
    return windows if longer is None else F.when(F.size(words) < longer, windows).otherwise(F.array().cast("array<bigint>"))


def seeds(rows: DataFrame, key: list[str], names: tuple[str, str], used: set[int] | None = None) -> DataFrame:
    """(key, mask, place, seed) for the windows of every text; ``names`` are those of the last two.

    ``used`` holds the places in MASKS of the masks to apply; without it each text gets the
    longest ones that fit.
    """
    place, seed = names

    def under(words):
        if used is None:
            return F.array(*[_longest(words, m) for m in MASKS])
        return F.array(*[_windows(words, m) if i in used else F.array().cast("array<bigint>") for i, m in enumerate(MASKS)])

    # As a lambda's argument the words are computed once for a text, not once for every window.
    every = F.transform(F.array(words_of(F.col("text"))), under)
    windows = rows.select(*key, F.get(every, F.lit(0)).alias("windows"))
    return (windows.select(*key, F.posexplode("windows").alias("mask", "hashes"))
            .select(*key, "mask", F.posexplode("hashes").alias(place, seed)))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_percent: int = 50, min_words: int = 30) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, matched_words and item_words.

    An item counts as found when one passage of the document repeats at least
    ``min_percent`` percent of its words in place, or ``min_words`` of them however long the
    item is. Documents and items without words match nothing. Repeated rows give one result; a
    null doc_id or item_id is reported as such. Other columns are ignored.
    """
    sizes = benchmark.groupBy("item_id").agg(F.max(F.size(words_of(F.col("text")))).alias("item_words"))
    theirs = seeds(benchmark, ["item_id"], ("item_place", "seed")).distinct()
    # Documents get only the masks that some item needs.
    used = {row["mask"] for row in theirs.select("mask").distinct().collect()}
    ours = seeds(docs, ["doc_id"], ("place", "seed"), used)
    hits = ours.join(broadcast_if_small(theirs, MAX_BROADCAST_ROWS), ["seed", "mask"])
    compared = F.array(*[F.array(*[F.lit(i) for i, bit in enumerate(mask) if bit == "1"]) for mask in MASKS])
    matched = (hits.withColumn("shift", F.col("place") - F.col("item_place"))
               .select("doc_id", "item_id", "shift", F.explode(F.get(compared, F.col("mask"))).alias("offset"), "item_place")
               .groupBy("doc_id", "item_id", "shift")
               .agg(F.size(F.collect_set(F.col("item_place") + F.col("offset"))).alias("matched_words"))
               .groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words")))
    sizes = sizes.select(F.col("item_id").alias("sized_item"), "item_words")
    return (matched.join(sizes, F.col("item_id").eqNullSafe(F.col("sized_item"))).drop("sized_item")
            .where((100 * F.col("matched_words") >= min_percent * F.col("item_words")) | (F.col("matched_words") >= min_words)))
