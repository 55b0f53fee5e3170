"""Quality rules from repeated text, found with a suffix array and its common prefixes.

Every suffix of a text that starts with five words found again in that text is sorted
(by rank doubling, on whole groups of texts at a time). The common prefix of neighbours
in that order gives the longest repeated passage from each position; the union of these
passages is what the maximal repeats of the text cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import text_groups, window_hashes, word_hashes, word_spans

# Repeats shorter than this many words are ordinary phrases.
WINDOW = 5
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "n_long_repeat_words"]


def repeated_spans(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length, in words, of the longest repeat from every position that has one.

    ``words`` are hashes of the words of several texts in a row and ``text`` the index of
    each word's text; only repeats within one text count.
    """
    n = len(words)
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return none, none
    keys = window_hashes(words, WINDOW) + text[:n - WINDOW + 1].astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    whole = np.flatnonzero(text[:n - WINDOW + 1] == text[WINDOW - 1:])
    order = whole[np.argsort(keys[whole], kind="stable")]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = keys[order[1:]] != keys[order[:-1]]
    again = ~(new[:-1] & new[1:])
    active = order[again]
    if not len(active):
        return none, none
    # The rank of a position is the place of its group in the order. Positions that are not
    # repeated get a rank of their own, so that no comparison runs past them.
    rank = np.arange(n, 2 * n, dtype=np.int64)
    heads = np.flatnonzero(new[:-1])
    rank[active] = heads[np.cumsum(new[:-1])[again] - 1]
    ranks, step = [rank], 1
    left = active
    while len(left):
        after = np.where(left + step < n, rank[np.minimum(left + step, n - 1)], 2 * n + left)
        by = np.lexsort((after, rank[left]))
        left, after = left[by], after[by]
        group = rank[left]
        place = np.arange(len(left))
        first = np.ones(len(left), bool)
        first[1:] = group[1:] != group[:-1]
        part = first.copy()
        part[1:] |= after[1:] != after[:-1]
        offset = np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(first, place, 0))
        rank = rank.copy()
        rank[left] = group + offset
        ranks.append(rank)
        alone = part & np.append(part[1:], True)
        left = left[~alone]
        step *= 2
    suffixes = active[np.argsort(rank[active], kind="stable")]
    one, two = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(one), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + common, two + common
        same = (a < n) & (b < n)
        same &= ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)]
        common[same] += 1 << level
    longest = np.maximum(np.append(common, 0), np.insert(common, 0, 0))
    return suffixes, longest + WINDOW - 1


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` words lies in one of the spans."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth[:n]) > 0


def _dup_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def measure(data: np.ndarray, offsets: np.ndarray, min_repeat: int) -> list[np.ndarray]:
    """The values of ``COLUMNS`` for each text of a group."""
    texts = len(offsets) - 1
    starts, ends, text = word_spans(data, offsets)

    def per_text(flags, owner=None):
        if owner is None:
            total = np.append(0, np.cumsum(flags))
            return total[offsets[1:]] - total[offsets[:-1]]
        return np.bincount(owner[flags], minlength=texts)

    solid = np.zeros(len(data) + 1, np.int64)
    np.add.at(solid, starts, 1)
    np.add.at(solid, ends, -1)
    in_word = np.cumsum(solid[:-1]) > 0
    spans, lengths = repeated_spans(word_hashes(data, starts, ends), text)
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, text[spans], lengths)
    long = lengths >= min_repeat
    return [np.bincount(text, minlength=texts), per_text(in_word & ((data & 0xC0) != 0x80)), per_text(SYMBOLS[data]),
            np.array([_dup_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], np.int64),
            per_text(_covered(spans, lengths, len(text)), text), longest,
            per_text(_covered(spans[long], lengths[long], len(text)), text)]


def repetition_measures(docs: DataFrame, min_repeat: int = 20) -> DataFrame:
    """Per document: word, symbol and repeat counts of its whole text, without the text.

    Returns doc_id with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words
    in repeats of five words or more), longest_repeat and n_long_repeat_words (words in
    repeats of ``min_repeat`` words or more). A null or empty text counts zero everywhere;
    repeated rows and null ids are measured like any other row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_groups(batch, "text"):
                found = [pa.array(x.astype(np.int64)) for x in measure(data, offsets, min_repeat)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), *found],
                                                 names=["doc_id", *COLUMNS])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COLUMNS))


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeat_pct: int = 20, min_repeat: int = 20,
                  max_long_repeat_pct: int = 10, max_longest: int = 100) -> DataFrame:
    """Measures of each document with two verdicts.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_pct`` percent of
    them in repeated five-word windows. ``kept``: not failed, at most
    ``max_long_repeat_pct`` percent of its words in repeats of ``min_repeat`` words or
    more, and no repeat longer than ``max_longest`` words.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    good = ((100 * F.col("n_long_repeat_words") <= max_long_repeat_pct * F.col("n_words"))
            & (F.col("longest_repeat") <= max_longest))
    return (repetition_measures(docs, min_repeat).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & good))
