"""Label the languages of mixed-language text, word by word.

A word's script first narrows the languages it can be in. Letter trigrams then score the
word for each of them, and the Viterbi algorithm finds the best run of languages over the
words of a text, where each switch costs a penalty. Counts of trigrams and scripts are
learned from labelled documents by one Spark job.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import mix

BUCKETS = 1 << 16
GROUP_CHARS = 1_000_000
# A script is possible for a language that writes at least this share of its letters in it.
SCRIPT_SHARE = 0.01
SWITCH_PENALTY = 6.0

# First code points of ranges that tell scripts apart: other, Latin, Greek, Cyrillic, Armenian,
# Hebrew, Arabic, Indic and South-East Asian, Georgian, Hangul, other, Latin and Greek
# extensions, other, kana, Han, Hangul, other.
SCRIPT_STARTS = [0x0000, 0x0041, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x10A0, 0x1100,
                 0x1200, 0x1E00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xD7B0]
SCRIPTS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 1, 0, 10, 11, 9, 0]
N_SCRIPTS = 12


@dataclass
class LanguageModel:
    """``scores[trigram, language]`` are log probabilities, ``allowed[script, language]`` tells who uses a script."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letter_words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Trigram buckets of all letters, and for each word its first letter, text, length and script.

    A trigram is a letter with the one before and the one after it; outside a word counts as a blank.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(t) + 1 for t in lowered])
    letter = _letters()[codes]
    value = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    grams = mix(value[at - 1] | value[at] << np.uint64(21) | value[at + 1] << np.uint64(42)) % np.uint64(BUCKETS)
    opens = ~letter[at - 1]
    first = np.flatnonzero(opens)
    start = at[first]
    lengths = np.diff(np.append(first, len(at)))
    scripts = np.array(SCRIPTS)[np.searchsorted(SCRIPT_STARTS, codes[start], "right") - 1]
    return grams.astype(np.int64), first, np.searchsorted(ends, start, "left"), lengths, scripts


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[str]]]:
    """Texts of a batch in groups of about ``GROUP_CHARS`` bytes."""
    sizes = np.cumsum(np.array([0] + [s or 0 for s in pc.binary_length(batch.column("text")).to_pylist()]))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + GROUP_CHARS, "right")) - 1)
        yield first, last, batch.column("text").slice(first, last - first).to_pylist()
        first = last


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a ``lang``.

    Each task adds up its own counts; what is fetched is at most ``BUCKETS`` + 12 numbers for
    each language, whatever the number of documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, codes = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            for first, last, texts in _groups(batch):
                grams, opens, owner, lengths, scripts = letter_words(texts)
                word_lang = codes[first:last][owner]
                found = np.bincount(np.repeat(word_lang, lengths) * BUCKETS + grams, minlength=len(langs) * BUCKETS).reshape(-1, BUCKETS)
                written = np.bincount(word_lang * N_SCRIPTS + scripts, lengths, len(langs) * N_SCRIPTS).reshape(-1, N_SCRIPTS)
                for i, lang in enumerate(langs):
                    counts[lang] = counts.get(lang, 0) + np.append(found[i], written[i].astype(np.int64))
        for lang, total in counts.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(total[slots])],
                                             names=["lang", "slot", "n"])

    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    found = labelled.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages, codes = np.unique(np.array(found["lang"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.zeros((BUCKETS + N_SCRIPTS, len(languages)))
    counts[found["slot"].to_numpy(), codes] = found["n"].to_numpy()
    grams, written = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    return LanguageModel([str(x) for x in languages], np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         written >= SCRIPT_SHARE * np.maximum(written.sum(axis=0), 1))


def word_scores(model: LanguageModel, grams: np.ndarray, first: np.ndarray, scripts: np.ndarray) -> np.ndarray:
    """The log probability of each word in each language; languages that don't use its script are out."""
    scores = np.add.reduceat(model.scores[grams], first, axis=0)
    allowed = model.allowed[scripts]
    known = allowed.any(axis=1, keepdims=True)  # a script that no language uses narrows nothing
    return np.where(allowed | ~known, scores, np.float32(-1e6))


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of its text (Viterbi), for many texts at once.

    Text i has the words ``bounds[i]`` to ``bounds[i + 1]``. Step k handles the k-th word of all
    texts that are long enough; sorting texts by length keeps these together.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(int(lengths.max(initial=0))), "right")
    path = np.zeros(len(scores), np.int16)
    came = np.full(scores.shape, -1, np.int16)  # the language before a switch, or -1 to stay
    best = np.zeros((len(lengths), scores.shape[1]), np.float64)
    for k, n in enumerate(active.tolist()):
        if k:
            top = best[:n].argmax(axis=1)
            switched = best[np.arange(n), top][:, None] - penalty
            change = switched > best[:n]
            came[starts[:n] + k] = np.where(change, top[:, None], -1)
            best[:n] = np.where(change, switched, best[:n])
        best[:n] += scores[starts[:n] + k]
    now = best.argmax(axis=1)
    for k in range(len(active) - 1, -1, -1):
        n = active[k]
        words = starts[:n] + k
        path[words] = now[:n]
        before = came[words, now[:n]]
        now[:n] = np.where(before >= 0, before, now[:n])
    return path


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per document: doc_id, lang_pred, score and spans.

    ``spans`` are runs of words in one language: (lang, words). ``lang_pred`` has the most
    letters, ties going to the first by name, and ``score`` is its share of all letters. A
    text that is null or has no letter gets ``und``, score 0 and no spans. Every row is
    labelled by its text alone; repeated rows, null ids and other columns change nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            scores, owners, lengths = [], [], []
            for first, _, texts in _groups(batch):
                grams, opens, owner, length, scripts = letter_words(texts)
                if len(opens) and model.languages:
                    scores.append(word_scores(model, grams, opens, scripts))
                    owners.append(owner + first)
                    lengths.append(length)
            n, kinds = len(batch), max(1, len(model.languages))
            owner = np.concatenate([np.zeros(0, np.int64), *owners])
            length = np.concatenate([np.zeros(0, np.int64), *lengths])
            path = (best_path(np.concatenate(scores), np.searchsorted(owner, np.arange(n + 1)), penalty)
                    if scores else np.zeros(0, np.int16))
            letters = np.bincount(owner * kinds + path, length, n * kinds).reshape(n, kinds)
            total = letters.sum(axis=1)
            top = np.where(total > 0, letters.argmax(axis=1), len(model.languages))
            new = np.ones(len(path), bool)
            new[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
            heads = np.flatnonzero(new)
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner[heads], np.arange(n + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(names[path[heads]], pa.string()),
                                            pa.array(np.diff(np.append(heads, len(path))), pa.int64())], names=["lang", "words"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[top], pa.string()), pa.array(letters.max(axis=1) / np.maximum(total, 1)), spans],
                names=["doc_id", "lang_pred", "score", "spans"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang: string, words: long>>")


def held_out() -> Column:
    """A fixed fifth of the documents, by a checksum of their ids, for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
