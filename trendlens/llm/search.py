"""Rank all documents for many queries at once, adding up what the queries share only once.

A query's score of a document is a sum over its terms. Sets of terms that several queries share
are mined first (pairs of terms, pairs of those pairs, and so on), which gives a graph of sums
without loops. For a block of documents each shared sum is computed once, and every query then
adds up a few shared sums and its remaining terms.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.arrays import text_groups, word_hashes, word_spans
from trendlens.llm.storage import stored

# Queries are searched in blocks of about this many characters; each block is a pass of its own.
BLOCK_CHARS = 1_000_000
# Pairs are mined within runs of this many terms of a query, which bounds the work for long ones.
MINED_TERMS = 64
# Documents are scored in blocks; terms and shared sums of one block take about this many numbers.
BLOCK_CELLS = 4_000_000

# ASCII letters, digits and all other characters make up terms; a byte that doesn't becomes a space.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term of a group of texts, A-Z counting as a-z, and the index of its text."""
    plain = _TERM_BYTES[data]
    starts, ends, text = word_spans(plain, offsets)
    return word_hashes(plain, starts, ends, fold_case=True), text


@dataclass
class SharedSums:
    """Node i is term i for i < ``terms``; each later node adds the two of ``pairs``. ``queries`` lists nodes."""

    terms: int
    pairs: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: list[list[int]], terms: int) -> SharedSums:
    """Mine the term sets that queries share, the most common pair first.

    Each query has distinct terms below ``terms``. A pair of nodes found in two queries or more
    becomes a node of its own and takes their place there.
    """
    uses = Counter(itertools.chain.from_iterable(queries))
    runs: list[set[int]] = []
    owner: list[int] = []
    for q, own in enumerate(queries):
        common = sorted((t for t in own if uses[t] > 1), key=lambda t: (-uses[t], t))
        for i in range(0, len(common), MINED_TERMS):
            runs.append(set(common[i:i + MINED_TERMS]))
            owner.append(q)
    holders: dict[int, set[int]] = defaultdict(set)
    together: Counter[tuple[int, int]] = Counter()
    for r, nodes in enumerate(runs):
        for node in nodes:
            holders[node].add(r)
        together.update(itertools.combinations(sorted(nodes), 2))
    heap = [(-n, pair) for pair, n in together.items() if n > 1]
    heapq.heapify(heap)
    pairs: list[tuple[int, int]] = []
    while heap:
        n, (a, b) = heapq.heappop(heap)
        if -n != together[a, b]:  # counted anew since
            if together[a, b] > 1:
                heapq.heappush(heap, (-together[a, b], (a, b)))
            continue
        node = terms + len(pairs)
        pairs.append((a, b))
        fresh: Counter[tuple[int, int]] = Counter()
        for r in holders[a] & holders[b]:
            runs[r] -= {a, b}
            for other in runs[r]:
                together[min(a, other), max(a, other)] -= 1
                together[min(b, other), max(b, other)] -= 1
                fresh[other, node] += 1
            runs[r].add(node)
            holders[a].discard(r)
            holders[b].discard(r)
            holders[node].add(r)
        del together[a, b]
        together.update(fresh)
        for pair, count in fresh.items():
            if count > 1:
                heapq.heappush(heap, (-count, pair))
    nodes: list[list[int]] = [[t for t in own if uses[t] == 1] for own in queries]
    for r, left in enumerate(runs):
        nodes[owner[r]] += sorted(left)
    return SharedSums(terms, pairs, nodes)


def query_sums(sums: SharedSums, nodes: np.ndarray) -> np.ndarray:
    """The total of each query (rows) for each document (columns).

    ``nodes`` has a row for each node; those of terms hold their values, the others are filled here.
    """
    for i, (a, b) in enumerate(sums.pairs, sums.terms):
        np.add(nodes[a], nodes[b], out=nodes[i])
    return np.stack([nodes[own].sum(axis=0) for own in sums.queries]) if sums.queries else nodes[:0]


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: doc_id, its number of terms, and place and count of each term in ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.int64(max(1, len(vocabulary)))
        for batch in batches:
            for first, last, data, offsets in text_groups(batch, "text"):
                hashes, text = term_hashes(data, offsets)
                place = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
                found = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                key, count = np.unique(text[found] * size + place[found], return_counts=True)
                ends = pa.array(np.searchsorted(key, np.arange(last - first + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.bincount(text, minlength=last - first)),
                     pa.ListArray.from_arrays(ends, pa.array((key % size).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int64)))], names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


def _document_frequencies(postings: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term; every task adds up its own documents first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = postings.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms, np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


def _best(item: np.ndarray, score: np.ndarray, lost: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each item: by score, then by doc_id; lost ids come last."""
    order = np.lexsort((doc, lost, -score, item))
    first = np.searchsorted(item[order], item[order], "left")
    order = order[np.arange(len(order)) - first < k]
    return tuple(x[order] for x in (item, score, lost, doc))


def _ranked(postings: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of each query: item (its place), doc_id and score."""
    shared = postings.sparkSession.sparkContext.broadcast((sums, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights = shared.value
        top = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, bool, np.int64))
        size = sums.terms + len(sums.pairs)
        step = max(1, min(1024, BLOCK_CELLS // max(1, size + len(sums.queries))))
        least = np.ones(len(sums.queries), np.int64)  # scores below this can't be among the best
        for batch in batches:
            # In Python's integers, as n * n_docs may not fit 64 bits.
            length = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
            ends = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy()))
            terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            lost = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            doc = batch.column("doc_id").fill_null(0).to_numpy()
            for a in range(0, len(batch), step):
                b = min(a + step, len(batch))
                own, count = terms[ends[a]:ends[b]], counts[ends[a]:ends[b]]
                column = np.repeat(np.arange(b - a), np.diff(ends[a:b + 1]))
                nodes = np.zeros((size, b - a), np.int64)
                nodes[own, column] = weights[own] * (1_000_000_000 * count // (1000 * count + 8 * length[a + column]))
                scores = query_sums(sums, nodes)
                item, at = np.nonzero(scores >= least[:, None])
                if len(item):
                    top = _best(*(np.concatenate(x) for x in zip(top, (item, scores[item, at], lost[a + at], doc[a + at]))), k)
                    full = np.flatnonzero(np.bincount(top[0], minlength=len(least)) == k)
                    least[full] = top[1][np.searchsorted(top[0], full, "right") - 1]
        item, score, lost, doc = top
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=lost), pa.array(score)], names=["item", "doc_id", "score"])

    return postings.mapInArrow(run, "item long, doc_id long, score long")


def _first_k(rows: DataFrame, by: Iterable[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    rows = items.toArrow().to_batches()
    ids, queries = [], []
    for batch in rows:
        for first, last, data, offsets in text_groups(batch, "text"):
            hashes, text = term_hashes(data, offsets)
            ids += batch.column("item_id").slice(first, last - first).to_pylist()
            queries += [np.unique(hashes[text == i]) for i in range(last - first)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *queries]))
    postings = stored(_postings(docs, vocabulary), "postings")
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = _document_frequencies(postings, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)
    sums = share_sums([np.searchsorted(vocabulary, q).tolist() for q in queries], len(vocabulary))
    found = _ranked(postings, sums, weights, n_docs, n_terms, k)
    # Two steps, as one query has rows from every task: parts of them first, then the best of the parts.
    parts = _first_k(found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64))), ["item", "part"], k)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return _first_k(parts.select("item", "doc_id", "score"), ["item"], k).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Terms are runs of ASCII letters and digits
    and of all characters beyond ASCII; A-Z count as a-z. A term counts once for an item. It adds
    more the fewer documents hold it, the more often it occurs and the shorter the document is
    (counted in terms). Equal scores go by doc_id, lost ids last. Null texts have no terms, so
    such documents and items give no rows; repeated documents and items each count. doc_id must
    be a whole number; other columns are ignored.

    Items are taken in blocks of about ``BLOCK_CHARS`` characters, so any number of them can be searched.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    if blocks == 1:
        return _search_block(docs, items, k)
    by_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (stored(_search_block(docs, items.where(by_block == b), k), "found") for b in range(blocks)))
