"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

The document-by-shingle incidence matrix is multiplied with its transpose in blocks, so
that each product cell counts the shingles two documents share. Three things keep the
product sparse without losing a link:

* Documents with the same shingle set are one node, however many copies there are.
* Two similar sets must share one of the first shingles in any fixed order of all
  shingles (a quarter of each set for a similarity of 0.75). The order puts shingles found
  in many documents last. Counts over these prefixes already rule out most pairs.
* What is left are small groups of candidates. Their full rows are multiplied block by
  block, and each block returns a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import mix, text_groups, window_hashes, word_hashes, word_spans
from trendlens.llm.storage import hash_bits, in_bits, stored
from trendlens.operators.graph import components

# A shingle in this many documents is ordered last, and a longer list of documents is
# linked through its first document instead of pair by pair.
COMMON = 64
# Rows and columns of a block of the full product.
BLOCK_DOCS = 256
BLOCK_SHINGLES = 8192
COMMON_BIT = np.uint64(1 << 62)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    starts, ends, text = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, fold_case=True)
    windows = window_hashes(words, size) >> np.uint64(2)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            found = np.sort(windows[a:b - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            yield window_hashes(words[a:b], int(b - a)) >> np.uint64(2)
        else:
            yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id that equal sets share; the empty set has none of its own and gets 0."""
    if not len(shingles):
        return 0
    total = mix(shingles + np.uint64(0x632BE59BD9B4E019)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def prefix_length(n: int, percent: int) -> int:
    """How many first shingles of a set of ``n`` must hold one shared with any similar set."""
    return n - -(-percent * n // 100) + 1


def ordered(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The set in the global order: common shingles last, marked by their second-highest bit."""
    late = in_bits(common, shingles)
    return np.concatenate([shingles[~late], shingles[late] | COMMON_BIT])


def _lists(lengths: list[int], values: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(flat))


def _rows(docs: DataFrame, size: int, pick, repeats: bool) -> DataFrame:
    """Rows (doc_id, node, n, shingles) with the shingles that ``pick`` takes from each set.

    Without ``repeats``, a task returns each node once and leaves out those picked as None.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, last, data, offsets in text_groups(batch, "text"):
                rows, nodes, sizes, values = [], [], [], []
                for row, shingles in enumerate(shingle_sets(data, offsets, size)):
                    node = set_id(shingles)
                    if not repeats and (node in seen or not len(shingles)):
                        continue
                    value = pick(node, shingles)
                    if value is None:
                        continue
                    if not repeats:
                        seen.add(node)
                    rows.append(row + first)
                    nodes.append(node)
                    sizes.append(len(shingles))
                    values.append(value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(nodes, pa.int64()),
                     pa.array(sizes, pa.int64()), _lists([len(v) for v in values], values)],
                    names=["doc_id", "node", "n", "shingles"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, node long, n long, shingles array<long>")


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Count shared prefix shingles for every pair of nodes (a < b), sizes permitting.

    ``entries`` (shingle, node, n) come sorted by shingle and node. A long list gives only
    pairs of its first node with each other one, counted as 2 ** 32: together they say
    that all of its nodes belong to one group of candidates.
    """
    def pairs(keys, nodes, sizes):
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        lengths = np.diff(np.append(starts, len(keys)))
        for length in np.unique(lengths[lengths > 1]):
            rows = starts[lengths == length]
            if length <= COMMON:
                i, j = np.triu_indices(length, 1)
                count = 1
            else:
                i, j = np.zeros(length - 1, np.int64), np.arange(1, length)
                count = 1 << 32
            for part in np.array_split(rows, max(1, len(rows) * len(i) // 500_000)):
                a, b = (part[:, None] + i).ravel(), (part[:, None] + j).ravel()
                if count == 1:
                    small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
                    fits = 100 * small >= percent * large
                    a, b = a[fits], b[fits]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (nodes[a], nodes[b], sizes[a], sizes[b], np.full(len(a), count))],
                    names=["a", "b", "n_a", "n_b", "shared"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            if not len(batch):
                continue
            now = [np.concatenate([k, batch.column(c).to_numpy()]) for k, c in zip(kept, ("shingle", "node", "n"))]
            new = np.ones(len(now[0]), bool)
            new[1:] = (now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1])
            now = [x[new] for x in now]
            # The last list may go on in the next batch. Once it is surely long, its first node
            # stands for it, so that no list is held as a whole.
            cut = int(np.searchsorted(now[0], now[0][-1]))
            if len(now[0]) - cut > COMMON:
                yield from pairs(*now)
                kept = [np.append(x[cut], x[-COMMON:]) for x in now]
            else:
                yield from pairs(*(x[:cut] for x in now))
                kept = [x[cut:] for x in now]
        yield from pairs(*kept)

    return (entries.mapInArrow(run, "a long, b long, n_a long, n_b long, shared long")
            .groupBy("a", "b").agg(F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"), F.sum("shared").alias("shared")))


def _forest(found: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the links in a symmetric boolean matrix."""
    left, links = np.ones(len(found), bool), []
    while left.any():
        root = int(np.argmax(left))
        left[root], stack = False, [root]
        while stack:
            i = stack.pop()
            near = np.flatnonzero(found[i] & left)
            left[near] = False
            links += [(i, int(j)) for j in near]
            stack += near.tolist()
    return links


def product_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets whose Jaccard similarity is at least ``percent``, as a spanning forest.

    The rows of the incidence matrix are multiplied over one block of shingles at a time;
    a shingle found in one set only adds to no product and is left out.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    same = flat[1:] == flat[:-1]
    shared = np.append(same, False) | np.append(False, same)
    column = np.cumsum(np.append(True, ~same)[shared]) - 1
    owner = owner[shared]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_SHINGLES):
        a, b = np.searchsorted(column, (start, start + BLOCK_SHINGLES))
        block = np.zeros((len(sets), min(BLOCK_SHINGLES, int(column[b - 1]) - start + 1)), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        counts += block @ block.T
    union = sizes[:, None] + sizes[None, :] - counts
    return _forest(100 * counts >= percent * union)


def _group_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) inside each family, from products of blocks of at most two tiles."""
    tiles = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / (BLOCK_DOCS / 2)).alias("tiles"))
    placed = (families.join(tiles, "family")
              .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles"))).join(sets, "node"))
    # Each tile meets every other one; a family of one or two tiles is a single block.
    other = F.explode(F.when(F.col("tiles") <= 2, F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    blocks = (placed.withColumn("other", other)
              .withColumn("tile", F.when(F.col("tiles") <= 2, F.lit(0)).otherwise(F.col("tile")))
              .where((F.col("tiles") <= 2) | (F.col("tile") != F.col("other")))
              .select("family", F.least("tile", "other").alias("row"), F.greatest("tile", "other").alias("col"),
                      "node", "shingles"))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        nodes = frame["node"].to_numpy()
        links = product_links(list(frame["shingles"]), percent) if len(nodes) > 1 else []
        return pd.DataFrame({"src": [nodes[i] for i, _ in links], "dst": [nodes[j] for _, j in links]}, dtype="int64")

    return blocks.groupBy("family", "row", "col").applyInPandas(run, "src long, dst long")


def moved_up(shingles: np.ndarray, late: np.ndarray, cut: int) -> np.ndarray:
    """The shingles after the first ``cut`` that can take the places of those that are ``late`` there.

    As many of them as of the first ones may turn out to be late too, so more are taken the
    larger that share is; up to the whole rest.
    """
    gone = int(late[:cut].sum())
    if not gone:
        return shingles[:0]
    if gone == cut:
        return shingles[cut:]
    return shingles[cut:cut + 16 + 5 * gone * cut // (4 * (cut - gone))]


def _common_shingles(docs: DataFrame, members: DataFrame, size: int, percent: int) -> Broadcast:
    """Mark the shingles that many documents would otherwise put first.

    Where a prefix holds such shingles, the documents' other ones move up in the order; so
    a second count covers those that can move into the prefix.
    """
    context = docs.sparkSession.sparkContext

    def frequent(rows):
        counts = rows.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
        return hash_bits(counts.where(F.col("count") >= COMMON), "shingle")

    first = context.broadcast(frequent(members))

    def rest(_, shingles):
        found = moved_up(shingles, in_bits(first.value, shingles), prefix_length(len(shingles), percent))
        return found if len(found) else None

    return context.broadcast(first.value | frequent(_rows(docs, size, rest, False)))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles (set size) and component_id.

    Words are separated by ASCII white space and compared without regard to A-Z case. Two
    documents link when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent; a text with fewer words is one shingle.
    component_id is the smallest doc_id reachable by links. A null, empty or blank text
    has no shingles and links with nothing. A row without doc_id joins the component of
    its text; if no row there has an id, component_id is null. Rows that repeat a doc_id
    are copies of one document. Other columns are ignored. Sets are compared by 64-bit hashes.
    """
    none = np.zeros(0, np.uint64)
    members = stored(_rows(docs, shingle_words, lambda _, s: s[:prefix_length(len(s), percent)] if len(s) else none, True),
                     "shingle-members")
    common = _common_shingles(docs, members, shingle_words, percent)
    prefixes = _rows(docs, shingle_words,
                     lambda _, s: ordered(s, common.value)[:prefix_length(len(s), percent)], False)
    entries = (prefixes.select(F.explode("shingles").alias("shingle"), "node", "n")
               .repartition("shingle").sortWithinPartitions("shingle", "node"))
    # A pair that shares `shared` prefix shingles can share at most the rest of one set besides.
    rest = F.greatest("n_a", "n_b") * percent / 100
    pairs = stored(_candidates(entries, percent)
                   .where((F.col("shared") + F.ceil(rest)) * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
                   .select(F.col("a").alias("src"), F.col("b").alias("dst")), "shingle-candidates")
    families = stored(components(pairs).select(F.col("id").alias("node"), F.col("component").alias("family")),
                      "shingle-families")
    wanted = docs.sparkSession.sparkContext.broadcast(hash_bits(families, "node"))
    sets = _rows(docs, shingle_words,
                 lambda node, s: s if in_bits(wanted.value, np.array([node], np.int64).view(np.uint64))[0] else None, False)
    sets = sets.select("node", "shingles").join(families.select("node"), "node", "left_semi").dropDuplicates(["node"])
    groups = components(_group_links(families, sets, percent)).select(F.col("id").alias("node"), F.col("component").alias("group"))
    # The empty set (node 0) is no group: each of its documents stands alone.
    firsts = (members.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
              .join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")))
    labels = (firsts.join(firsts.groupBy("group").agg(F.min("first").alias("component_id")), "group")
              .select("node", "component_id"))
    linked = members.select("doc_id", "n", "node").join(labels, "node", "left")
    return linked.select("doc_id", F.col("n").alias("n_shingles"),
                         F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
