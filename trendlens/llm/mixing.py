"""Mix sources to target weights by choosing whole documents that add up to each budget.

Documents are counted by source and exact length. What a source owes beyond full repeats is
a subset-sum problem over these counts: most of it is filled in proportion, and the rest by
dynamic programming over a bounded knapsack. Shares that are not whole are rounded up or
down by seeded hashes, so that rare lengths keep theirs too. Of each length the documents
with the smallest seeded hashes are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.arrays import mix
from trendlens.llm.storage import stored
from trendlens.session import broadcast_if_small

# The words of a budget that dynamic programming fits exactly; larger ones are first cut to this.
EXACT_WORDS = 1 << 16


def text_size() -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def position_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in order of their names, no source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select(
        "source", ((F.row_number().over(order) - 1) % 3 + 1).cast("double").alias("weight"))


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Share out the words of all ``sources`` (source, source_size, weight) by weight.

    No source gets more than ``max_repeats`` times its size; what it can't take is shared
    among the others by weight. Sorted by size per weight, the capped sources come first,
    so one pass over the sorted sources (one row each) finds the level that fits.
    """
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    levels = sources.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= cap)
    fits = F.min(F.when(~F.col("capped"), F.struct(F.col("source_size") / F.col("weight"),
                                                   F.coalesce("source", F.lit("")), "level"))).over(every)
    return levels.withColumn("fits", fits["level"]).select(
        "source", "source_size", F.when(F.col("capped"), cap.cast("double")).otherwise(F.col("fits") * F.col("weight")).alias("target"))


def round_shares(parts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round each of ``parts`` (0 to 1) up with that probability, given ``draws`` from 0 to 1.

    Neighbours settle their parts between them, so about as many are rounded up in every
    stretch as its parts add up to.
    """
    up = np.zeros(len(parts), bool)
    held, at = 0.0, -1
    for i, (part, draw) in enumerate(zip(parts.tolist(), draws.tolist())):
        both = held + part
        if both < 1:
            at = i if draw * both >= held else at
            held = both
        else:
            # One of the two is rounded up, and the other one holds what is left.
            first = draw * (2 - both) < 1 - part
            up[at if first else i] = True
            at, held = i if first else at, both - 1
    # The last draw has settled a pair already; a new one decides what is still held.
    if held > 0 and mix((draws[-1:] * 2.0**53).astype(np.uint64))[0] / 2.0**64 < held:
        up[at] = True
    return up


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 7) -> np.ndarray:
    """How many documents of each size to take so that their words come closest to ``budget`` from below.

    ``sizes`` are distinct and ascending. Each size gets its share, rounded up or down by a
    seeded hash. Only as many of the documents gained by rounding up are given back as the
    exact fit needs.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    whole = counts * budget // total if total < 1 << 31 else np.floor(counts * (budget / total)).astype(np.int64)
    hashes = mix(mix(sizes.astype(np.uint64)) + np.uint64(seed % (1 << 64)))
    up = round_shares(np.clip(counts * (budget / total) - whole, 0, 1), hashes / 2.0**64) & (whole < counts)
    order = np.argsort(mix(hashes + np.uint64(1)), kind="stable")
    gained, back, best = order[up[order]], 0, None
    while True:
        taken = whole.copy()
        taken[gained[back:]] += 1
        if (sizes * taken).sum() <= budget:
            taken = _fill(sizes, counts, taken, budget, order)
            if best is None or (sizes * taken).sum() > (sizes * best).sum():
                best = taken
            if (sizes * best).sum() == budget or back == len(gained):
                return best
        # One by one at first, then in growing steps.
        back = min(len(gained), back + 1 + back // 8)


def _fill(sizes: np.ndarray, counts: np.ndarray, taken: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    """Add documents to ``taken``, trying sizes in ``order``, so that the words come closest to ``budget`` from below."""
    left, rest = counts - taken, budget - int((sizes * taken).sum())
    for i in order:
        if rest > EXACT_WORDS:
            more = min(int(left[i]), (rest - EXACT_WORDS) // int(sizes[i]))
            taken[i] += more
            left[i] -= more
            rest -= more * int(sizes[i])
    # reached[w]: the size and number of documents that first made a sum of w words.
    open_sums, size_of, number_of = np.ones(rest + 1, bool), np.zeros(rest + 1, np.int64), np.zeros(rest + 1, np.int64)
    open_sums[0] = False
    for i in order:
        if not open_sums[rest]:
            break
        size, old = int(sizes[i]), np.flatnonzero(~open_sums)
        for k in range(1, min(int(left[i]), rest // size) + 1):
            sums = old[old <= rest - k * size] + k * size
            new = sums[open_sums[sums]]
            open_sums[new], size_of[new], number_of[new] = False, i, k
            if not len(sums):
                break
    at = int(np.flatnonzero(~open_sums)[-1])
    while at:
        i, k = size_of[at], number_of[at]
        taken[i] += k
        at -= int(k * sizes[i])
    return taken


def _plan(lengths: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Full repeats and further documents (source, size, n, repeats, extra) for every length of every source."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        target, size = float(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
        repeats = int(target // size) if size else 0
        rows = rows.sort_values("size").assign(repeats=repeats, extra=0)
        words = rows["size"] > 0
        budget = round(target - repeats * size)
        if budget and words.any():
            rows.loc[words, "extra"] = fit_budget(rows.loc[words, "size"].to_numpy(), rows.loc[words, "n"].to_numpy(), budget, seed)
        return rows[["source", "size", "n", "repeats", "extra"]]

    return (lengths.join(targets, lengths["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .groupBy("source").applyInPandas(run, "source string, size long, n long, repeats long, extra long"))


def _cuts(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The hash up to which documents of each length are taken once more.

    The hashes of n documents are first counted in about sqrt(n) equal ranges; only the
    range in which the last taken one falls is sorted, so no length is sorted as a whole.
    """
    some = plan.where("extra > 0 AND extra < n").select(F.col("source").alias("s"), F.col("size").alias("z"), "n", "extra")
    share = (F.col("pick") / F.lit(float(1 << 63)) + 1) / 2
    ranged = (sized.join(broadcast_if_small(some), F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
              .withColumn("range", F.floor(share * F.ceil(F.sqrt("n")))))
    by = Window.partitionBy("s", "z")
    counted = ranged.groupBy("s", "z", "range", "extra").agg(F.count(F.lit(1)).alias("here"))
    upto = F.sum("here").over(by.orderBy("range"))
    last = (counted.withColumn("upto", upto).where("upto >= extra AND upto - here < extra")
            .select(F.col("s").alias("ls"), F.col("z").alias("lz"), F.col("range").alias("lr"),
                    (F.col("extra") - F.col("upto") + F.col("here")).alias("nth")))
    inside = ranged.select("s", "z", "range", "pick").join(
        last, F.col("s").eqNullSafe(F.col("ls")) & (F.col("z") == F.col("lz")) & (F.col("range") == F.col("lr")))
    return (inside.withColumn("place", F.row_number().over(by.orderBy("pick"))).where("place = nth")
            .select("s", "z", F.col("pick").alias("cut")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Decide how often each document is taken so that sources reach their shares of all words.

    ``weights`` holds (source, weight); by default ``position_weights``. Sources without a
    weight are left out. Returns the input rows with size, source_size, target and times. The same rows and seed give the same
    mix. A null source is a source of its own; a null or blank text has size 0 and adds
    nothing; rows that repeat a doc_id and size are taken together. Input columns of
    the added names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "times")
    pick = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(docs.select("source", text_size().alias("size"), pick.alias("pick")), "mix-sizes")
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    weights = (position_weights(docs) if weights is None else weights).select(F.col("source").alias("named"), "weight")
    targets = stored(source_targets(totals.join(weights, F.col("source").eqNullSafe(F.col("named"))).drop("named"), max_repeats),
                     "mix-targets")
    plan = stored(_plan(lengths, targets, seed), "mix-plan")
    cuts = _cuts(sized, plan)
    rules = stored(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")), "left")
        .join(targets.select(F.col("source").alias("t"), "source_size", "target"), F.col("source").eqNullSafe(F.col("t")))
        .select(F.col("source").alias("s"), F.col("size").alias("z"), "source_size", "target", "repeats",
                F.when(F.col("extra") == F.col("n"), F.lit((1 << 63) - 1)).otherwise(F.col("cut")).alias("cut")), "mix-rules")
    more = F.when(pick <= F.col("cut"), 1).otherwise(0)
    return (docs.withColumn("size", text_size())
            .join(broadcast_if_small(rules), F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
            .withColumn("times", F.when(F.col("size") > 0, F.col("repeats") + more).otherwise(0).cast("long"))
            .drop("s", "z", "repeats", "cut"))
