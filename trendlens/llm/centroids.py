"""Cluster vectors around centroids, leaving out distances that Ptolemy's inequality rules out.

For any four points x, c, p and q of a Euclidean space,
``|x - c| * |p - q| >= | |x - p| * |c - q| - |x - q| * |c - p| |``. The distances of every vector
to a few fixed pivots p, q are measured once and stored with it. In each round they bound its
distance to every centroid from below, and only centroids that the bounds leave open are
measured. Bounds are rounded down and the rest is integer arithmetic, so the result is exact.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import stored

# Components become integers: this many steps to 1.
SCALE = 1024
# Components beyond this are out of range: squared distances would not fit 64 bits.
MAX_COMPONENT = 1 << 24
MAX_PIVOTS = 8
# Vectors are compared with all centroids in blocks of about this many pairs.
BLOCK_PAIRS = 500_000
# Covers all rounding of a bound; each of its few steps errs by less than 2 ** -51 of its terms.
SLACK = 2.0 ** -46


@dataclass
class Clusters:
    """``vectors`` has vec_id, cluster and distance (squared); ``centroids`` are the final ones."""

    vectors: DataFrame
    centroids: np.ndarray


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the point in the same row of ``others``, in integers."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each point to each pivot."""
    return np.sqrt(np.stack([squared(points, p) for p in pivots], axis=1).astype(np.float64)) if len(pivots) else np.zeros((len(points), 0))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each point and centroid a number that their squared distance is not below."""
    between = pivot_distances(centroids, pivots)
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, q in itertools.combinations(range(len(pivots)), 2):
        apart = math.sqrt(int(squared(pivots[p:p + 1], pivots[q:q + 1])[0]))
        if apart:
            one, two = to_pivots[:, p, None] * between[None, :, q], to_pivots[:, q, None] * between[None, :, p]
            np.maximum(bounds, (np.abs(one - two) - SLACK * (one + two)) / apart, out=bounds)
    return bounds * bounds * (1 - SLACK)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each point (ties: the smaller number), its squared distance, and how many were measured.

    The centroid with the lowest bound is measured first; then every one whose bound is not above that.
    """
    cluster, distance, measured = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64), 0
    step = max(1, BLOCK_PAIRS // max(1, len(centroids)))
    for a in range(0, len(points), step):
        block = points[a:a + step]
        bounds = lower_bounds(to_pivots[a:a + step], centroids, pivots)
        rows, first = np.arange(len(block)), bounds.argmin(axis=1)
        best, at = squared(block, centroids[first]), first.copy()
        open_ = bounds <= best[:, None]
        open_[rows, first] = False
        measured += len(block) + int(open_.sum())
        for c in range(len(centroids)):
            left = np.flatnonzero(open_[:, c])
            left = left[bounds[left, c] <= best[left]]
            found = squared(block[left], centroids[c])
            better = (found < best[left]) | (found == best[left]) & (c < at[left])
            best[left[better]], at[left[better]] = found[better], c
        cluster[a:a + step], distance[a:a + step] = at, best
    return cluster, distance, measured


def _points(batch: pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(kind, copy=False).reshape(len(batch), -1) if len(batch) else np.zeros((0, 1), kind)


def integer_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """vec_id and point: whole steps of 1 / ``SCALE``, rounded down, of each usable vector.

    Usable are vectors with ``dims`` components, all of them finite numbers in range.
    """
    usable = (F.size("embedding") == dims) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < MAX_COMPONENT), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", steps.alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes with the seed; null ids come last."""
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.orderBy(by_hash.asc_nulls_last(), "point").limit(k).collect()
    return np.array([row["point"] for row in chosen], np.int64)


def _means(points: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """New centroids: the floor of each cluster's mean; a cluster without vectors keeps its own.

    Every task adds up its vectors first, so a cluster that holds most of them is no burden.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            own = _points(batch, "point", np.int64)
            cluster, _, _ = nearest(own, _points(batch, "to_pivots", np.float64), centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                sums[c] += own[cluster == c].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, centroids.shape[1])), pa.array(np.tile(np.arange(centroids.shape[1]), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], centroids.shape[1]))], names=["cluster", "place", "total", "n"])

    parts = points.select("point", "to_pivots").mapInArrow(run, "cluster long, place long, total long, n long")
    means = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        means[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return means


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64) -> Clusters:
    """Group vectors (vec_id, embedding) around ``k`` centroids in ``rounds`` rounds (Lloyd's algorithm).

    Components count in steps of 1 / ``SCALE``; distances are squared and in those steps. The
    first centroids are chosen by hash and also serve as pivots. Vectors that are null, of
    another length, or with a component that is null, not finite or beyond 16,383 are left
    out. Rows with the same id are vectors of their own. With fewer than ``k`` usable vectors
    there are fewer clusters, and none without any. Other columns are ignored.
    """
    points = integer_vectors(vectors, dims)
    centroids = first_centroids(points, k, seed)
    if not len(centroids):
        return Clusters(points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    pivots = centroids[:MAX_PIVOTS].copy()
    id_kind = points.schema["vec_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivot_distances(_points(batch, "point", np.int64), pivots)
            ends = pa.array(np.arange(len(batch) + 1) * len(pivots), pa.int32())
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(ends, pa.array(found.ravel())))

    measured = stored(points.mapInArrow(measure, f"vec_id {id_kind}, point array<int>, to_pivots array<double>"), "pivots")
    for _ in range(rounds):
        centroids = _means(measured, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, _ = nearest(_points(batch, "point", np.int64), _points(batch, "to_pivots", np.float64), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return Clusters(stored(measured.mapInArrow(assign, f"vec_id {id_kind}, cluster int, distance long"), "clusters"), centroids)
