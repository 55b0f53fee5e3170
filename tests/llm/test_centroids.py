"""Clusters against measuring every distance. All vectors are made up."""

import hashlib

import numpy as np

from trendlens.llm import centroids as C
from trendlens.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def brute(rows, k, rounds, seed, dims):
    """Lloyd's algorithm in Python's integers."""
    kept = [(i, [int(np.floor(np.float64(np.float32(x)) * 1024)) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centers = [v for _, v in kept[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))
    for _ in range(rounds):
        groups = [[v for _, v in kept if near(v)[1] == j] for j in range(len(centers))]
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    return {(i, near(v)[1], near(v)[0]) for i, v in kept}, centers


def test_clusters_equal_measuring_everything(spark):
    r = np.random.default_rng(1)
    centers = r.normal(size=(6, 8))
    rows = [(i, (centers[i % 6] + r.normal(size=8) * 0.2).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # copies: ties, and pivots that lie together
    rows += [(400, None), (401, []), (402, [1.0] * 7), (403, [float("nan")] * 8), (404, [float("inf")] * 8), (405, [None] * 8)]
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], SCHEMA).repartition(5)
    for k, rounds in ((8, 4), (3, 0)):
        found = cluster_vectors(df, k, rounds, dims=8)
        want, centers_ = brute(rows, k, rounds, 3, 8)
        assert {tuple(row) for row in found.vectors.collect()} == want
        assert found.centroids.tolist() == centers_


def test_bounds_hold_and_save_measuring():
    r = np.random.default_rng(2)
    centers = r.normal(size=(20, 64)) * 300
    points = np.floor(centers[r.integers(0, 20, 4000)] + r.normal(size=(4000, 64)) * 20).astype(np.int64)
    centroids, pivots = np.floor(centers).astype(np.int64), points[:8]
    to_pivots = C.pivot_distances(points, pivots)
    all_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (C.lower_bounds(to_pivots, centroids, pivots) <= all_distances).all()
    cluster, distance, measured = C.nearest(points, to_pivots, centroids, pivots)
    assert (cluster == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()
    assert measured < 0.25 * all_distances.size


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 0)], SCHEMA)
    assert cluster_vectors(none).vectors.count() == 0
    two = spark.createDataFrame([(None, [0.5] * 64, 0), (1, [0.25] * 64, 0), (1, [0.25] * 64, 0)], SCHEMA)
    rows = [tuple(row) for row in cluster_vectors(two).vectors.collect()]
    assert sorted(rows, key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
