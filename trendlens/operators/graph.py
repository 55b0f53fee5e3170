"""The mention graph: who mentions whom, influence ranking and communities.

Both algorithms iterate DataFrame joins and aggregations. Every few iterations the result is
checkpointed to the shared checkpoint folder, so the lineage stays short and a lost executor
recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.reports import mentions
from trendlens.session import materialize, shuffle_partitions

# PageRank steps between two checkpoints.
STEPS_PER_QUERY = 10
# A small graph is spread over few tasks, since each of the many steps starts them anew.
EDGES_PER_TASK = 250_000


def mention_edges(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct edges author -> mentioned account (src, dst), without self-loops.

    A handle counts only when exactly one user has it (case-insensitively).
    """
    # Edges are distinct, so repeats collapse before the join: a handle mentioned in a third
    # of all posts reaches the join once per distinct author.
    m = mentions(tweets, ["author_id"]).distinct()
    handles = (users.where(F.col("user_name").isNotNull())
               .groupBy(F.lower("user_name").alias("handle"))
               .agg(F.count(F.lit(1)).alias("_n"), F.first("user_id").alias("user_id"))
               .where(F.col("_n") == 1).select("handle", "user_id"))
    edges = m.join(handles, "handle").select(F.col("author_id").alias("src"), F.col("user_id").alias("dst"))
    return edges.where(F.col("src") != F.col("dst")).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank with uniform teleport; dangling nodes spread their score over all nodes.

    Iterates until the L1 change of the score vector is below ``tol``. Scores sum to 1.
    What dangling nodes spread reaches all nodes alike, so it only scales the scores: the steps
    leave it out and the end result is scaled to 1. No step then needs a number from the one
    before it, and ``STEPS_PER_QUERY`` of them run as one query.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("src", "dst"))
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), edges.count() // EDGES_PER_TASK + 1)
    with shuffle_partitions(spark, parts):
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        # Nodes, scores and edge weights share one hash partitioning by node id, so the
        # joins of a step need no exchange; only the inflow aggregation shuffles.
        nodes = nodes.repartition(parts, "id").cache()
        n = nodes.count()
        if n == 0:
            return nodes.select(F.col("id").alias("user_id"), F.lit(0.0).alias("score"))
        degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
        weights = (edges.join(degrees, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w"))
                   .repartition(parts, "src").cache())
        ranks, change, total = nodes.select("id", F.lit(1.0 / n).alias("score")), 1.0, 1.0
        # Scaling both vectors to a sum of 1 at most doubles their distance.
        while 2 * change >= tol * total:
            for _ in range(STEPS_PER_QUERY):
                last = ranks
                inflow = (weights.join(ranks.select(F.col("id").alias("src"), "score"), "src")
                          .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("w") * F.col("score")).alias("inflow")))
                ranks = nodes.join(inflow, "id", "left").select(
                    "id", (F.lit((1 - damping) / n) + F.coalesce("inflow", F.lit(0.0))).alias("score"))
            ranks = materialize(ranks.join(last.select("id", F.col("score").alias("old")), "id"))
            change, total = ranks.agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score")).first()
            ranks = ranks.select("id", "score")
        nodes.unpersist()
        weights.unpersist()
    return ranks.select(F.col("id").alias("user_id"), (F.col("score") / F.lit(total)).alias("score"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (src, dst) edges: each node's id and its component's smallest id.

    Alternates two steps until every node points at its root alone. The large-star step points every
    larger neighbour of a node at the smallest one, the small-star step does so for the
    node itself and its smaller neighbours. Chains shrink by half or more each time, so
    even long ones need few rounds, and every round ends in at most as many edges.
    """
    def neighbours(df):
        return df.select("src", "dst").union(df.select(F.col("dst").alias("src"), F.col("src").alias("dst")))

    def smallest(df):
        return df.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))

    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    edges, finished = materialize(edges.select("src", "dst").distinct()), False
    while not finished:
        both = neighbours(edges)
        large = (both.join(smallest(both), "src").where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())
        down = large.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        small = down.join(smallest(down), "src")
        edges = materialize(small.select(F.col("dst").alias("src"), F.col("root").alias("dst"))
                            .union(small.select("src", F.col("root").alias("dst"))).distinct())
        # Every root points at itself, so once each node has one edge, all edges end at roots.
        finished = edges.groupBy("src").count().where("count > 1").isEmpty()
    nodes = edges.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("component"))
    return nodes


def connected_components(edges: DataFrame) -> DataFrame:
    """Communities of accounts: every account with the smallest id it is connected to."""
    return components(edges).select(F.col("id").alias("user_id"), "component")
