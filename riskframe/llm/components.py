"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import scratch_dir


#: Edges per partition of a checkpoint; fewer, larger files keep each round's shuffles small.
PARTITION_EDGES = 250_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def _settled(edges: DataFrame) -> bool:
    """Whether every node either is a root or has one edge, to its root."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return nodes.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that is not the smallest of its component, over edges (a, b).

    Large-star and small-star steps alternate until the edges are stars around
    the smallest node of each component.  A node with many neighbours is
    handled by sums and joins, never as one group.  Each round is checkpointed
    in the shared folder, so a lost executor costs one round.
    """
    scratch_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while not _settled(edges):
        parts = 1 + edges.count() // PARTITION_EDGES
        edges = _small_star(_large_star(edges.coalesce(parts))).distinct().coalesce(parts).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
