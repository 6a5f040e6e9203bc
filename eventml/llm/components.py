"""Connected components of a graph that is given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import checkpointed


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours over to the smallest node it knows."""
    near = _both_ways(edges)
    # a table of its own, so that a node with very many neighbours can be split in the join
    least = checkpointed(near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")))
    return near.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours, and itself, over to the smallest of them."""
    down = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    least = checkpointed(down.groupBy("a").agg(F.min("b").alias("m")))
    moved = down.join(least, "a").selectExpr("b AS a", "m AS b").union(least.selectExpr("a", "m AS b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is linked to, directly or through others.

    ``edges`` has two columns of one orderable type. Self-links, repeated and
    null pairs don't matter. Returns ``node, component`` for nodes with at least
    one link to another node. Large and small star steps alternate until every
    component is a star around its smallest node; that takes about as many
    rounds as the logarithm of the longest chain, and no node's links ever need
    to be in one task.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = checkpointed(edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    seen = None
    while True:
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.selectExpr("a AS node", "b AS component").union(
                edges.selectExpr("b AS node", "b AS component").distinct())
        seen = state
