"""Connected components by alternating large-star and small-star steps.

Each step points neighbours at the smallest node they share, until every component
is a star around its smallest node.  The number of rounds grows with the logarithm
of the graph, not with the length of its longest chain, and the loop ends only when
no edge leads on to another.  Edges are written as a table in the shared work folder
each round, so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    around = _both_ways(edges)
    least = around.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return around.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (``dst`` < ``src`` on every edge)."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    others = edges.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.unionByName(least.withColumnRenamed("least", "dst"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has edges from others only, or a single edge of its own."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("met")).union(edges.select("dst", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg((F.sum("out") + F.max("met")).alias("n")).where("n > 1").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """(node, component): component is the smallest node id reachable from the node.

    ``nodes`` has one column ``node``; ``edges`` has columns ``src`` and ``dst``.
    """
    ordered = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    stars = materialize(ordered.distinct(), "component-edges")
    while not _are_stars(stars):
        stars = materialize(_small_star(_large_star(stars).distinct()).distinct(), "component-edges")
    found = stars.select(F.col("src").alias(node), F.col("dst").alias("_least"))
    return nodes.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("_least", node).alias("component")
    )
