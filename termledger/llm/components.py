"""Connected components of a large graph by alternating star operations.

Each round points every node at the smallest node among its neighbours, first
towards larger neighbours and then towards smaller ones, until the graph is a
set of stars whose centres are the smallest nodes. The number of rounds grows
with the logarithm of a component's size. A node with very many neighbours is
reduced by partial aggregation, and its join is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termledger.sources.store import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for each node that is not a root.

    `edges` has columns `a` and `b` of one orderable type. Self-links and
    repeated links do no harm; links with a null end are ignored.
    """
    stars = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := _summary(stars)) != before:
        before = now
        stars = stage(_towards_smaller(_towards_larger(stars)), "components")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _summary(edges: DataFrame) -> tuple:
    """Count and hash sum of a set of edges: equal for equal sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
