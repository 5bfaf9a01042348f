"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varda.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each ``a`` and its neighbours ``b`` to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    linked = edges.join(smallest, "a")
    own = smallest.select(F.col("a").alias("b"), "low")
    return linked.select("b", "low").union(own).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has two integer columns ``a`` and ``b``. Returns ``node`` and ``component`` for
    every node that is not itself the smallest of its component. Alternately links larger and
    smaller neighbours to the smallest one, until every node points to its component; the
    number of rounds grows with the logarithm of the longest path. Each round is
    checkpointed. A node with many neighbours is aggregated before the shuffle, and its rows
    are joined, not gathered.
    """
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (
            both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        edges = materialize(_to_smallest(larger).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
