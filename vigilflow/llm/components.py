"""Connected components of a graph of links, by alternating star contractions.

Every round hangs each node's larger neighbours on its smallest one, then each
node and its smaller neighbours on their smallest. Rounds are few (about the
square of the logarithm of the largest component) and the number of links never
grows, whatever the shape of the graph. Minima are combined before the shuffle
and joined back to the links, so a node with very many links is never gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(pairs: DataFrame) -> DataFrame:
    """Replace each (node, other) by a link from ``other`` to the smallest of node and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return (pairs.join(lowest.withColumn("low", F.least("node", "low")), "node")
            .select("node", "other", "low"))


def smallest_reachable(links: DataFrame, one: str, other: str) -> DataFrame:
    """``(node, component)``: each linked node with the smallest node that links lead to.

    Nodes without links, or only linked to themselves, do not appear. Repeated
    links and links with a null end change nothing.
    """
    edges = (links.filter(F.col(one) != F.col(other))
             .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("other"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        large = (_hang(both).filter(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        hung = _hang(large)
        edges = (hung.select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .union(hung.select("node", F.col("low").alias("other")))
                 .filter("node != other").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now
