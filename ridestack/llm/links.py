"""Connected components over links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.shared import written

# The smallest neighbours are written before the join: Spark can then split the
# links of a node that has very many.


def _link_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node among its neighbours and itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = written(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    neighbours = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.union(least.select("a", "least")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` holds pairs (a, b) of integers in any order.  The two steps above
    alternate until nothing changes; few rounds turn the links into stars around
    the roots, and no node's neighbours are ever gathered in one place.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = written(ordered, "links"), None
    while True:
        # Unchanged links have the same count and the same sum of hashes.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now, before = written(_link_smaller(_link_larger(now)), "links"), state
