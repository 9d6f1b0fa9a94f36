"""Connected components of a graph given as a table of links, computed by joins.

Each round replaces the links of every node by links to the smallest neighbour (large star,
then small star; Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), until
nothing changes.  Components keep their nodes, their number of links never grows, and the
rounds needed grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.session import work_root


def _smallest(links: DataFrame) -> DataFrame:
    """Per node, the smallest of it and its neighbours; sums up before the shuffle."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (columns a, b).

    Links count in both directions and may repeat; a link from a node to itself is allowed.
    Nodes may be of any type with an order.  No links give an empty table.
    """
    work_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        # Small star: every node points its smaller neighbours, and itself, to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a != b")
        links = small.distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )
