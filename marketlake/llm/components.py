"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BROADCAST_LINKS = 200_000  # in a graph of up to so many links, the smallest neighbours go to every task


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node that links lead to, for each node in columns a and b.

    Each pass links the neighbours of a node to the smallest of them, first the
    larger ones and then the smaller ones, until every node hangs on its root.
    The number of links never grows, and no component is gathered in one place.
    Needs a checkpoint folder, where each pass is kept.
    """

    def measured() -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    last, state = None, measured()
    while state != last:
        sent = F.broadcast if state[0] <= BROADCAST_LINKS else lambda least: least
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(sent(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        closer = links.join(sent(least), "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
        links = closer.where("a <> b").distinct().checkpoint()
        last, state = state, measured()
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())
