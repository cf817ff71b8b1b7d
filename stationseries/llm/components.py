"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import save


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all ends
    of ``links`` (columns ``a`` and ``b``).

    Each round first hangs every larger neighbour of a node on the node's
    smallest neighbour, then does the same with the smaller ones. The number
    of rounds grows with the logarithm of the longest chain; no component is
    ever gathered in one place.
    """
    links = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a > b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(least).filter("a > b").distinct())
        links = save(small, "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
