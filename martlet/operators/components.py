"""Groups of linked nodes in a table of links of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources.store import written


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked to, directly or through others, as ``group``.

    ``links`` has ``a`` and ``b``; nodes linked to no other one are left out.
    Every round moves links towards smaller nodes, first of a node's larger
    neighbours and then of its smaller ones, until each node is linked to the
    smallest of its group alone. That takes a number of rounds that grows with
    the logarithm of a group's length. A node with very many links is a hot
    join key, which adaptive execution splits.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("to"))
        moved = links.join(smallest, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = written(moved.union(smallest).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
                links.select("b", "b").distinct())
        before = now
