"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockroom.llm.batches import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each node with the least of itself and its neighbours; ``links`` holds both directions."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _shape(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first())


def components(links: DataFrame) -> DataFrame:
    """Nodes with the least node they are linked to: ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Each round hangs every node's neighbours onto the
    least of them, first the larger ones, then the smaller. The rounds grow with the
    logarithm of the longest chain. A node with many neighbours is reduced to its
    minimum in every task before any shuffle, and joined back as a skewed join.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    shape = _shape(links)
    while shape[0]:
        both = _both_ways(links)
        links = (both.filter("b > a").join(_least_neighbour(both), "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct())
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        joined = down.join(least, "a")
        links = stored(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(joined.select("a", F.col("least").alias("b")))
                       .filter("a <> b").distinct(), "links")
        shape, before = _shape(links), shape
        if shape == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
