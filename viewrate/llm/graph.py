"""Connected components of links between documents, with no node's links gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrate.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is the least node of its component.

    ``links`` has long columns ``a`` and ``b``.  Each round hands the larger neighbours of a node to its
    least neighbour, then does the same among the smaller ones, until only stars are left; the number
    of rounds grows with the logarithm of the longest chain.  Minima are taken before rows move,
    and the joins that hand out links can be split where a node has very many.
    """
    stars = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = _print(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = kept(small.distinct())
        after = _print(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _print(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
