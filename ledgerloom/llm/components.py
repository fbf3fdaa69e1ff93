"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.files import saved


def _state(edges: DataFrame) -> tuple:
    """The number of links and two checksums of them: equal for equal tables."""
    link = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(link), F.sum(F.shiftright(link, 32))).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked id: ``id`` and ``component``, the smallest id that its links reach.

    Each round moves links to the smallest known neighbour of both ends (large star, then small star), so
    chains shorten by a constant factor and the rounds grow with the logarithm of the longest chain. Links
    with a null end and links of an id with itself are ignored.
    """
    links = links.where(F.col(a) != F.col(b))
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("v", "u")).alias("u"), F.col("m").alias("v"))
        edges = saved(small.where("u != v").distinct(), "links")
        now = _state(edges)
        if now == state:
            break
        state = now
    found = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return found.union(edges.select("v", "v").distinct())
