"""Connected components of a large graph, by alternating large and small stars.

Each round links every node's neighbours to the smallest node it sees: first the larger
neighbours, then the smaller ones.  Chains shrink fast, so a few rounds suffice, each of
them two joins over the links that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.frames import keep


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node."""
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a <> b").distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = keep(small.select("a", F.col("low").alias("b"))
                     .unionByName(small.filter("b > low").select(F.col("b").alias("a"),
                                                                 F.col("low").alias("b")))
                     .distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
