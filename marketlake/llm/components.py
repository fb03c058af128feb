"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.llm.batches import discard, stored


def _smallest(links: DataFrame) -> DataFrame:
    """(a, least): the smallest of each node and its neighbours, for links (a, b)."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(id, root) for each node of the links (a, b); the root is the smallest id of the component.

    Each step links nodes to the smallest node that they know, so that components shrink to stars in a number of steps
    that grows with the logarithm of their size. Only links are kept: no component is ever gathered in one place.
    """
    # Every step reads its links several times, so the first ones are written too.
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state, last = None, links
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.filter("a != b")
        least = _smallest(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
        seen = Observation()
        links = stored(small.filter("a != b").distinct().observe(
            seen, F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "components")
        discard(last)
        last = links
        before, state = state, seen.get
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
