"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.store import saved


def _star(links: DataFrame, smaller: bool) -> DataFrame:
    """Tie each node's larger (or ``smaller``) neighbours to its least neighbour instead of to itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if smaller:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = both.join(least, "a").where(F.lit(smaller) | (F.col("b") > F.col("a"))).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if smaller:
        tied = tied.union(least.select("a", F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from links ``a``, ``b``.

    Each round ties nodes to smaller ones, in a number of rounds that grows with
    the logarithm of the longest chain, until every component is one star.
    Nodes without links to others are left out.
    """
    now, before = saved(links.select("a", "b").where("a != b").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return now.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        before = state
        now = saved(_star(_star(now, smaller=False), smaller=True), "links")
