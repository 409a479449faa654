"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratioflow.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): the component is
    the smallest node reachable.

    Alternates two steps until the links no longer change: every node's
    larger neighbours are linked to the smallest node around it, then its
    smaller neighbours are.  Each step keeps the components and flattens
    chains, so the number of rounds grows with the logarithm of the longest
    chain, and each round is two aggregates and two joins over the links.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        links = saved(small, "links")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    ends = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return ends.union(links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Count and an order-free hash sum of the links: equal for equal tables."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
