"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.config import materialize


def connected_components(links: DataFrame, stage: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (``a, b``); the component is its least node.

    Each round links the neighbours above a node, then the node itself and those
    below it, to the least of them, so that paths shrink by a constant factor.
    Rounds shuffle links only. ``stage`` stores the links of a round and cuts
    their lineage. A sum over the links tells when nothing changes any more.
    """
    linked = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stage(linked.distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("low"))
        ends = above.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        pairs = stage(ends.where("a <> b").distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
