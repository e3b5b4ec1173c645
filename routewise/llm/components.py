"""Connected components of links, within one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import staged


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least node that the links ``a[i] - b[i]`` reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(label, before):
            return label


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (``a, b``, longs); the component is its least node.

    Each round points every node at the least neighbour of its neighbourhood and links
    those neighbours to it (alternating over larger and smaller ends), which
    shortens paths by a constant factor. Rounds shuffle links only and are written to the
    shared checkpoint folder. Sums over the links tell when nothing changes.
    """
    pairs = links.where("a is not null and b is not null and a <> b")
    pairs = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Larger ends: each neighbour above a node is linked to the node's least neighbour.
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller ends: a node and its neighbours below it are linked to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(least, "a")
        small = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        pairs = staged(small, "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select("b").distinct()
    return pairs.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
