"""Connected classes of a large graph, given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwatch.session import checkpoint_root


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked rows one label, the lowest of theirs. Each label is a row that has itself as label."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := labels[labels], labels):
            labels = further


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node of its class, for all nodes of the links ``a``, ``b`` but the roots.

    Every round joins each node to the lowest neighbour that it or a neighbour
    knows, first for higher and then for lower neighbours, until all links of a
    class lead to its root. The number of rounds grows with the logarithm of
    the longest chain. Rounds are cut apart by checkpoints, and no link leaves
    the executors.
    """
    checkpoint_root(links.sparkSession)
    state, stars = None, links.filter("a != b").select("a", "b").checkpoint()
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        down = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        stars = (
            down.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest).distinct().checkpoint()
        )
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
