"""Connected components: of links too many for one machine, and of the few inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both long).

    ``component`` is the smallest node reachable. Links with a null end are ignored; a node
    linked only to itself, or to nothing, isn't returned.

    Large-star and small-star steps (Kiveris et al., 2014) alternate: each replaces links by
    links to a smaller neighbour, until every node points at the smallest one. A step is a
    minimum per node, which Spark combines before the shuffle, and a join, which adaptive
    execution splits where one node has a large share of the links. The number of rounds
    grows with the logarithm of the longest chain.
    """
    stars = stored(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    state = _state(stars)
    while True:
        stars = stored(_small_star(_large_star(stars)))
        before, state = state, _state(stars)
        if state == before:
            break
    nodes = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(stars.select("low", "low").distinct())


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest of the node and its neighbours."""
    smallest = stars.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    joined = stars.join(smallest, F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of those neighbours."""
    smallest = stars.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    others = stars.join(smallest, F.col("high") == F.col("node")).where(F.col("low") != F.col("least"))
    return others.select(F.col("low").alias("high"), F.col("least").alias("low")).union(smallest).distinct()


class LocalComponents:
    """Components of the nodes 0 to n - 1 inside one task; ``label`` is each one's smallest node."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link ``a[i]`` with ``b[i]`` for every i."""
        while True:
            one, other = self.label[a], self.label[b]
            apart = one != other
            if not apart.any():
                return
            a, b, one, other = a[apart], b[apart], one[apart], other[apart]
            np.minimum.at(self.label, np.maximum(one, other), np.minimum(one, other))
            while not np.array_equal(further := self.label[self.label], self.label):
                self.label = further
