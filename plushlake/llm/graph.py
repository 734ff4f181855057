"""Connected components, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.llm.storage import saved


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 and links left[i] - right[i], each node's smallest reachable node."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        if (root[left] == low).all() and (root[right] == low).all():
            return root
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, before[side], low)
        root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (smallest node reachable) for every node of ``links`` (a, b).

    Every node repeatedly hands its larger neighbours, then its smaller ones, to the smallest
    of them, until all components are stars; long chains shorten by half each time.  The
    smallest neighbours are written first, so that Spark can split the join of a node with
    very many neighbours.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "least-neighbours")
        if state == (state := least.agg(F.count("*"), F.sum(F.xxhash64("a", "low") % (1 << 31))).first()):
            return least.select(F.col("a").alias("node"), F.col("low").alias("component"))
        larger = saved(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "larger-links")
        least = saved(larger.groupBy("a").agg(F.min("b").alias("low")), "least-smaller")
        smaller = larger.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.union(least).distinct(), "links")
