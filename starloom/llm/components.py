"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Alternates two steps until nothing changes.  In the first, every node
    hands its larger neighbours to its smallest neighbour; in the second, its
    smaller ones.  Chains shorten by a factor in each round, so that the
    number of rounds grows with the logarithm of the longest chain.  No step
    gathers a node's neighbours in one place: it needs their minimum only.
    Nodes without links are not in the result.
    """
    edges = checkpointed(links.where("a <> b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` links that join the same of ``n`` items as the given links do."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]
