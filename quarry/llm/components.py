"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a - b`` as stars: every node but the smallest of its component, with that
    smallest node. Far fewer links, and the same components."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of all nodes with a link, from
    links ``a - b`` in any direction, with repeats or loops.

    Every round gives each node its smallest neighbour as parent, links its other
    neighbours to that parent and then moves it to its grandparent, so paths halve. Rounds
    end when all trees are stars. Sums per node are built before the shuffle, and the
    tables joined are checkpoints, so Spark can split a parent that most nodes share.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
             .distinct().checkpoint())
    while True:
        parents = edges.groupBy("node").agg(F.min("up").alias("parent")).checkpoint()
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        moved = parents.join(above, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("up"), F.col("grandparent").isNotNull().alias("open"))
        others = edges.join(parents, "node").where("up != parent").select(
            F.greatest("up", "parent").alias("node"), F.least("up", "parent").alias("up"), F.lit(True).alias("open"))
        edges = moved.unionByName(others).groupBy("node", "up").agg(F.max("open").alias("open")).checkpoint()
        if edges.where("open").isEmpty():
            return edges.select("node", F.col("up").alias("component"))
        edges = edges.drop("open")
