"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.session import reliable_checkpoint


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them.

    A large star moves the larger neighbours, a small star the smaller ones
    and the node itself.  The minimum is aggregated before the shuffle, so a
    node with very many neighbours costs one row per task there.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.where("b > a") if large else near
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        linked = linked.union(least.select("a", F.col("m").alias("b")))
    return linked.where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for links ``a``, ``b`` of type long.

    Only nodes with a link to another node appear.  The graph stays
    distributed; each round is checkpointed in the shared folder, so a lost
    executor repeats one round at most.
    """
    edges = reliable_checkpoint(edges.where("a <> b").select("a", "b").distinct())
    before = _state(edges)
    while before[0]:
        edges = reliable_checkpoint(_star(_star(edges, large=True), large=False))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` points, for links between two index arrays."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        while not np.array_equal(jumped := root[root], root):
            root = jumped
        if np.array_equal(root, before):
            break
        live = root[left] != root[right]
        left, right = left[live], right[live]
    return root
