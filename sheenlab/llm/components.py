"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheenlab.llm.common import saved


def connected(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``): columns ``node`` and ``root``, its smallest node.

    Alternating star contractions: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours, until all edges point at roots.  A
    node of any degree is aggregated before the shuffle and its edges are joined in
    a splittable join; edges stay in tables, and the driver sees one checksum a
    turn.  Rows with a null end count for nothing, and an edge from a node to itself
    makes that node a component.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    now = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    lone = now.where("a = b").select("a")
    before = None
    now = now.where("a > b")
    while (state := now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = now.select("a", "b").unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        now = saved(small.select("e.*").where("a != b").distinct())
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = now.select(F.col("b").alias("node")).union(lone).select("node", F.col("node").alias("root"))
    return stars.unionAll(roots).groupBy("node").agg(F.min("root").alias("root"))


def labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``n`` - 1 joined by edges ``a`` - ``b``, the smallest node of each one's component."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root
