"""Connected components of a graph of any size, by alternating star contractions.

A round hangs the larger neighbours of every node on its smallest one, then the same among
smaller neighbours, until each component is one star around its smallest node. A few rounds
suffice, each shuffles the remaining edges only, and no node's neighbours are ever gathered.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources.stored import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a, b) that has a smaller neighbour.

    The component is the smallest node reachable; nodes that are missing from the result are
    their own. Loops and repeated edges don't matter; edges with a null end are ignored.
    """
    stars = store(edges.where("a != b").select(F.greatest("a", "b").alias("node"),
                                               F.least("a", "b").alias("to")).distinct(), "edges")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low"))
        large = (both.join(lowest, "node").where("to > node AND to != low")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                                           F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("e"))
                 .select("e.*").where("node != to").distinct())
        stars = store(small, "edges")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select("node", F.col("to").alias("component"))
        before = now


def lowest_linked(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of ``a`` and of ``b``, the smallest id reachable over ``linked`` (a row per a, a column per b)."""
    low_a, low_b = a.copy(), b.copy()
    far = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(low_b, np.where(linked, low_a[:, None], far).min(0))
        new_a = np.minimum(low_a, np.where(linked, new_b[None, :], far).min(1))
        if (new_a == low_a).all() and (new_b == low_b).all():
            return low_a, low_b
        low_a, low_b = new_a, new_b
