"""Groups of rows connected by links, for any number of links.

Links are turned into stars in alternating steps: each node's larger neighbours
are tied to its smallest neighbour, then its smaller ones are. When nothing
changes, every node hangs on the smallest node of its group. Each step is a
grouping and a join over stored tables; nothing is gathered.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each linked node but the smallest of its group, from (a, b) links.

    ``component`` is the smallest node that can be reached.
    """
    folder = work_dir(links.sparkSession, "components")
    steps = 0

    def store(df: DataFrame) -> DataFrame:
        nonlocal steps
        steps += 1
        return written_table(df, os.path.join(folder, f"step-{steps}"))

    def tie(pairs: DataFrame) -> DataFrame:
        """Ties the far end of each (at, to) pair to the smallest node next to or at ``at``."""
        least = store(pairs.groupBy("at").agg(F.min("to").alias("least")).withColumn("least", F.least("at", "least")))
        return pairs.join(least, "at")

    def figures(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, figures(edges)
    while now != before:
        both = edges.select(F.col("a").alias("at"), F.col("b").alias("to")).union(edges.select("b", "a"))
        large = store(tie(both).where("to > at").select(F.col("to").alias("a"), F.col("least").alias("b")).distinct())
        down = tie(large.select(F.col("a").alias("at"), F.col("b").alias("to")))
        edges = store(down.where("to <> least").select(F.col("to").alias("a"), F.col("least").alias("b"))
                      .union(down.select("at", "least")).distinct())
        before, now = now, figures(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def tie_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of items a[i] and b[i]; ``root`` has each item's smallest group member."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(further := root[root], root):
            root = further
