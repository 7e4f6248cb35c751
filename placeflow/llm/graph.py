"""Connected components of large link tables, and of small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.tables import materialize


def local_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of ``nodes`` numbered nodes over links a-b."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (``a``, ``b``): columns ``node``, ``component``.

    The component is its smallest node.  Each round contracts the graph: a node joins
    the neighbour, or itself, that comes first in an order drawn by hash for that round, and
    links between merged nodes vanish.  On average a fixed share of the nodes goes
    away each round, whatever the shape of the graph.  Links and labels are written
    to the shared folder after each round; only a count reaches the driver.
    """
    both = links.where("a <> b").select("a", "b")
    both = materialize(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct(), "links")
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    turn = 0
    while not both.isEmpty():
        turn += 1
        order = F.xxhash64("b", F.lit(turn))
        nearest = both.groupBy("a").agg(F.min(order).alias("first"),
                                        F.min_by("b", order).alias("to"))
        merged = materialize(nearest.select("a", F.when(
            F.xxhash64("a", F.lit(turn)) <= F.col("first"), F.col("a")).otherwise(F.col("to"))
            .alias("to")), "merged")
        labels = materialize(
            labels.join(merged, F.col("label") == F.col("a"), "left")
            .select("node", F.coalesce("to", "label").alias("label")), "labels")
        ends = merged.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        both = materialize(both.join(merged, "a").join(ends, "b").where("to <> to_b")
                           .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(),
                           "links")
    smallest = labels.groupBy(F.col("label").alias("of")).agg(F.min("node").alias("component"))
    return labels.join(smallest, F.col("label") == F.col("of")).select("node", "component")
