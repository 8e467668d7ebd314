"""Connected components, in a task for a block of links and across tasks for all of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.session import new_run_dir


def block_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` nodes and links between their positions, each node's smallest reachable position."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        low, high = np.minimum(a, b), np.maximum(a, b)
        open_ = low != high
        left, right, low, high = left[open_], right[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
    return root


class LinkFold:
    """Collects links between ``n`` positions, folding them into components before they take much memory."""

    def __init__(self, n: int, held: int = 1_000_000):
        self.root, self.limit = np.arange(n), held
        self.left: list[np.ndarray] = []
        self.right: list[np.ndarray] = []
        self.held = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self.left.append(left)
        self.right.append(right)
        self.held += len(left)
        if self.held > self.limit:
            self.fold()

    def fold(self) -> np.ndarray:
        """Each position's smallest reachable position so far."""
        if self.left:
            every = np.arange(len(self.root))
            self.root = block_roots(len(every), np.concatenate([*self.left, every]), np.concatenate([*self.right, self.root]))
            self.left, self.right, self.held = [], [], 0
        return self.root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link.

    ``links`` has bigint columns ``a`` and ``b``; order, repeats and loops do
    not matter. Returns ``node`` and ``root``, one row per node that is not its
    own root. Each round hangs every node's larger neighbours on its smallest
    neighbour, then every node's smaller neighbours (alternating stars), so the
    number of rounds grows with the logarithm of the longest chain. Rounds are
    written to the shared folder, which cuts the lineage and survives the loss
    of an executor. A null node takes no part.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def saved(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        df.write.mode("overwrite").parquet(f"{folder}/{step}")
        df = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        mark = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return df, tuple(mark)

    canonical = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, mark = saved(canonical, 0)
    step = 0
    while mark[0]:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges, seen = saved(small, step)
        if seen == mark:
            break
        mark = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
