"""Each listener's best unheard tracks by learned taste: exact, without scoring every pair.

A score is the product of a listener's and a track's factors. Tracks lie in
bunches of similar factors, and no track of a bunch can score more than its
centre and radius allow. A bunch is therefore only scored for listeners whose
n-th best track so far is not above that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import new_run_dir, ship_package

#: Tracks in a bunch, tracks in a block that is searched at once, and listeners who search together.
BUNCH, BLOCK, LISTENERS = 256, 262_144, 2_048

NOTHING = np.iinfo(np.int64).min


def bunched(factors: np.ndarray) -> np.ndarray:
    """An order of the rows in which each run of ``BUNCH`` rows lies close together."""

    def halved(rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= BUNCH:
            return [rows]
        own = factors[rows]
        widest = np.linalg.eigh(np.atleast_2d(np.cov(own, rowvar=False)))[1][:, -1]
        rows = rows[np.argsort(own @ widest, kind="stable")]
        middle = -(-len(rows) // (2 * BUNCH)) * BUNCH
        return halved(rows[:middle]) + halved(rows[middle:])

    return np.concatenate(halved(np.arange(len(factors))))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _flipped(bits: np.ndarray) -> np.ndarray:
    """The bits of 32-bit floats as numbers of the same order, and back."""
    return np.where(bits < 0, bits ^ 0x7FFFFFFF, bits)


def _keys(scores: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the scores; of equal scores, that of the smaller item is larger."""
    return (_flipped((scores + np.float32(0)).view(np.int32).astype(np.int64)) << 32) - items


def _scores_and_items(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    high = -(-keys >> 32)
    return _flipped(high).astype(np.int32).view(np.float32), ((high << 32) - keys).astype(np.int32)


class TasteSearch:
    """The ``n`` best unheard items of some users, over the blocks of items seen so far."""

    def __init__(self, users: np.ndarray, factors: np.ndarray, heard: pa.Array, n: int):
        self.users, self.factors, self.lengths = users, factors, np.linalg.norm(factors.astype(np.float64), axis=1)
        owner = np.repeat(np.arange(len(users)), heard.value_lengths().to_numpy(zero_copy_only=False))
        self.heard = np.sort((owner << 32) + heard.flatten().to_numpy(zero_copy_only=False))
        self.best = np.full((len(users), n), NOTHING)
        self.least = np.full(len(users), -np.inf, np.float32)  # score of the n-th best
        self.scored = 0

    def add(self, items: np.ndarray, factors: np.ndarray) -> None:
        """Search a block of items in the order of ``bunched``."""
        starts = np.arange(0, len(items), BUNCH)
        sizes = np.diff(np.append(starts, len(items)))
        centres = np.add.reduceat(factors.astype(np.float64), starts) / sizes[:, None]
        radii = np.maximum.reduceat(np.linalg.norm(factors - np.repeat(centres, sizes, axis=0), axis=1), starts)
        radii += 1e-5 * (radii + np.linalg.norm(centres, axis=1))  # more than scores are rounded by
        most = self.factors @ centres.T + self.lengths[:, None] * radii
        first = most.argmax(axis=1)
        for promising in (True, False):
            for bunch, start in enumerate(starts):
                users = np.flatnonzero(((first == bunch) == promising) & (most[:, bunch] >= self.least))
                if len(users):
                    self._score(users, items[start:start + BUNCH], factors[start:start + BUNCH])

    def _score(self, users: np.ndarray, items: np.ndarray, factors: np.ndarray) -> None:
        own = self.factors[users]
        scores = np.zeros((len(users), len(items)), np.float32)
        for a, b in zip(own.T, factors.T):  # one by one, so that equal factors get equal scores
            scores += a[:, None] * b
        self.scored += scores.size
        good = scores >= self.least[users][:, None]
        some = good.any(axis=1)
        users, scores, good = users[some], scores[some], good[some]
        row, column = np.nonzero(good)
        pairs = (users[row] << 32) + items[column]
        if len(self.heard):
            new = self.heard[np.minimum(np.searchsorted(self.heard, pairs), len(self.heard) - 1)] != pairs
            row, column = row[new], column[new]
        keys = np.full(scores.shape, NOTHING)
        keys[row, column] = _keys(scores[row, column], items[column])
        n = self.best.shape[1]
        best = np.partition(np.concatenate([self.best[users], keys], axis=1), -n, axis=1)[:, -n:]
        self.best[users] = best
        least = best.min(axis=1)
        self.least[users] = np.where(least == NOTHING, -np.inf, _scores_and_items(np.maximum(least, NOTHING + 1))[0])

    def rows(self) -> pa.RecordBatch:
        found = self.best != NOTHING
        scores, items = _scores_and_items(self.best[found])
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.users, found.sum(axis=1))), pa.array(items), pa.array(scores)],
                                          names=["user", "item", "rating"])


def _block(table: pa.Table) -> pa.Table:
    factors = _matrix(table["features"].combine_chunks())
    order = bunched(factors)
    columns = table["item"].to_numpy()[order], factors[order].ravel()
    return pa.table([pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values)) for values in columns],
                    names=["items", "factors"])


def best_unheard(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``user, item, rating, rank``: the n best items of each user that are not in ``heard``; ties to the smaller item.

    ``users`` has ``user, features, heard``, ``items`` has ``item, features``.
    Items are cut into blocks and users into groups. Every task takes a group
    through blocks, one block at a time.
    """
    spark = items.sparkSession
    path = new_run_dir(spark, "taste-search")
    ship_package(spark)
    blocks = -(-items.count() // BLOCK) or 1
    items.groupBy((F.col("item") % blocks).alias("block")).applyInArrow(
        _block, "items array<int>, factors array<float>").write.parquet(f"{path}/blocks")
    groups = max(2 * spark.sparkContext.defaultParallelism, -(-users.count() // LISTENERS))
    users.groupBy((F.col("user") % groups).alias("group")).agg(
        F.collect_list(F.struct("user", "features", "heard")).alias("members")).write.parquet(f"{path}/groups")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = found = None
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                if row["group"] != group:
                    if found:
                        yield found.rows()
                    group = row["group"]
                    user, features, heard = row["members"].values.flatten()
                    found = TasteSearch(user.to_numpy(), _matrix(features), heard, n)
                items = row["items"].values.to_numpy()
                found.add(items, row["factors"].values.to_numpy().reshape(len(items), -1))
        if found:
            yield found.rows()

    searching = spark.read.parquet(f"{path}/groups").repartitionById(groups, F.col("group").cast("int"))
    pairs = searching.hint("shuffle_replicate_nl").crossJoin(spark.read.parquet(f"{path}/blocks"))
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    return pairs.mapInArrow(search, "user int, item int, rating float").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
