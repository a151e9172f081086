"""Exact search for the vectors with the largest inner products.

The vectors are packed into shards of a bounded number of rows, each with a
ball tree of its own. A block of queries goes down a tree together: every query
takes the child first whose ball promises it the larger inner product, and
leaves out each ball that cannot beat the worst result it holds so far. That
score is carried from one shard to the next.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hierloom.llm.tables import stored

SHARD_ROWS = 1 << 14
QUERY_ROWS = 1 << 13
LEAF_ROWS = 256
SHARDS_AT_ONCE = 4  # shards that one task searches in turn, on average
LARGEST_SCORE = 1 << 48  # scores stay exact in a double, and fit into a long together with a row's place


@dataclass
class BallTree:
    """A shard: its ids in rising order, and its vectors in the order of the tree's leaves.

    A node is a range of vectors with their centre and radius; its children
    halve the range. ``places`` tells where each vector's id stands in ``ids``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    places: np.ndarray = field(init=False)
    nodes: list[tuple] = field(init=False, default_factory=list)

    def __post_init__(self) -> None:
        order = np.argsort(self.ids, kind="stable")
        self.ids, self.vectors = self.ids[order], self.vectors[order]
        self.places = np.arange(len(order))
        self._split(0, len(order))

    def _split(self, start: int, end: int) -> int:
        """Add the node of a range, sort the range into its halves, and return the node's number."""
        rows = self.vectors[start:end]
        centre = rows.mean(0)
        away = np.linalg.norm(rows - centre, axis=1)
        at, children = len(self.nodes), None
        self.nodes.append(())
        if end - start > LEAF_ROWS:
            one = rows[away.argmax()]
            other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
            middle = (end - start) // 2
            order = start + np.argpartition(rows @ (other - one), middle)
            self.vectors[start:end], self.places[start:end] = self.vectors[order], self.places[order]
            children = self._split(start, start + middle), self._split(start + middle, end)
        radius = away.max() + 1e-9 * (away.max() + np.linalg.norm(centre))  # rounding must not make a ball too small
        self.nodes[at] = start, end, centre, radius, self.places[start:end].min(), children
        return at


class Search:
    """The best ``k`` rows so far of a block of queries, over the shards searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.query_ids, self.queries, self.k = ids, vectors, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), k), -LARGEST_SCORE)
        self.ids = np.zeros((len(ids), k), np.int64)

    def add(self, tree: BallTree) -> None:
        """Search one more shard. A row's key orders it by score, then by smaller id."""
        if self.lengths.max() * np.linalg.norm(tree.vectors, axis=1).max() >= LARGEST_SCORE:
            raise ValueError("vectors are too long for exact scores; use a smaller scale")
        rows = len(tree.ids)
        self.tree, self.rows = tree, rows
        self.own = np.searchsorted(tree.ids, self.query_ids), np.searchsorted(tree.ids, self.query_ids, "right")
        self.worst = self.scores.min(1) * rows - 1
        self.keys = np.repeat(self.worst[:, None], self.k, 1)
        before = self.worst.copy()
        self._visit(0, np.arange(len(self.queries)))
        new = self.keys > before[:, None]
        scores = np.hstack([self.scores, np.where(new, self.keys // rows, -LARGEST_SCORE)])
        ids = np.hstack([self.ids, tree.ids[rows - 1 - self.keys % rows]])
        best = np.lexsort((ids, -scores))[:, :self.k]
        self.scores, self.ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def _bounds(self, node: int, asked: np.ndarray) -> np.ndarray:
        """No key in the node's ball is larger than these, one for each query asked."""
        _, _, centre, radius, first, _ = self.tree.nodes[node]
        product = self.queries[asked] @ centre + self.lengths[asked] * radius
        return np.floor(product + 1e-3).astype(np.int64) * self.rows + self.rows - 1 - first

    def _visit(self, node: int, asked: np.ndarray) -> None:
        asked = asked[self._bounds(node, asked) > self.worst[asked]] if len(asked) else asked
        if not len(asked):
            return
        start, end, *_, children = self.tree.nodes[node]
        if children is None:
            self._compare(start, end, asked)
            return
        left, right = children
        first_left = self._bounds(left, asked) >= self._bounds(right, asked)
        self._visit(left, asked[first_left])
        self._visit(right, asked)
        self._visit(left, asked[~first_left])

    def _compare(self, start: int, end: int, asked: np.ndarray) -> None:
        """Score every row of a leaf; a query never meets rows with its own id."""
        places = self.tree.places[start:end]
        products = self.queries[asked] @ self.tree.vectors[start:end].T
        keys = products.astype(np.int64) * self.rows + (self.rows - 1 - places)
        since, until = self.own[0][asked], self.own[1][asked]
        for row in np.flatnonzero(since < until):
            keys[row, (places >= since[row]) & (places < until[row])] = np.iinfo(np.int64).min
        better = keys.max(1) > self.worst[asked]
        asked = asked[better]
        found = np.hstack([self.keys[asked], keys[better]])
        self.keys[asked] = np.partition(found, found.shape[1] - self.k, axis=1)[:, -self.k:]
        self.worst[asked] = self.keys[asked].min(1)


def _packed(rows: DataFrame, scale: int, most: int, make) -> DataFrame:
    """``make(ids, vectors)`` of at most ``most`` rows each, pickled as ``pack`` with its number and the vectors' length."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        number = TaskContext.get().partitionId()

        def packs(least: int) -> Iterator[pd.DataFrame]:
            nonlocal number
            for size, (ids, vectors) in waiting.items():
                while len(ids) >= least:
                    yield pd.DataFrame({"number": [number], "size": [size], "pack": [pickle.dumps(make(ids[:most], vectors[:most]))]})
                    ids, vectors, number = ids[most:], vectors[most:], number + (1 << 32)
                waiting[size] = ids, vectors

        for batch in batches:
            found = [np.asarray(v, float) for v in batch["vector"]]
            whole = np.array([bool(np.isfinite(v).all()) for v in found], bool)
            sizes = np.array([len(v) for v in found])
            for size in np.unique(sizes[whole]):
                taken = np.flatnonzero(whole & (sizes == size))
                vectors = np.floor(scale * np.stack([found[i] for i in taken]))
                ids, before = batch["id"].to_numpy(np.int64)[taken], waiting.get(size)
                waiting[size] = (ids, vectors) if before is None else (
                    np.concatenate([before[0], ids]), np.concatenate([before[1], vectors]))
            yield from packs(most)
        yield from packs(1)

    return rows.mapInPandas(pack, "number long, size int, pack binary")


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products with each row of ``queries``.

    Both tables hold an integer id and an array of numbers. Every component x
    counts as floor(``scale`` * x), so scores are exact whole numbers. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; of equal scores
    the smaller id comes first, and a query with fewer than ``k`` other rows
    gets them all. Rows with the query's own id are never among its results;
    query rows that repeat an id get a ranking each. Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part.
    Vectors only meet vectors of their own length. Scores of 2**48 or more
    raise an error.
    """
    candidates, asked = (
        rows.select(rows[id_col].cast("long").alias("id"), rows[vector_col].alias("vector")).where(
            "id is not null and vector is not null") for rows in (vectors, queries))
    shards = stored(_packed(candidates, scale, SHARD_ROWS, BallTree), "ball-trees")
    lanes = max(1, shards.count() // SHARDS_AT_ONCE)
    blocks = stored(_packed(asked.repartition(1 + asked.count() // QUERY_ROWS), scale, QUERY_ROWS, lambda *rows: rows), "vector-queries")
    # Few numbers: one for every QUERY_ROWS queries. Each block then meets each lane of shards in a group of its own.
    numbers = F.broadcast(blocks.select(F.col("number").alias("block"), F.col("size").alias("length")))
    to_search = shards.join(numbers, F.col("size") == F.col("length")).select("block", (F.col("number") % lanes).alias("lane"), "pack")
    to_ask = blocks.select(F.col("number").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1))).alias("lane"), "pack")

    def search(asked: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"block": [], "place": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        for block, pack in zip(asked["block"], asked["pack"]):
            run = Search(*pickle.loads(pack), k)
            for shard in shards["pack"]:
                run.add(pickle.loads(shard))
            at, nth = np.nonzero(run.scores > -LARGEST_SCORE)
            found.append(pd.DataFrame({"block": block, "place": at, "query_id": run.query_ids[at],
                                       "vec_id": run.ids[at, nth], "score": run.scores[at, nth]}))
        return pd.concat(found)

    met = to_ask.groupBy("block", "lane").cogroup(to_search.groupBy("block", "lane")).applyInPandas(
        search, "block long, place long, query_id long, vec_id long, score long")
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
