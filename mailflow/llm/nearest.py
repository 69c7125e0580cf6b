"""Exact top-k search by inner product over KD-trees, one tree for each shard of the vectors.

A tree halves its vectors at the median of the dimension in which they spread the most and
keeps a tight box around the vectors below each node.  No vector in a box scores more
than the box's best corner.  A query therefore opens the nodes with the highest bound
first and stops when no bound reaches its k-th score, which it carries from tree to tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.session import reliable_checkpoint

SHARD_VECTORS = 16_384
LEAF_VECTORS = 256
#: Queries that are sent to the shards at once.
QUERY_BLOCK = 8_192
#: Below every score, and stands for a vector that doesn't count.
LOWEST = -(2**62)
NO_ID = np.iinfo(np.int64).max


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products in the type of both, cut to what lies between ``LOWEST`` and its opposite."""
    found = queries @ vectors.T
    return (np.clip(found, LOWEST + 1, -LOWEST - 1) if found.dtype == object else found).astype(np.int64)


@dataclass
class Tree:
    """Vectors in leaf order with the nodes over them.

    Node i covers the vectors from ``first[i]`` to ``last[i]`` inside the box ``low[i]``, ``high[i]``; its
    children are ``child[i]`` and the node after it, and a leaf has child 0.
    """

    ids: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Tree:
        order, nodes, at = np.argsort(ids, kind="stable"), [(0, len(ids))], 0
        child, low, high = [], [], []
        while at < len(nodes):
            first, last = nodes[at]
            part = vectors[order[first:last]]
            low.append(part.min(0))
            high.append(part.max(0))
            if last - first <= LEAF_VECTORS:
                child.append(0)
            else:
                widest, half = int((high[-1].astype(float) - low[-1]).argmax()), (last - first) // 2
                side = np.zeros(last - first, bool)
                side[np.argpartition(part[:, widest], half)[:half]] = True
                # Each half keeps its vectors in the order of their ids, which settles ties.
                order[first:last] = np.r_[order[first:last][side], order[first:last][~side]]
                child.append(len(nodes))
                nodes += [(first, first + half), (first + half, last)]
            at += 1
        first, last = np.array(nodes).T
        return cls(ids[order], vectors[order], first, last, np.array(child), np.array(low), np.array(high))

    def search(self, own: np.ndarray, queries: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
        """Update each query's best scores, highest first, and their ids; ``own`` are the ids that queries leave out."""
        largest = lambda rows: float(np.abs(rows.astype(float)).max(initial=1))
        size = max(1, queries.shape[1]) * largest(queries) * largest(self.vectors)
        # Python's own integers, which are slow but have no bound, serve vectors that need them.
        exact = np.float32 if size < 2**24 else np.float64 if size < 2**53 else np.int64 if size < 2**61 else object
        vectors, rows, k = self.vectors.astype(exact), queries.astype(exact), best.shape[1]
        bounds = _scores(np.c_[np.maximum(rows, 0), np.minimum(rows, 0)], np.c_[self.high, self.low].astype(exact))
        reach = np.full(bounds.shape, LOWEST)
        reach[:, 0] = bounds[:, 0]
        open_ = np.arange(len(queries))
        while len(open_):
            node = reach[open_].argmax(1)
            top = reach[open_, node]
            going = (top > LOWEST) & (top >= best[open_, -1])
            open_, node = open_[going], node[going]
            reach[open_, node] = LOWEST
            inner = self.child[node] > 0
            for side in (0, 1):
                below = self.child[node[inner]] + side
                reach[open_[inner], below] = bounds[open_[inner], below]
            leaf_of, asking = node[~inner], open_[~inner]
            for leaf in np.unique(leaf_of):
                who, part = asking[leaf_of == leaf], slice(self.first[leaf], self.last[leaf])
                scores = _scores(rows[who], vectors[part])
                scores[own[who, None] == self.ids[None, part]] = LOWEST
                near = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                scores = np.c_[best[who], np.take_along_axis(scores, near, 1)]
                ids = np.c_[best_ids[who], self.ids[part][near]]
                order = np.lexsort((ids, -scores), axis=1)[:, :k]
                best[who], best_ids[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _matrices(batches):
    """Ids and vectors of the batches, apart by vector length."""
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            yield int(size), ids[at], values[starts[at, None] + np.arange(size)]


def _build(batches):
    """One row for each tree, with its arrays as bytes."""
    def tree(size):
        ids, vectors = map(np.concatenate, zip(*waiting.pop(size)))
        built = Tree.build(ids, vectors)
        return pa.RecordBatch.from_pylist([{"size": size, **{k: np.ascontiguousarray(v).tobytes() for k, v in vars(built).items()}}],
                                          schema=pa.schema([("size", pa.int32()), *((k, pa.binary()) for k in vars(built))]))

    waiting: dict[int, list] = {}
    for size, ids, vectors in _matrices(batches):
        for at in range(0, len(ids), SHARD_VECTORS):
            waiting.setdefault(size, []).append((ids[at : at + SHARD_VECTORS], vectors[at : at + SHARD_VECTORS]))
            if sum(len(i) for i, _ in waiting[size]) >= SHARD_VECTORS:
                yield tree(size)
    for size in list(waiting):
        yield tree(size)


def _load(row: dict) -> Tree:
    array = {k: np.frombuffer(v, np.int64) for k, v in row.items() if k != "size"}
    return Tree(**{k: v.reshape(-1, row["size"]) if k in ("vectors", "low", "high") else v for k, v in array.items()})


def build_trees(vectors: DataFrame) -> DataFrame:
    """A stored index of the columns ``vec_id`` (long) and ``vector`` (array of int or long), one row for each tree."""
    arrays = ", ".join(f"{name} binary" for name in Tree.__dataclass_fields__)
    return reliable_checkpoint(vectors.select("vec_id", F.col("vector").cast("array<long>")).mapInArrow(_build, f"size int, {arrays}"))


def search_trees(trees: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query (``vec_id``, ``vector``): ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries go to the trees in blocks, so that what each task holds is bounded.  The k-th scores that a
    block reaches in one tree are the least that it asks of all others.  Scores are exact up to 62 bits; larger ones count
    as the largest that fit.  A query leaves out every row with its own id; other repeated ids are rows of their own.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = []
    for number in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).select("vec_id", F.col("vector").cast("array<long>")).toArrow()
        by_size = {size: (ids, rows) for size, ids, rows in _matrices(part.combine_chunks().to_batches())}
        least = {size: np.full(len(ids), LOWEST) for size, (ids, _) in by_size.items()}

        def search(batches, by_size=by_size, least=least, number=number):
            state = {size: (np.repeat(least[size][:, None], k, 1), np.full((len(ids), k), np.iinfo(np.int64).max))
                     for size, (ids, _) in by_size.items()}
            for batch in batches:
                for row in batch.to_pylist():
                    if row["size"] in by_size:
                        _load(row).search(*by_size[row["size"]], *state[row["size"]])
            for size, (best, ids) in state.items():
                query, place = np.nonzero((ids != NO_ID) & (best > LOWEST))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query), number)), pa.array(np.full(len(query), size)), pa.array(query),
                     pa.array(by_size[size][0][query]), pa.array(ids[query, place]), pa.array(best[query, place])],
                    ["block", "size", "row", "query_id", "vec_id", "score"])

        out = "block long, size long, row long, query_id long, vec_id long, score long"
        first = trees.limit(1).mapInArrow(search, out).groupBy("size", "row").agg(F.min("score"), F.count("*")).collect()
        for size, row, score, n in first:
            if n == k:
                least[size][row] = score - 1
        found.append(trees.mapInArrow(search, out))
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    order = Window.partitionBy("block", "size", "row").orderBy(F.desc("score"), "vec_id")
    return everything.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
