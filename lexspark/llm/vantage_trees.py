"""Nearest neighbours by cosine, with one vantage-point tree per shard of the vectors.

Vectors are scaled to length one, where a larger cosine is a smaller distance
and distances obey the triangle inequality.  A node of a tree is a vector (its
vantage point) and two halves, the nearer and the farther vectors, each with the
range of its distances to the vantage point.  A query at distance d can have no
neighbour in a half nearer than the gap between d and that range.

A half is skipped if its gap times ``factor`` exceeds the distance of the worst
neighbour found so far.  A factor of one is the triangle inequality itself and
gives exact results; a larger one skips more and may miss neighbours.

The index is a table with one row per distinct vector of a shard, in the order
of its tree: a vantage point, its nearer half, its farther half.  Sizes alone
give the shape, so no pointers are stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged

SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
LEAF_ROWS = 256

# One is exact; four still finds over 99 % of the neighbours of random directions, the hardest case.
FACTOR = 1.0

# Slack for rounding: a cosine from a matrix product may differ by this from the same one computed alone.
ROUNDING = 1e-9

INDEX = "dims int, shard long, place int, ids array<long>, vector array<double>, reach array<double>"


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not zero, all components finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows that take part; of rows that share an id, the one with the greatest vector counts."""
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def _lists(m: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1) * m.shape[1], pa.int32()), pa.array(m.ravel()))


def _unit(m: np.ndarray) -> np.ndarray:
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def halves(start: int, stop: int) -> tuple[int, int]:
    """Of a node over the places start to stop: where its nearer half begins (behind the vantage point), and its farther half."""
    return start + 1, start + 1 + (stop - start) // 2


def plant(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tree's order of the vectors, and for each vantage point the least and greatest distance of both halves."""
    order, reach = np.arange(len(unit)), np.full((len(unit), 4), np.nan)
    todo = [(0, len(unit))]
    while todo:
        start, stop = todo.pop()
        if stop - start <= LEAF_ROWS:
            continue
        near, far = halves(start, stop)
        distance = _distance(unit[order[near:stop]] @ unit[order[start]])
        by = np.argsort(distance, kind="stable")
        order[near:stop], distance = order[near:stop][by], distance[by]
        cut = far - near
        reach[start] = distance[0], distance[cut - 1], distance[cut], distance[-1]
        todo += [(near, far), (far, stop)]
    return order, reach


def _plant_shard(table: pa.Table) -> pa.Table:
    dims = table.column("dims")[0].as_py()
    ids, m = table.column("vec_id").to_numpy(), _matrix(table.column("vector"), dims)
    # Equal vectors are one node; its ids ascend.
    by = np.lexsort((ids, *m.T))
    ids, m = ids[by], m[by]
    new = np.ones(len(m), bool)
    new[1:] = (m[1:] != m[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    m, owners = m[first], np.split(ids, first[1:])
    # Vantage points are drawn at random, by a fixed seed.
    mixed = np.random.default_rng(len(m)).permutation(len(m))
    order, reach = plant(_unit(m[mixed]))
    order = mixed[order]
    n = len(m)
    lists = [pa.array([owners[i] for i in order], pa.list_(pa.int64())), _lists(m[order]), _lists(reach)]
    shard = table.column("shard")[0].as_py()
    return pa.table([pa.array([dims] * n, pa.int32()), pa.array([shard] * n, pa.int64()), pa.array(np.arange(n, dtype=np.int32)), *lists], names=["dims", "shard", "place", "ids", "vector", "reach"])


def build_index(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index every usable vector of ``rows``; shards hold about ``shard_rows`` rows each, dealt out by id."""
    found = vectors(rows, vec_id, vector)
    shards = -(-rows.count() // shard_rows) or 1
    dealt = found.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), "vec_id", "vector")
    return staged(dealt.groupBy("dims", "shard").applyInArrow(_plant_shard, INDEX), "vantage-trees")


class Search:
    """The candidates of some queries in one tree: all vectors as near as the ``k + 1``-th one, as far as the factor lets it see."""

    def __init__(self, unit: np.ndarray, reach: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.unit, self.reach, self.queries, self.factor = unit, reach, queries, factor
        # One more than asked for, because a query may find itself.
        self.best = np.full((len(queries), k + 1), -np.inf)
        self.bound = np.full(len(queries), -np.inf)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def worst(self, some: np.ndarray) -> np.ndarray:
        """The least cosine that a neighbour must have, as far as is known."""
        return np.maximum(self.bound[some], self.best[some].min(axis=1)) - ROUNDING

    def better(self, some: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        known = np.concatenate([self.best[some], cosine], axis=1)
        k = self.best.shape[1]
        return np.partition(known, known.shape[1] - k, axis=1)[:, -k:]

    def compare(self, some: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Cosines of some queries and all vectors from start to stop, of which the near ones are kept."""
        cosine = self.queries[some] @ self.unit[start:stop].T
        self.best[some] = self.better(some, cosine)
        query, place = np.nonzero(cosine >= self.worst(some)[:, None])
        self.found.append((some[query], start + place, cosine[query, place]))
        return cosine

    def find_bounds(self) -> None:
        """Bound each query by its worst neighbour in the leaf where it would lie itself."""
        todo = [(0, len(self.unit), np.arange(len(self.queries)))]
        while todo:
            start, stop, some = todo.pop()
            if not len(some):
                continue
            if stop - start <= LEAF_ROWS:
                self.bound[some] = self.better(some, self.queries[some] @ self.unit[start:stop].T).min(axis=1)
                continue
            near, far = halves(start, stop)
            inside = _distance(self.queries[some] @ self.unit[start]) <= (self.reach[start, 1] + self.reach[start, 2]) / 2
            todo += [(near, far, some[inside]), (far, stop, some[~inside])]

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and place."""
        self.find_bounds()
        todo = [(0, len(self.unit), np.arange(len(self.queries)), np.zeros(len(self.queries)))]
        while todo:
            start, stop, some, gap = todo.pop()
            open_ = gap * self.factor <= _distance(self.worst(some)) + 1e-7
            some, gap = some[open_], gap[open_]
            if not len(some):
                continue
            if stop - start <= LEAF_ROWS:
                self.compare(some, start, stop)
                continue
            near, far = halves(start, stop)
            d = _distance(self.compare(some, start, start + 1)[:, 0])
            low, high, far_low, far_high = self.reach[start]
            todo += [(far, stop, some, np.maximum.reduce([gap, far_low - d, d - far_high])), (near, far, some, np.maximum.reduce([gap, low - d, d - high]))]
        query, place, cosine = (np.concatenate(c) for c in zip(*self.found))
        near_enough = cosine >= self.worst(np.arange(len(self.queries)))[query]
        return query[near_enough], place[near_enough]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows; equal pairs give equal results wherever they stand."""
    a, b = (m / np.abs(m).max(axis=1, keepdims=True) for m in (a, b))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search_shard(k: int, factor: float):
    def run(queries: pa.Table, tree: pa.Table) -> pa.Table:
        if not len(queries) or not len(tree):
            return _FOUND.empty_table()
        dims = tree.column("dims")[0].as_py()
        tree = tree.sort_by("place")
        m, q = _matrix(tree.column("vector"), dims), _matrix(queries.column("vector"), dims)
        query_ids, owners = queries.column("vec_id").to_numpy(), tree.column("ids").combine_chunks()
        query, place = Search(_unit(m), _matrix(tree.column("reach"), 4), _unit(q), k, factor).run()
        score = np.concatenate([cosines(q[query[i : i + 65536]], m[place[i : i + 65536]]) for i in range(0, len(query), 65536)] or [np.empty(0)])
        # Of a vector's ids only the k smallest others can be asked for.
        begin, size = owners.offsets.to_numpy()[:-1], owners.value_lengths().to_numpy()
        many = np.minimum(size[place], k + 1)
        ids = owners.values.to_numpy()[np.repeat(begin[place] - np.cumsum(many) + many, many) + np.arange(many.sum())]
        query, score = np.repeat(query, many), np.repeat(score, many)
        other = ids != query_ids[query]
        query, ids, score = query[other], ids[other], score[other]
        by = np.lexsort((ids, -score, query))
        query, ids, score = query[by], ids[by], score[by]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < k
        return pa.table([query_ids[query[top]], ids[top], score[top]], schema=_FOUND)

    return run


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, factor: float = FACTOR, vec_id: str = "vec_id", vector: str = "embedding", block: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest vectors of ``index`` for each row of ``queries``: query_id, rank (from 1), vec_id, score.

    ``score`` is the cosine in double precision; ties go to the smaller id.  A
    query never finds its own id, and only vectors of its own length.  Queries
    without a direction (see ``usable``) give no rows.  Every block of queries
    meets every shard once, each in a task of its own.
    """
    asked = vectors(queries, vec_id, vector)
    blocks = -(-queries.count() // block) or 1
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    dealt = asked.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "vector")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = dealt.withColumn("shard", each(shards)).groupBy("dims", "shard", "block")
    right = index.withColumn("block", each(blocks)).groupBy("dims", "shard", "block")
    found = left.cogroup(right).applyInArrow(_search_shard(k, factor), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(build_index(rows), rows.filter("vec_id % 50 = 0"))
