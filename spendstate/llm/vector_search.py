"""Exact top-k search by inner product with one KD-tree per shard of vectors.

Trees split at medians and keep tight bounding boxes. For a query, a box bounds
the inner product of everything inside. Boxes are visited best bound first, for
many queries at once, and a query skips every box that can't reach its k-th best
score so far. That score is passed on from tree to tree.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendstate.llm.columns import prepare_text_session, stored

LEAF = 512
# Vectors of one tree, and queries that are sent to the executors at once.
SHARD_VECTORS = 32_768
QUERIES_PER_PASS = 8192
SEED_QUERIES = 1024
# Sums up to here are exact in double precision, which multiplies much faster.
EXACT = 2.0**52


class KdTree:
    """Median splits over integer vectors; ``leaves`` hold LEAF vectors at most."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.nodes: list[tuple] = []  # (low, high, rows of a leaf, left, right)
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        inside = self.vectors[rows]
        low, high = inside.min(axis=0), inside.max(axis=0)
        at = len(self.nodes)
        self.nodes.append((low, high, rows, None, None))
        if len(rows) > LEAF:
            axis = int(np.argmax(high - low))
            middle = len(rows) // 2
            order = rows[np.argpartition(inside[:, axis], middle)]
            left, right = self._build(order[:middle]), self._build(order[middle:])
            self.nodes[at] = (low, high, None, left, right)
        return at

    def search(self, queries: np.ndarray, query_ids: np.ndarray, best: Best) -> None:
        """Improve ``best`` with this tree's vectors."""
        positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)

        def bounds(node, rows):
            low, high = self.nodes[node][:2]
            return positive[rows] @ high + negative[rows] @ low

        every = np.arange(len(queries))
        open_boxes = [(0.0, 0, every, bounds(0, every))]
        while open_boxes:
            _, node, rows, bound = heapq.heappop(open_boxes)
            # Equal scores still matter: ties go to the smaller id.
            alive = bound >= best.kth[rows]
            rows, bound = rows[alive], bound[alive]
            if not len(rows):
                continue
            _, _, members, left, right = self.nodes[node]
            if members is not None:
                best.add(rows, query_ids, queries[rows] @ self.vectors[members].T, self.ids[members])
                continue
            for child in (left, right):
                reach = bounds(child, rows)
                heapq.heappush(open_boxes, (-float(reach.max()), child, rows, reach))


class Best:
    """The k best scores of each query so far; ties go to the smaller id."""

    def __init__(self, n: int, k: int, kth: np.ndarray):
        self.k, self.kth = k, kth.copy()
        self.query = np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0, dtype=kth.dtype)
        self.id = np.zeros(0, dtype=np.int64)
        self.n = n

    def add(self, rows: np.ndarray, query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        hit, member = np.nonzero(scores >= self.kth[rows][:, None])
        own = query_ids[rows[hit]] == ids[member]
        hit, member = hit[~own], member[~own]
        if not len(hit):
            return
        touched = np.zeros(self.n, dtype=bool)
        touched[rows[hit]] = True
        old = touched[self.query]
        query = np.concatenate([self.query[old], rows[hit]])
        score = np.concatenate([self.score[old], scores[hit, member]])
        found = np.concatenate([self.id[old], ids[member]])
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        first = np.searchsorted(query, query, side="left")
        rank = np.arange(len(query)) - first
        full = rank == self.k - 1
        self.kth[query[full]] = np.maximum(self.kth[query[full]], score[full])
        top = rank < self.k
        self.query = np.concatenate([self.query[~old], query[top]])
        self.score = np.concatenate([self.score[~old], score[top]])
        self.id = np.concatenate([self.id[~old], found[top]])


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of integers; all vectors
    are equally long. A query's own id is no candidate. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and fewer than
    ``k`` candidates give fewer rows. Scores must fit in 64 bits.

    Rows that repeat a vec_id are candidates of their own. Queries are sent to all shards in passes of bounded size; each shard returns
    at most ``k`` rows per query.
    """
    prepare_text_session(candidates.sparkSession)
    queries = queries.select("vec_id", "vector").distinct()
    count = queries.count()
    passes = max(1, -(-count // QUERIES_PER_PASS))
    found = None
    for number in range(passes):
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number
        # Written out, so that only one pass at a time holds its queries.
        part = stored(_search_pass(candidates, queries.where(mine), k), "nearest-vectors")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_pass(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    schema = "query_id bigint, vec_id bigint, score bigint"
    table = queries.toArrow()
    if not table.num_rows:
        return candidates.sparkSession.createDataFrame([], schema)
    query_ids = table.column("vec_id").to_numpy()
    vectors = _matrix(table.column("vector").combine_chunks())
    # The queries are candidates too: their scores give every query a first bound.
    seeds = Best(len(query_ids), k, np.full(len(query_ids), np.iinfo(np.int64).min))
    few = slice(0, SEED_QUERIES)
    exact, ours, theirs = _arithmetic(vectors, vectors[few])
    seeds.kth = seeds.kth.astype(exact)
    seeds.add(np.arange(len(query_ids)), query_ids, ours @ theirs.T, query_ids[few])
    shared = candidates.sparkSession.sparkContext.broadcast((query_ids, vectors, seeds.kth.astype(np.float64)))

    def search(batches):
        query_ids, vectors, kth = shared.value
        for ids, members in _shards(batches):
            exact, ours, theirs = _arithmetic(vectors, members)
            bound = kth if exact is np.float64 else np.floor(np.nextafter(kth, -np.inf)).clip(-(2.0**63)).astype(np.int64)
            best = Best(len(query_ids), k, bound)
            KdTree(theirs, ids).search(ours, query_ids, best)
            kth = np.maximum(kth, best.kth.astype(np.float64))
            columns = [query_ids[best.query], best.id, best.score.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return candidates.select("vec_id", "vector").mapInArrow(search, schema)


def _arithmetic(ours: np.ndarray, theirs: np.ndarray):
    """Both matrices in the fastest type that keeps their products exact."""
    largest = float(np.abs(ours.astype(np.float64)).max(initial=0)) * float(np.abs(theirs.astype(np.float64)).max(initial=0))
    exact = np.float64 if largest * ours.shape[1] < EXACT else np.int64
    return exact, ours.astype(exact), theirs.astype(exact)


def _shards(batches):
    """Gather a task's batches into trees of bounded size."""
    ids, members, held = [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids.append(batch.column(0).to_numpy())
        members.append(_matrix(batch.column(1)))
        held += batch.num_rows
        if held >= SHARD_VECTORS:
            yield np.concatenate(ids), np.concatenate(members)
            ids, members, held = [], [], 0
    if held:
        yield np.concatenate(ids), np.concatenate(members)


def whole_vectors(embeddings: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x becomes floor(scale * x).

    Vectors that are null, empty or hold a null or non-finite component are left
    out, and so are rows without an id. The others must be equally long, as there
    is no inner product otherwise: different lengths raise a ValueError.
    """
    rows = embeddings.select("vec_id", F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"{vector}: vectors differ in length, from {shortest} to {longest} components")
    return rows.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"),
    )
