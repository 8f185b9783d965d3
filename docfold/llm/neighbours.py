"""Nearest neighbours by inner product, through low-dimensional projections.

Vectors get one more component that gives them all the same length, so that the
largest inner product is the smallest distance. A random normal projection to a
few dimensions keeps distances up to a chi-square factor, and a kd-tree holds
the projected points. A search takes leaves in order of projected distance,
verifies their points with the original vectors, and stops once a nearer point
would by the chi-square distribution have turned up with enough confidence.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.sources.tables import table_path

PROJECTED, LEAF = 8, 64
# Queries searched at a time; their scores take about 8 MB in a block of 16,384 vectors.
TOGETHER = 64
FOUND = "query_id long, vec_id long, score double"


def chance_below(ratio: np.ndarray) -> np.ndarray:
    """Distribution function of chi-square with ``PROJECTED`` degrees of freedom."""
    half = np.minimum(ratio / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTED // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of ``points`` by leaf: halves at the median of the widest dimension."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        rows = rows[np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)]
        todo += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return leaves


class Block:
    """An index of some of the vectors. Copies of a vector are one point, with as
    many of the smallest ids as a result can hold."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        ids, first = np.unique(ids, return_index=True)
        vectors = np.ascontiguousarray(vectors[first])
        _, first, point = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        order = np.argsort(point, kind="stable")
        starts = np.searchsorted(point[order], np.arange(len(first) + 1))
        self.copies = [ids[order[a:min(b, a + k + 1)]] for a, b in zip(starts, starts[1:])]
        vectors = vectors[first].astype(np.float64)
        lengths = (vectors ** 2).sum(1)
        self.longest = math.sqrt(lengths.max())
        self.axes = np.random.default_rng(3).normal(size=(vectors.shape[1] + 1, PROJECTED))
        points = vectors @ self.axes[:-1] + np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None] * self.axes[-1]
        leaves = kd_leaves(points)
        self.rows = np.concatenate(leaves)
        self.vectors = vectors[self.rows]
        self.starts = np.cumsum([0] + [len(leaf) for leaf in leaves])
        self.low = np.array([points[leaf].min(0) for leaf in leaves])
        self.high = np.array([points[leaf].max(0) for leaf in leaves])
        self.k = k

    def search(self, queries: np.ndarray, confidence: float) -> list[np.ndarray]:
        """For each query the places of the best ``k + 1`` vectors found, and of those that tie with them.

        Each query takes leaves in its own order and stops by itself. Those that reach
        a leaf in the same round share one matrix product with its vectors.
        """
        scale = self.longest / np.sqrt((queries ** 2).sum(1))
        at = (queries @ self.axes[:-1] * scale[:, None])[:, None]
        gaps = (np.maximum(np.maximum(self.low - at, at - self.high), 0) ** 2).sum(2)
        order = np.argsort(gaps, axis=1, kind="stable")
        scores = np.full((*order.shape, np.diff(self.starts).max()), -np.inf)  # by query and leaf, in the order of its search
        best = np.full((len(queries), self.k + 1), -np.inf)
        going, done, step = np.arange(len(queries)), 0, 8
        while len(going):
            leaves = order[going, done:done + step]
            visits = np.argsort(leaves, axis=None)
            reached, first = np.unique(leaves.ravel()[visits], return_index=True)
            for leaf, own_visits in zip(reached, np.split(visits, first[1:])):
                row, turn = np.divmod(own_visits, leaves.shape[1])
                own = self.vectors[self.starts[leaf]:self.starts[leaf + 1]]
                scores[going[row], done + turn, :len(own)] = queries[going[row]] @ own.T
            for i in going:
                seen = np.append(best[i], scores[i, done:done + step])
                best[i] = np.partition(seen, -self.k - 1)[-self.k - 1:]
            done, step = done + step, step * 2
            if done >= order.shape[1]:
                break
            least, gap = best[going].min(1), gaps[going, order[going, done]]
            distance = 2 * self.longest ** 2 - 2 * scale[going] * least
            ratio = np.divide(gap, distance, out=np.full(len(gap), np.inf), where=distance > 0)
            going = going[(least == -np.inf) | (gap == 0) | (chance_below(ratio) < confidence)]
        found = []
        for own_order, own_scores, least in zip(order, scores, best.min(1)):
            turn, place = np.nonzero((own_scores >= least - 1e-9 * abs(least)) & (own_scores > -np.inf))
            found.append(self.starts[own_order[turn]] + place)
        return found

    def nearest(self, own_id: int, query: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` nearest at these places, the query's own id left out."""
        copies = [self.copies[self.rows[p]] for p in places]
        # Summed alike for every row, so that equal vectors have equal scores.
        exact = np.repeat((self.vectors[places] * query).sum(1), [len(c) for c in copies])
        ids = np.concatenate(copies)
        exact, ids = exact[ids != own_id], ids[ids != own_id]
        nearest = np.lexsort((ids, -exact))[:self.k]
        return ids[nearest], exact[nearest]


def search_block(rows: pa.Table, k: int, confidence: float) -> pa.Table:
    """Neighbours in one block of vectors for one block of queries."""
    is_query = rows["is_query"].to_numpy()
    ids = rows["id"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    queries, first = np.unique(ids[is_query], return_index=True)
    found = []
    if len(queries) and not is_query.all():
        block = Block(ids[~is_query], vectors[~is_query], k)
        rows_asked = np.flatnonzero(is_query)[first]
        for start in range(0, len(queries), TOGETHER):
            batch = slice(start, start + TOGETHER)
            asked = vectors[rows_asked[batch]].astype(np.float64)
            for query, vector, places in zip(queries[batch].tolist(), asked, block.search(asked, confidence)):
                near, scores = block.nearest(query, vector, places)
                found.append((np.full(len(near), query), near, scores))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 16_384, query_rows: int = 32_768,
                       confidence: float = 0.97) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) where ``is_query`` holds,
    its ``k`` nearest among all other rows: ``query_id``, ``rank``, ``vec_id``,
    ``score`` (the inner product), ties to the smaller id.

    Rows without an id and vectors that are null, zero or hold null or
    non-finite components take no part; a repeated id counts once, and only
    vectors of the same size are compared. Each block of vectors meets each
    block of queries in one task, which bounds memory whatever the table's size.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                          F.size("embedding").alias("size")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    count = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, chunks = max(1, math.ceil(count[0] / block_rows)), max(1, math.ceil(count[1] / query_rows))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.select("id", "vector", "size", F.lit(False).alias("is_query"), part(blocks).alias("block"), every(chunks).alias("chunk"))
    asked = rows.where("is_query").select("id", "vector", "size", "is_query", every(blocks).alias("block"), part(chunks).alias("chunk"))

    def search(group: pa.Table) -> pa.Table:
        return search_block(group, k, confidence)

    found = indexed.unionByName(asked).groupBy("size", "block", "chunk").applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
