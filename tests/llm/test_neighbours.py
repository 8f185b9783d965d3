"""Neighbours found, against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from docfold.llm.neighbours import Block, embedding_neighbours, nearest_neighbours


def exact(ids, vectors, query, k):
    scores = (vectors.astype(np.float64) * vectors[ids == query][0].astype(np.float64)).sum(1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_recall(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas().sort_values("vec_id")
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding)
    found = {}
    for r in embedding_neighbours(spark, sf001).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = [len({i for i, _ in own} & {i for i, _ in exact(ids, vectors, q, 20)}) / 20 for q, own in found.items()]
    assert np.mean(hits) >= 0.95


def test_copies_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(40, 5)).astype(np.float32)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(100 + i, vectors[3]) for i in range(300)]
    odd = [(500, None), (501, [0.0] * 5), (502, [1.0, None, 1.0, 1.0, 1.0]), (503, [float("nan")] * 5), (504, [float("inf")] * 5), (None, vectors[0]), (505, [1.0, 2.0]), (0, vectors[0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    ids, known = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32)
    for block in (10_000, 50):
        found = {}
        for r in nearest_neighbours(table, F.col("vec_id") < 40, k=10, block_rows=block, query_rows=block, confidence=1.0).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert found == {i: exact(ids, known, i, 10) for i in range(40)}


def test_queries_searched_together_find_what_each_finds_alone():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16)) * 4
    vectors = (centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * rng.random((3000, 1))).astype(np.float32)
    vectors[100:110] = vectors[0]
    for rows, k in ((3000, 10), (3000, 1), (5, 10)):
        block, queries = Block(np.arange(rows), vectors[:rows], k), vectors[:50].astype(np.float64)
        for confidence in (0.5, 0.97, 1.0):
            alone = [block.search(query[None], confidence)[0] for query in queries]
            for one, places in zip(alone, block.search(queries, confidence)):
                assert sorted(one) == sorted(places) and len(places) >= min(k + 1, len(block.rows))


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
