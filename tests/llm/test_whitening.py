"""Whitened embeddings against numpy on one machine."""

import numpy as np
import pytest

from docfold.llm import whitening
from docfold.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>"


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(whitening, "COLUMNS_PER_BLOCK", 4)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(150, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    vectors[100:] = vectors[100]  # one very frequent vector
    odd = [(900, None), (901, []), (902, [1.0] * 9 + [None]), (903, [float("nan")] * 10), (904, [float("inf")] * 10), (905, [1.0] * 3)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(7)
    result = whiten(df, most_components=6)
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(0)
    values, components = np.linalg.eigh(apart.T @ (apart / len(x) ** 2) / len(x))
    rows = sorted(result.rows.collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in rows] == list(range(150)) and result.count == 150
    assert [r.deviation for r in rows] == (apart ** 2).sum(1).tolist()
    found, expected = np.array([r.whitened for r in rows]), apart / len(x) @ components[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-8)
    assert np.allclose(result.explained, values[::-1][:6] / values.sum()) and result.identity_error < 1e-9


@pytest.mark.parametrize("rows, components", [([], 0), ([(1, [1.0, 2.0])], 0), ([(1, [0.5, 2.0]), (2, [0.5, 2.0])], 0), ([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0])], 1)])
def test_little_or_no_variance(spark, tmp_path, rows, components):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == components * len(rows)
