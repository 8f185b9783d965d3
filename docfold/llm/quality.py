"""Quality score of documents.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of those of its neighbours, in all
documents, and its own.
A document is the mean of its words, with the length of that mean, the likeness
of successive words (both show repetition) and the number of words. A network of
two layers scores it, and a temperature fitted on rows it wasn't trained on makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.adam import minimise
from docfold.llm.samples import chosen_rows, held_out, sample_texts
from docfold.llm.text import flat_utf8, row_blocks
from docfold.sources.tables import table_path

BUCKETS, SIZE, HIDDEN = 1 << 15, 32, 24
#: Bytes of text that are hashed at once, which takes about 60 times the memory.
BLOCK = 1 << 20
INPUTS = SIZE + 3

#: Kinds of byte: 0 white space, 1 letters and everything beyond ASCII, 2 digits, 3 signs.
KIND = np.full(256, 3, np.uint8)
KIND[0x80:] = 1
KIND[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = 1
KIND[ord("0"):ord("9") + 1] = 2
KIND[[*range(0x09, 0x0E), 0x20]] = 0
POWERS = np.cumprod(np.r_[1, np.full(63, 1_000_003)].astype(np.uint64), dtype=np.uint64)


def word_buckets(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket and text number of every word: a run of one kind of character,
    case kept, so that signs and capitals count."""
    kind = KIND[flat]
    new = np.r_[True, kind[1:] != kind[:-1]] if len(kind) else np.zeros(0, bool)
    new[bounds[:-1][bounds[:-1] < len(kind)]] = True
    starts = np.flatnonzero(new)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.arange(len(flat)) - np.repeat(starts, np.diff(np.r_[starts, len(flat)]))
    hashes = np.add.reduceat((flat + np.uint64(1)) * POWERS[np.minimum(place, 63)], starts)
    words = kind[starts] > 0
    buckets = (hashes[words] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
    return buckets.astype(np.int64), np.searchsorted(bounds, starts[words], "right") - 1


#: The random vector of each bucket.
OWN = np.random.default_rng(7).choice(np.array([-1, 0, 0, 0, 1], np.int8), (BUCKETS, SIZE))


def add_neighbours(total: np.ndarray, buckets: np.ndarray, rows: np.ndarray, reach: int = 2) -> None:
    """Add the vectors of all words within ``reach`` words to those of each bucket."""
    near = np.zeros((len(buckets), SIZE), np.int8)
    for gap in range(1, min(reach, len(buckets) - 1) + 1):
        same = (rows[gap:] == rows[:-gap])[:, None]
        near[:-gap] += OWN[buckets[gap:]] * same
        near[gap:] += OWN[buckets[:-gap]] * same
    order = np.argsort(buckets, kind="stable")
    firsts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    if len(firsts):
        total[buckets[order][firsts]] += np.add.reduceat(near[order], firsts, axis=0, dtype=np.int64)


def neighbour_sums(docs: DataFrame) -> np.ndarray:
    """For each bucket the summed vectors of its words' neighbours in column
    ``text`` of all documents. One row per bucket reaches the driver."""
    columns = [f"d{i}" for i in range(SIZE)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, SIZE), np.int64)
        for batch in batches:
            flat, bounds = flat_utf8(batch.column(0))
            for a, b in row_blocks(bounds, BLOCK):
                add_neighbours(total, *word_buckets(flat[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]))
        found = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *(pa.array(total[found, i]) for i in range(SIZE))], ["bucket", *columns])

    summed = docs.select("text").mapInArrow(sums, "bucket int, " + ", ".join(f"{c} long" for c in columns))
    rows = summed.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    total = np.zeros((BUCKETS, SIZE), np.int64)
    total[rows["bucket"].to_numpy()] = np.column_stack([rows[c].to_numpy() for c in columns])
    return total


def word_vectors(neighbours: np.ndarray) -> np.ndarray:
    """Random-indexing vectors of all buckets, of length one."""
    total = (neighbours + 2 * OWN).astype(np.float32)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)


@dataclass
class QualityModel:
    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of the first, then of the second layer
    temperature: float = 1.0

    @property
    def tells_apart(self) -> bool:
        """False if there was nothing to learn and every text scores alike."""
        return bool(self.layers[0].any())

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """What the network reads of each text; zeros for a text without words."""
        flat, bounds = flat_utf8(texts)
        pooled = np.zeros((len(texts), INPUTS))
        for a, b in row_blocks(bounds, BLOCK):
            buckets, rows = word_buckets(flat[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
            if len(rows):
                firsts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                counts = np.diff(np.r_[firsts, len(rows)])
                vectors, at = self.vectors[buckets], a + rows[firsts]
                alike = np.r_[0, np.einsum("ij,ij->i", vectors[1:], vectors[:-1])]
                alike[firsts] = 0
                means = np.add.reduceat(vectors, firsts, axis=0) / counts[:, None]
                pooled[at, :SIZE], pooled[at, SIZE] = means, np.linalg.norm(means, axis=1)
                pooled[at, SIZE + 1] = np.add.reduceat(alike, firsts) / counts
                pooled[at, SIZE + 2] = np.log1p(counts)
        return pooled

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.shift) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pooled(texts)) / self.temperature, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Both layers, on the cross-entropy with both labels weighing the same."""
    rng = np.random.default_rng(11)
    weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)

    def slopes(_: int, layers: list[np.ndarray]) -> list[np.ndarray]:
        w1, b1, w2, b2 = layers
        hidden = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -40, 40))) - y) * weight
        back = error[:, None] * w2 * (1 - hidden ** 2)
        return [x.T @ back, back.sum(0), hidden.T @ error, error.sum()]

    start = [rng.normal(0, INPUTS ** -0.5, (INPUTS, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    return minimise(start, slopes, steps=600, rate=0.01)


def train(sample: pa.Table, neighbours: np.ndarray | int = 0) -> QualityModel:
    """A model from texts with label 0 or 1 and the sums of ``neighbour_sums``; every
    fifth text only sets the temperature. Without texts of both labels it scores
    every text alike."""
    texts, y = sample["text"].cast(pa.large_string()).combine_chunks(), np.array(sample["label"].to_pylist(), float)
    model = QualityModel(word_vectors(neighbours), np.zeros(INPUTS), np.ones(INPUTS), [np.zeros((INPUTS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())])
    if len(set(y)) < 2:
        model.layers[3] = np.array(4.0 if len(y) and y[0] else -4.0 if len(y) else 0.0)
        return model
    x = model.pooled(texts)
    model.shift, model.scale = x.mean(0), x.std(0) + 1e-6
    aside = np.arange(len(y)) % 5 == 4
    model.layers = fit((x[~aside] - model.shift) / model.scale, y[~aside])
    if len(set(y[aside])) == 2:
        logits = model.logits(x[aside])
        loss = lambda t: np.logaddexp(0, np.where(y[aside] > 0, -logits, logits) / t).mean()
        model.temperature = min(np.geomspace(0.5, 20, 60), key=loss)
    return model


def quality_column(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality; null and empty texts get the
    score of a text without words."""
    shared = spark.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return F.arrow_udf(batch, "double").asNondeterministic()(text)


def train_on(docs: DataFrame, labels: DataFrame, rows_per_label: int = 3000) -> QualityModel:
    """A model from the words of all ``docs`` and about ``rows_per_label`` texts of each
    ``quality`` in ``labels``; a document with conflicting labels counts as the lower one."""
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen_rows(labels, "quality", rows_per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most about 2 * rows_per_label ids
    return train(sample_texts(texts, "quality"), neighbour_sums(docs))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the labels of a quarter of them are held out of training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    test = held_out("doc_id", 4, 2)
    model = train_on(docs, spark.read.parquet(table_path(tables_dir, "labels")).where(~test))
    scored = docs.select("doc_id", test.alias("held_out"), quality_column(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
