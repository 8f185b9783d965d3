"""Toxicity score of documents, by weak supervision.

Words and word stems that occur mostly in texts labelled toxic are dealt out to
lexicons. Each lexicon votes on a text, and so do patterns such as masked words
and shouting. A generative model of the votes estimates how accurate the voters
are and how they hang together, without trusting any one of them or the labels,
and gives each text the probability that it is toxic. A linear classifier of
words and stems learns these probabilities and scores all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.adam import minimise
from docfold.llm.samples import chosen_rows, held_out, sample_texts
from docfold.llm.text import LOWER, flat_utf8, row_blocks
from docfold.sources.tables import table_path

BUCKETS = 1 << 20
#: A word gives a feature for itself and for its first 4, 5 and 6 bytes.
STEMS = (4, 5, 6)
LONGEST = 24
LEXICONS = 16
PATTERNS = [re.compile(p) for p in (
    r"\w[*#$%&@]{2,}",  # masked words
    r"[!?]{2,}",
    r"\b[A-Z]{4,}\b.*\b[A-Z]{4,}\b",  # shouting
    r"(?i)\b(you|du|tu|usted|vous)\b",
    r"(.)\1{4,}",  # drawn-out letters and signs
)]
#: How often a given label is taken to be right.
LABEL_ACCURACY = 0.95

LOWERED = np.frombuffer(LOWER, np.uint8)
LETTER = np.array([c >= 0x80 or chr(c).isalpha() for c in range(256)])


def word_features(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and stems, and the number of each one's text."""
    letter = LETTER[flat]
    inside = np.r_[False, letter[1:] & letter[:-1]] if len(flat) else letter
    inside[bounds[:-1][bounds[:-1] < len(flat)]] = False
    starts = np.flatnonzero(letter & ~inside)
    ends = np.flatnonzero(letter & ~np.r_[inside[1:], False]) + 1
    rows = np.searchsorted(bounds, starts, "right") - 1
    sizes = ends - starts
    hashes, found, at = np.zeros(len(starts), np.uint64), [], []
    for place in range(LONGEST):
        going = np.flatnonzero(sizes > place)
        if place in STEMS:
            found.append(hashes[going] * np.uint64(2) + np.uint64(1))
            at.append(rows[going])
        if not len(going):
            break
        hashes[going] = hashes[going] * np.uint64(0x100000001B3) + LOWERED[flat[starts[going] + place]] + np.uint64(1)
    found, at = np.concatenate([*found, hashes * np.uint64(2)]), np.concatenate([*at, rows])
    return ((found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int32), at.astype(np.int32)


def distinct_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_features`` of all texts, each bucket once a text, by text."""
    flat, bounds = flat_utf8(texts)
    found = [np.zeros(0, np.int64)]
    for a, b in row_blocks(bounds, 1 << 20):
        buckets, rows = word_features(flat[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
        found.append(np.unique((a + rows.astype(np.int64)) * BUCKETS + buckets))
    both = np.concatenate(found)
    return (both % BUCKETS).astype(np.int32), (both // BUCKETS).astype(np.int32)


def copy_weights(buckets: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """One over the number of texts that look like copies of each text: those
    that share its two smallest feature hashes."""
    mixed = (buckets.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
    firsts = np.searchsorted(rows, np.arange(n))
    filled = np.flatnonzero(np.bincount(rows, minlength=n))
    sketch = np.arange(n, dtype=np.float64) - n
    if len(filled):
        sketch[filled] = np.minimum.reduceat(mixed, firsts[filled]) + np.minimum.reduceat(mixed * np.uint64(0x2545F491) % np.uint64(1 << 31), firsts[filled]) / 2 ** 31
    _, group, size = np.unique(sketch, return_inverse=True, return_counts=True)
    return 1 / size[group]


def telling_features(buckets: np.ndarray, rows: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By bucket: how many standard errors its share of toxic texts is above that
    of clean ones, and how many times as large it is. ``toxic`` gives each text's
    probability, and copies of a text count as one."""
    bad_weight, clean_weight = weights * toxic, weights * (1 - toxic)
    bad, clean = np.bincount(buckets, bad_weight[rows], BUCKETS), np.bincount(buckets, clean_weight[rows], BUCKETS)
    in_bad, in_clean = bad_weight.sum() + 1, clean_weight.sum() + 1
    pooled = (clean + bad + 1) / (in_bad + in_clean)
    z = (bad / in_bad - clean / in_clean) / np.sqrt(pooled * (1 - pooled) * (1 / in_bad + 1 / in_clean))
    return z, (bad + 0.1) / in_bad / ((clean + 0.1) / in_clean)


def lexicon_votes(buckets: np.ndarray, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Whether each text has an entry of each lexicon. Entries are words and stems
    that are clearly, and many times, more frequent in texts labelled toxic."""
    z, times = telling_features(buckets, rows, labels, weights)
    entry = np.flatnonzero(((z > 4) & (times > 5))[buckets])
    votes = np.zeros((len(labels), LEXICONS), bool)
    votes[rows[entry], buckets[entry] % LEXICONS] = True
    return votes


def pattern_votes(texts: pa.Array) -> np.ndarray:
    return np.array([[bool(p.search(t.as_py() or "")) for p in PATTERNS] for t in texts]).reshape(len(texts), len(PATTERNS))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability of each text to be toxic, from a generative model of the votes.

    The truth decides how often each voter says yes: its accuracy. What voters
    have in common beyond the truth is their correlation, and the evidence of a
    voter is divided by the number of voters that repeat it. Both are estimated by
    expectation and maximisation. A given label is one more vote, of known accuracy."""
    trust = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    given = np.where(labels > 0, trust, -trust)
    toxic = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        yes = [(side @ votes + 0.5) / (side.sum() + 1) for side in (1 - toxic, toxic)]
        beyond = votes - np.outer(1 - toxic, yes[0]) - np.outer(toxic, yes[1])
        spread = np.sqrt((beyond ** 2).mean(0)) + 1e-9
        repeated = np.abs(beyond.T @ beyond / len(votes) / np.outer(spread, spread)).sum(0)
        for_yes, for_no = np.log(yes[1] / yes[0]), np.log((1 - yes[1]) / (1 - yes[0]))
        evidence = np.where(votes, for_yes, for_no) @ (1 / np.maximum(repeated, 1))
        share = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
        toxic = 1 / (1 + np.exp(-np.clip(evidence + np.log(share / (1 - share)) + given, -40, 40)))
    return toxic


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by bucket
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        flat, bounds = flat_utf8(texts)
        total = np.full(len(texts), self.offset)
        for a, b in row_blocks(bounds):
            buckets, rows = word_features(flat[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
            telling = self.weights[buckets] != 0
            once = np.unique(rows[telling].astype(np.int64) * BUCKETS + buckets[telling])
            total[a:b] += np.bincount(once // BUCKETS, self.weights[once % BUCKETS], b - a)
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit(buckets: np.ndarray, rows: np.ndarray, target: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """A logistic regression on the posterior labels ``target``, both kinds weighing
    the same. Only features that clearly tell toxic texts from clean ones get a
    weight, so that long texts don't add up chance."""
    z, _ = telling_features(buckets, rows, target, weights)
    telling = (np.abs(z) > 3)[buckets]
    used, place = np.unique(buckets[telling], return_inverse=True)
    rows = rows[telling]
    weights = weights * np.where(target > 0.5, 0.5 / max(weights @ (target > 0.5), 1e-9), 0.5 / max(weights @ (target <= 0.5), 1e-9))

    def slopes(_: int, params: list[np.ndarray]) -> list[np.ndarray]:
        logits = np.bincount(rows, params[0][place], len(target)) + params[1]
        error = (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - target) * weights
        return [np.bincount(place, error[rows], len(used)), error.sum()]

    fitted, offset = minimise([np.zeros(len(used)), np.zeros(())], slopes, steps=300, rate=0.02, decay=1e-4)
    every = np.zeros(BUCKETS, np.float32)
    every[used] = fitted
    return ToxicityModel(every, float(offset))


def train(sample: pa.Table) -> ToxicityModel:
    """A model from texts with label 0 or 1; without both labels it scores every text alike."""
    texts, labels = sample["text"].cast(pa.large_string()).combine_chunks(), np.array(sample["label"].to_pylist(), float)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 4.0 if len(labels) and labels[0] else -4.0)
    buckets, rows = distinct_features(texts)
    weights = copy_weights(buckets, rows, len(labels))
    votes = np.hstack([lexicon_votes(buckets, rows, labels, weights), pattern_votes(texts)])
    return fit(buckets, rows, posterior_labels(votes, labels), weights)


def toxicity_column(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return F.arrow_udf(batch, "double").asNondeterministic()(text)


def train_on(docs: DataFrame, labels: DataFrame, rows_per_label: int = 3000) -> ToxicityModel:
    """A model from about ``rows_per_label`` texts of each ``toxic`` in ``labels``; a
    document with conflicting labels counts as toxic."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen_rows(labels, "toxic", rows_per_label)
    docs = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most about 2 * rows_per_label ids
    return train(sample_texts(docs, "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out of training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    test = held_out("doc_id", 5, 0)
    model = train_on(docs, spark.read.parquet(table_path(tables_dir, "labels")).where(~test))
    scored = docs.select("doc_id", test.alias("held_out"), toxicity_column(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
