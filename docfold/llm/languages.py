"""Language of documents, and of the spans of mixed-language ones.

Every word gets a score for each language from its character trigrams. The
scripts of its letters narrow the candidates first. A Viterbi search then
labels the words of a document so that the sum of scores, less a penalty for
every change of language, is highest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.samples import chosen_rows, held_out, sample_texts
from docfold.llm.text import LOWER, flat_utf8, row_blocks
from docfold.sources.tables import table_path

BUCKETS = 1 << 16
RESULT = "lang_pred string, score double, spans array<struct<lang:string, start:int, end:int>>"

#: First and last UTF-8 lead byte of each script's letters.
SCRIPTS = {
    "latin": (0xC2, 0xCC), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD3), "armenian": (0xD4, 0xD5),
    "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDF), "indic and thai": (0xE0, 0xE0), "other syllables": (0xE1, 0xE2),
    "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED), "rare": (0xEE, 0xF4),
}
SCRIPT_OF = np.zeros(256, np.uint16)
for _bit, (_first, _last) in enumerate(SCRIPTS.values()):
    SCRIPT_OF[_first:_last + 1] = 1 << _bit
SCRIPT_OF[ord("a"):ord("z") + 1] = 1
LETTER = np.arange(256) >= 0x80
LETTER[ord("a"):ord("z") + 1] = True
LOWERED = np.frombuffer(LOWER, np.uint8)


@dataclass
class Words:
    """The words of a block of texts: byte range, text number and scripts, and
    the trigram bucket around each of their letters."""
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray
    first_trigram: np.ndarray


def split_words(flat: np.ndarray, bounds: np.ndarray) -> Words:
    """Words are runs of letters; a byte of a non-ASCII character counts as one."""
    low = LOWERED[flat]
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = LETTER[low]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(low))]
    first[cuts] |= inside[1:-1][cuts]
    last[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    code = low.astype(np.uint32) << 8
    code[1:] |= np.where(first[1:], 0, low[:-1])
    code[:-1] |= np.where(last[:-1], 0, low[1:]).astype(np.uint32) << 16
    letters = inside[1:-1]
    trigrams = ((code[letters] * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    sizes = ends - starts
    scripts = np.bitwise_or.reduceat(SCRIPT_OF[low[letters]], np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0, np.uint16)
    return Words(starts, ends, np.searchsorted(bounds, starts, "right") - 1, scripts, trigrams, np.cumsum(sizes) - sizes)


@dataclass
class LanguageModel:
    languages: list[str]
    scripts: np.ndarray  # scripts seen in each language
    weights: np.ndarray  # log probability by language and trigram bucket
    penalty: float = 10.0

    def word_scores(self, words: Words) -> np.ndarray:
        """Scores by word and language; languages that lack the word's scripts are out."""
        scores = np.empty((len(words.starts), len(self.languages)), np.float32)
        for i, weights in enumerate(self.weights):
            scores[:, i] = np.add.reduceat(weights[words.trigrams], words.first_trigram) if len(words.starts) else 0
        possible = (words.scripts[:, None] & self.scripts[None, :]) != 0
        possible[~possible.any(1)] = True
        return np.where(possible, scores, scores.min(initial=0) - 100)


def train(sample: pa.Table, penalty: float = 10.0) -> LanguageModel:
    """Trigram statistics of each language in ``sample`` (text, label)."""
    languages = sorted(set(sample["label"].to_pylist()))
    scripts, weights = np.zeros(len(languages), np.uint16), np.zeros((len(languages), BUCKETS), np.float32)
    for i, lang in enumerate(languages):
        texts = sample.filter(pc.equal(sample["label"], lang))["text"].combine_chunks()
        words = split_words(*flat_utf8(texts))
        counts = np.bincount(words.trigrams, minlength=BUCKETS) + 0.5
        weights[i] = np.log(counts / counts.sum())
        for bit in range(len(SCRIPTS)):  # a script counts from one word in a thousand
            if (words.scripts >> bit & 1).sum() * 1000 >= max(1, len(words.scripts)):
                scripts[i] |= 1 << bit
    return LanguageModel(languages, scripts, weights, penalty)


def best_labels(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words, texts in step with each other: the n-th words
    of all texts that have one are one numpy operation."""
    firsts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, int)
    sizes = np.diff(np.r_[firsts, len(rows)])
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = firsts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    came_from, own = np.zeros(scores.shape, np.int8), np.arange(scores.shape[1], dtype=np.int8)
    total = np.zeros((len(firsts), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        at, now = firsts[:n] + step, total[:n]
        best = now.argmax(1)
        changed = now[np.arange(n), best][:, None] - penalty
        came_from[at] = np.where(now >= changed, own, best[:, None])
        total[:n] = np.maximum(now, changed) - changed + scores[at]
    labels = np.zeros(len(rows), np.int8)
    label = total.argmax(1).astype(np.int8)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = firsts[:n] + step
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


def label_texts(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Language, score and language spans (in characters) of each text."""
    flat, bounds = flat_utf8(texts)
    count, langs = len(texts), len(model.languages)
    parts = []
    for a, b in row_blocks(bounds, 1 << 20):
        block = flat[bounds[a]:bounds[b]]
        words = split_words(block, bounds[a:b + 1] - bounds[a])
        chars = np.r_[0, np.cumsum((block & 0xC0) != 0x80, dtype=np.int32)]
        before = chars[bounds[a:b] - bounds[a]][words.rows]
        parts.append((model.word_scores(words), words.rows + a, chars[words.starts] - before, chars[words.ends] - before))
    scores, rows, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros((0, langs)), *np.zeros((3, 0), int))
    labels = best_labels(scores, rows, model.penalty) if langs else np.zeros(len(rows), np.int8)
    votes = np.bincount(rows * langs + labels, minlength=count * langs).reshape(count, langs) if langs else np.zeros((count, 1))
    total = votes.sum(1)
    for i in np.flatnonzero(total > 0) if langs else ():  # symbols beyond ASCII aren't letters
        span = flat[bounds[i]:bounds[i + 1]]
        if span.min() >= 0x80 or not ((span | 0x20) - 97 < 26).any():
            if not any(c.isalpha() for c in span.tobytes().decode()):
                total[i] = 0
    known = total > 0
    names = np.array([*model.languages, "und"], object)
    best = np.where(known, votes.argmax(1), langs)
    share = np.where(known, votes.max(1, initial=0) / np.maximum(total, 1), 0.0)
    new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (labels[1:] != labels[:-1])] & known[rows]) if len(rows) else np.zeros(0, int)
    closing = np.r_[new[1:], len(rows)] - 1
    closing = np.minimum(closing, np.searchsorted(rows, rows[new], "right") - 1) if len(new) else closing[:0]
    offsets = np.r_[0, np.cumsum(np.bincount(rows[new], minlength=count))]
    spans = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(names[labels[new]], pa.string()), pa.array(starts[new], pa.int32()), pa.array(ends[closing], pa.int32())], ["lang", "start", "end"]))
    return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(share, pa.float64()), spans], ["lang_pred", "score", "spans"])


def language_column(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred``, ``score``, ``spans`` of a text column.

    ``lang_pred`` is the language of most words and ``score`` its share of them;
    a text that is null, empty or has no letters is ``und`` with score 0 and no
    spans, as is every text when the model has learned no language.
    """
    shared = spark.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        return label_texts(texts, shared.value)

    return F.arrow_udf(batch, RESULT).asNondeterministic()(text)


def train_on(docs: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """A model of every language in column ``lang``, from about
    ``rows_per_language`` texts of each."""
    return train(sample_texts(chosen_rows(docs, "lang", rows_per_language), "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    test = held_out("doc_id", 3, 1)
    found = language_column(spark, F.col("text"), train_on(docs.where(~test)))
    return docs.select("doc_id", test.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")
