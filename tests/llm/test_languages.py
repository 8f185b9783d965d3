"""Languages of whole and of mixed texts, on sentences written for the test."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docfold.llm.languages import best_labels, document_languages, language_column, train

SENTENCES = {
    "en": "the weather was fine and they walked through the old town with their friends",
    "de": "das Wetter war schön und sie gingen mit ihren Freunden durch die alte Stadt",
    "ru": "погода была хорошая и они гуляли по старому городу со своими друзьями",
}


@pytest.fixture(scope="module")
def model():
    rng = random.Random(2)
    rows = [(" ".join(rng.sample(s.split(), 9)), lang) for lang, s in SENTENCES.items() for _ in range(30)]
    return train(pa.table({"text": [t for t, _ in rows], "label": [lang for _, lang in rows]}))


def test_viterbi_equals_brute_force():
    rng = np.random.default_rng(4)
    rows = np.repeat([0, 2, 3], [1, 6, 4])
    scores = rng.normal(0, 3, (len(rows), 3)).astype(np.float32)
    found = best_labels(scores, rows, 2.0)
    for row in set(rows):
        own = scores[rows == row]
        value = lambda path: sum(own[i, x] for i, x in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert tuple(found[rows == row]) == max(itertools.product(range(3), repeat=len(own)), key=value)


def test_mixed_and_odd_texts(spark, model):
    mixed = f"{SENTENCES['en']}. {SENTENCES['de']}! 12 {SENTENCES['ru']} {SENTENCES['ru']}"
    rows = [(1, SENTENCES["de"]), (2, mixed), (3, None), (4, ""), (5, "12 – 34!"), (6, "THE OLD TOWN"), (6, "THE OLD TOWN")]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = docs.select("id", language_column(spark, F.col("text"), model).alias("f")).select("id", "f.*").collect()
    assert [r.lang_pred for r in found] == ["de", "ru", "und", "und", "und", "en", "en"]
    assert [r.score for r in found][2:5] == [0.0] * 3 and all(0 <= r.score <= 1 for r in found)
    assert [s.lang for s in found[1].spans] == ["en", "de", "ru"]
    assert mixed[found[1].spans[1].start:found[1].spans[1].end] == SENTENCES["de"]


def test_no_training_rows(spark):
    model = train(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.string())}))
    row = spark.createDataFrame([("some text",)], "text string").select(language_column(spark, F.col("text"), model).alias("f")).first()
    assert row.f.lang_pred == "und"


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert found[0] > 0.97
