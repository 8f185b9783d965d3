"""Toxicity scores: held-out accuracy, the label model, and odd texts. Texts and insults are made up for the test."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from docfold.llm.samples import sample_texts
from docfold.llm.toxicity import document_toxicity, posterior_labels, toxicity_column, train, word_features
from docfold.llm.text import flat_utf8


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = document_toxicity(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    right = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.98 and right[1] > 0.85


def test_label_model_finds_good_voters_and_wrong_labels():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.3
    accurate = [np.where(rng.random(4000) < 0.9, truth, ~truth) for _ in range(6)]
    chance = rng.random(4000) < 0.5
    votes = np.array([*accurate, *[chance] * 8]).T  # eight voters that repeat one another and know nothing
    labels = np.where(rng.random(4000) < 0.05, ~truth, truth)
    found = posterior_labels(votes, labels.astype(float)) > 0.5
    assert (found != truth).mean() < 0.02 < (labels != truth).mean()


def test_features_of_each_word_and_stem():
    flat, bounds = flat_utf8(pa.array(["Blorgs blorgt", None, "", "blorgs", "ab, ab"]))
    buckets, rows = word_features(flat, bounds)
    by_text = [set(buckets[rows == i].tolist()) for i in range(5)]
    assert len(by_text[3]) == 3 and by_text[3] < by_text[0] and len(by_text[0]) == 4  # both words share two stems
    assert (len(by_text[1]), len(by_text[2]), len(by_text[4])) == (0, 0, 1)


def test_odd_texts_and_single_labels(spark):
    docs = spark.createDataFrame([(None,), ("",), ("   ",), ("word",), ("a b " * 50_000,), ("blorg " * 3,)], "text string")
    for labels in ([], [1, 1], [0, 1] * 40):
        own = ["".join(chr(97 + ord(c) - 48) for c in str(i * 7919)) for i in range(len(labels))]  # a word of its own for each text
        texts = [f"{word} {word}s blorg" if i % 2 else f"{word} {word}s" for i, word in enumerate(own)]
        model = train(pa.table({"text": pa.array(texts, pa.string()), "label": pa.array(labels, pa.int64())}))
        scores = [r[0] for r in docs.select(toxicity_column(spark, F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    assert scores[5] > 0.5 > scores[0]


def test_long_texts_give_a_stretch_to_the_sample(spark):
    long = "".join(map(chr, range(0x4E00, 0x4E00 + 5000)))
    sample = sample_texts(spark.createDataFrame([(long, 1), ("short", 0), (None, 1)], "text string, label int"), "label", most_chars=100).to_pylist()
    assert sorted(len(r["text"]) for r in sample) == [5, 100] and all(r["text"] in long or r["text"] == "short" for r in sample)
