"""Quality scores: held-out accuracy, and texts with nothing to go by."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from docfold.llm.quality import BUCKETS, OWN, SIZE, document_quality, neighbour_sums, quality_column, train, word_buckets
from docfold.llm.text import flat_utf8


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = document_quality(spark, tables).where("held_out").join(labels, "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("share"))
    assert all(r.share > 0.93 for r in right.collect())
    # Calibrated: the mean score is close to the share of good documents.
    score, share = scored.agg(F.avg("score"), F.avg("quality")).first()
    assert abs(score - share) < 0.05


def test_odd_texts_and_single_labels(spark):
    docs = spark.createDataFrame([(None,), ("",), ("   ",), ("word",), ("a b " * 50_000,)], "text string")
    for labels in ([], [1, 1], [0, 1]):
        model = train(pa.table({"text": pa.array(["fine words", "bad *** ***"][:len(labels)], pa.string()), "label": pa.array(labels, pa.int64())}))
        scores = [r[0] for r in docs.select(quality_column(spark, F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]


def test_neighbour_sums_equal_brute_force(spark):
    texts = ["a b c a", None, "", "x", "b a", "c " * 40_000, "ä 12 !? b"]
    expected = np.zeros((BUCKETS, SIZE), int)
    for text in texts:
        buckets, _ = word_buckets(*flat_utf8(pa.array([text], pa.string())))
        for i, bucket in enumerate(buckets):
            for other in [*buckets[max(0, i - 2):i], *buckets[i + 1:i + 3]]:
                expected[bucket] += OWN[other]
    found = neighbour_sums(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert (found == expected).all() and found.any()


def test_training_on_a_very_long_text(spark, tmp_path):
    texts = [f"good words {i}" if i % 2 else f"*** $$$ {i}" for i in range(60)] + ["$$$ " * 1_000_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(61)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    scores = {r.doc_id: r.score for r in document_quality(spark, str(tmp_path)).collect()}
    assert len(scores) == 61 and scores[60] < 0.5 and scores[1] > 0.5 > scores[2]


def test_unlabelled_tables(spark, tmp_path):
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [(r.doc_id, r.score) for r in document_quality(spark, str(tmp_path)).collect()] == [(1, 0.5)]
