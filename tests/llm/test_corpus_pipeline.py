"""The stages in a row: columns, kept documents and odd rows."""

import pytest

import corpus_pipeline
from docfold.llm.simhash import near_duplicates, one_of_each_group


def test_stages(spark, sf001):
    docs = first = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.schema == first.schema
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.6 * sizes[0]
    assert near_duplicates(docs).groupBy("root").count().where("count > 1").count() == 0
    ids = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in ids.collect()} == {r.doc_id for r in docs.collect()}
    assert ids.where("not round_trip or n_tokens = 0").count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (3, 0)]])
def test_nothing_to_learn_from_keeps_all(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, f"plain text number {i}", None) for i in range(8)], "doc_id long, text string, lang string")
    assert corpus_pipeline.good_documents(spark, docs, str(tmp_path)).count() == 8
    assert corpus_pipeline.known_languages(spark, docs, str(tmp_path)).count() == 8


def test_one_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(90))
    rows = [(3, text, 0), (2, text, 1), (2, text, 2), (None, text, 3), (7, text[::-1], 4), (None, "alone here", 5), (None, "alone here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash int")
    kept = one_of_each_group(docs).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept) == [(-1, "alone here"), (2, text), (7, text[::-1])]
    assert kept[0].asDict().keys() == {"doc_id", "text", "text_hash"}
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_empty_and_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for start in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            start = stage(spark, start, odd_dir).checkpoint()
            start.count()
