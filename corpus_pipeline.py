"""From raw documents to token ids of clean, distinct ones.

Each stage reads what the one before it kept. All but the last return documents
with their columns as they came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.decontamination import find_test_items
from docfold.llm.languages import language_column
from docfold.llm.languages import train_on as learn_languages
from docfold.llm.pieces import encoded_documents
from docfold.llm.quality import quality_column
from docfold.llm.quality import train_on as learn_quality
from docfold.llm.samples import held_out
from docfold.llm.simhash import one_of_each_group
from docfold.session import job_folder
from docfold.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7; none if the
    labels don't show it both good and bad texts."""
    model = learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out("doc_id", 4, 2)))
    if not model.tells_apart:
        return docs
    return docs.where(quality_column(spark, F.col("text"), model) >= 0.7)


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; none if no document
    names its language, since then none can be learned."""
    model = learn_languages(docs.where(~held_out("doc_id", 3, 1)))
    if not len(model.languages):
        return docs
    return docs.where(language_column(spark, F.col("text"), model)["lang_pred"] != "und")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from the benchmark."""
    found = find_test_items(docs.select("text", F.struct("*").alias("doc")), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.where(~F.col("contaminated")).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents that are left."""
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = job_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
