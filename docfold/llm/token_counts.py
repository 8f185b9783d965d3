"""Token counts of documents, encoding every distinct text once.

Counts are cached under the digests of the content and of the tokenizer file.
Only contents that the cache lacks are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.session import job_folder
from docfold.sources.tables import table_path

CACHE = "digest binary, tokenizer string, n_tokens long"
BATCH_CHARS = 1 << 20
#: Characters of the words whose counts a task remembers.
REMEMBERED_CHARS = 1 << 22
#: Parts of a text that begin at each space before a non-space, and nowhere else.
WORD = re.compile(r".[^ ]*(?: +(?!\S)[^ ]*)*", re.DOTALL)


def cuts_at_spaces(settings: dict) -> bool:
    """Whether a tokenizer lets no token reach over the start of a ``WORD``."""
    before = settings.get("pre_tokenizer") or {}
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not settings.get("normalizer"))


def word_by_word(count: Callable[[list[str]], list[int]], added: list[str]) -> Callable[[list[str]], list[int]]:
    """``count`` for whole texts, calling it once for each distinct word. A text
    with one of the ``added`` tokens, which may reach over spaces, is one word."""
    known: dict[str, int] = {}
    size = 0

    def counts(texts: list[str]) -> list[int]:
        nonlocal size
        words = [[text] if any(token in text for token in added) else WORD.findall(text) for text in texts]
        if size > REMEMBERED_CHARS:
            known.clear()
            size = 0
        new = list(set().union(*words).difference(known))
        known.update(zip(new, count(new)))
        size += sum(map(len, new))
        return [sum(map(known.__getitem__, own)) for own in words]

    return counts


def count_column(text, vocabulary: bytes, model: bool):
    """Tokens of a text column as the library of ``vocabulary`` counts them,
    without added special tokens, truncation or padding."""
    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if model:
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
            count = lambda part: [len(ids) for ids in processor.encode(part)]
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
            import tokenizers

            tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            count = lambda part: [len(e) for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            settings = json.loads(vocabulary)
            if cuts_at_spaces(settings):
                count = word_by_word(count, [token["content"] for token in settings.get("added_tokens", [])])
        for batch in texts:
            counts, part, size = [], [], 0
            for text in batch:
                part.append(text.as_py() or "")
                size += len(part[-1])
                if size >= BATCH_CHARS:
                    counts += count(part)
                    part, size = [], 0
            yield pa.array(counts + (count(part) if part else []), pa.int64())

    return F.arrow_udf(batches, "long").asNondeterministic()(text)


def token_counts(docs: DataFrame, vocabulary_path: str, cache: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; a null text is empty.

    ``vocabulary_path`` names a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece; ``cache`` is a folder of Parquet files,
    made if absent. The cache is joined on digests alone. Of the rows with a
    missing content, the one with the smallest id stands for all of them, and
    the join on content and id spreads a content that very many rows share.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()
    version = hashlib.sha256(vocabulary).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    missing = (rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
               .join(known, "digest", "left_anti").withColumnRenamed("digest", "first_digest"))
    chosen = rows.join(missing, F.col("digest").eqNullSafe(F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    counted = chosen.select("digest", count_column(F.col("text"), vocabulary, vocabulary_path.endswith(".model")).alias("n_tokens"))
    counted.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).select(
        "digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(known, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    ``limit`` tokens. ``TOKENIZER_DIR`` names the folder of vocabularies."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), job_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
