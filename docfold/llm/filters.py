"""How document filters act together, in every order.

Each filter is a letter and a bit. Documents are counted by the set of filters
that they fail; a recursive query then extends filter orders letter by letter
over these sets, so no document is read again for another order.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.sources.tables import table_path

#: Between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, by letter: true if it fails.

    A: under 200 words. B: under half of its words distinct. C: over 2 % capitals
    A-Z. D: has one of ``#$%&*|``. A null text is empty."""
    words = F.array_remove(F.split(text, BLANK), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and ``mask``, the bits of all filters they fail,
    with those labelled good and toxic.

    The last filter, E, fails a text that a smaller ``doc_id`` has too, anywhere in
    the table; of rows with equal id and text one passes, and null ids come last.
    A repeated text is reduced to one row per part and label before its rows meet,
    so no text is too frequent. A document with several labels counts under each
    kind that one of them names.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((fails.cast("int") * (1 << i) for i, fails in enumerate(text_failures(text).values())), F.lit(0))
    known = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    marked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    kinds = ["part", "mask", "good", "toxic"]
    marked = marked.join(known, "doc_id", "left").na.fill(False, ["good", "toxic"])
    groups = marked.groupBy("digest", *kinds).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *kinds)
    repeated = 1 << 4  # the bit of filter E
    split = groups.withColumn("passing", (F.row_number().over(order) == 1).cast("long")).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct("mask", F.col("passing").alias("documents")),
            F.struct((F.col("mask") + repeated).alias("mask"), (F.col("documents") - F.col("passing")).alias("documents")))))
    count = lambda kind: F.sum(F.when(F.col(kind), F.col("documents")).otherwise(0))
    return split.where("documents > 0").groupBy("part", "mask").agg(
        F.sum("documents").alias("documents"), count("good").alias("good"), count("toxic").alias("toxic"))


STEPS_SQL = """
WITH RECURSIVE filters AS (
  SELECT substr('{letters}', i + 1, 1) AS letter, shiftleft(1, i) AS bit FROM (SELECT explode(sequence(0, {last})) AS i)),
steps(mask, filter_order, applied, step, alone, removed, redundant) AS (
  SELECT explode(sequence(0, {masks})), '', 0, 0, false, false, false
  UNION ALL
  SELECT mask, filter_order || letter, applied | bit, step + 1, mask = bit,
         mask & bit > 0 AND mask & applied = 0, mask & bit > 0 AND mask & applied > 0
  FROM steps JOIN filters ON applied & bit = 0)
SELECT *, right(filter_order, 1) AS letter, mask & applied = 0 AS kept FROM steps WHERE step > 0"""


def filter_orders(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What every filter removes in every order of the filters, by ``part``.

    ``cells`` come from ``failure_cells``; bit i of a mask belongs to letter i.
    Orders that begin alike share their first steps, which are worked out once.
    An empty table gives no rows.
    """
    spark, size = cells.sparkSession, len(letters)
    steps = spark.sql(STEPS_SQL.format(letters=letters, last=size - 1, masks=(1 << size) - 1))
    count = lambda condition, of="documents": F.sum(F.when(condition, F.col(of)).otherwise(0))
    begun = cells.join(steps, "mask").groupBy("part", "filter_order", "letter", "step").agg(
        count(F.col("kept")).alias("kept"), count(F.col("removed")).alias("removed"), count(F.col("redundant")).alias("redundant"),
        count(F.col("alone")).alias("unique_fails"), count(F.col("removed"), "good").alias("good_lost"), count(F.col("removed"), "toxic").alias("toxic_lost"))
    endings = F.element_at(F.array(*(F.lit(factorial(size - s)) for s in range(1, size + 1))), F.col("step"))
    shapley = F.sum(F.col("removed") * endings).over(Window.partitionBy("part", "letter"))
    whole = steps.where((F.col("step") == size) & (F.col("mask") == 0)).select(F.col("filter_order").alias("whole"))
    begins = whole.select("whole", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("length")).select(
        "whole", F.expr("left(whole, length)").alias("filter_order"))
    return begun.withColumn("shapley", shapley).join(begins, "filter_order").select(
        "part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters over all documents, by source and in all 120 orders."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return filter_orders(failure_cells(docs, spark.read.parquet(table_path(tables_dir, "labels"))))
