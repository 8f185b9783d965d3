"""Whitening of embeddings: uncorrelated components of equal variance.

The centred vectors are a distributed block matrix. Its product with its own
transpose gives the covariance, whose eigenvectors are small enough for one
machine, and its product with the whitening matrix gives the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.session import job_folder
from docfold.sources.tables import table_path

ROWS_PER_BLOCK = COLUMNS_PER_BLOCK = 1024
#: Blocks that one task multiplies and adds up.
BLOCKS_PER_TASK = 64
#: Eigenvalues below this share of the largest are taken for rounding errors.
LEAST_SHARE = 1e-12


@dataclass
class Whitened:
    rows: DataFrame  # vec_id, deviation, and an array with one whitened value per component
    count: int
    explained: list[float]  # share of the variance, by component
    identity_error: float  # how far the covariance of the whitened rows is from the identity


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, each entry c as the whole number floor(64 c) + 1,000,000.

    Vectors that are null, empty, or hold null or non-finite entries are left out,
    and so are those whose length isn't the most frequent one."""
    usable = vectors.where(F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0))
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable.where(F.size("embedding") == (length["length"] if length else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("x"))


def numbered(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder``, with an ``index`` from 0 without gaps."""
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    df.select("*", F.spark_partition_id().alias("part"), within.alias("place")).write.parquet(folder)
    written = df.sparkSession.read.parquet(folder)
    sizes = written.groupBy("part").count().orderBy("part").collect()  # one row per write task
    starts = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    if not sizes:
        return written.select("*", F.lit(0).cast("long").alias("index"))
    start = F.element_at(F.create_map(*(F.lit(v) for r, s in zip(sizes, starts) for v in (r["part"], s))), F.col("part"))
    return written.select("*", (start + F.col("place")).alias("index"))


def block_matrix(rows: DataFrame, values: str, count: int, size: int) -> BlockMatrix:
    """The arrays of column ``values`` as rows of a matrix, placed by ``index``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(values).alias("vector")))
    return IndexedRowMatrix(vectors, count, size).toBlockMatrix(ROWS_PER_BLOCK, COLUMNS_PER_BLOCK).persist(StorageLevel.MEMORY_AND_DISK)


def covariance(matrix: BlockMatrix, count: int) -> np.ndarray:
    """Covariance of the columns of a matrix whose rows are centred."""
    # Without the last argument, which Python's own method lacks, one task would add up all blocks.
    tasks = 1 + count // (ROWS_PER_BLOCK * BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, COLUMNS_PER_BLOCK, COLUMNS_PER_BLOCK).toLocalMatrix().toArray() / count


def product_with(matrix: BlockMatrix, right: np.ndarray) -> BlockMatrix:
    spark = SparkSession.active()
    blocks = [((i, 0), DenseMatrix(*part.shape, part.ravel("F")))
              for i, part in enumerate(np.split(right, range(COLUMNS_PER_BLOCK, len(right), COLUMNS_PER_BLOCK)))]
    return matrix.multiply(BlockMatrix(spark.sparkContext.parallelize(blocks), COLUMNS_PER_BLOCK, right.shape[1]))


def whiten(vectors: DataFrame, most_components: int = 32) -> Whitened:
    """Project vectors on the ``most_components`` strongest components of their
    covariance, each scaled to variance 1.

    ``deviation`` is the exact sum over n x - S squared, for n vectors with sums S;
    null if it is too large for a long. Repeated rows count each time. Components
    without variance are left out, so equal vectors, a single one or none have none.
    """
    spark = vectors.sparkSession
    folder = job_folder(spark, "whitening")
    rows = numbered(whole_numbers(vectors), f"{folder}/numbers")
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return Whitened(spark.createDataFrame([], "vec_id long, deviation long, whitened array<double>"), 0, [], 0.0)
    count, size = sums[0]["n"], len(sums)
    apart = F.zip_with("x", F.array(*(F.lit(r["sum"]) for r in sums)), lambda x, total: count * x - total)
    squares = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"),
                          lambda total, a: (total + a.cast("decimal(19,0)") * a.cast("decimal(19,0)")).cast("decimal(38,0)"))
    centred = rows.withColumn("apart", apart).select(
        "index", "vec_id", squares.try_cast("long").alias("deviation"), F.transform("apart", lambda a: a / F.lit(float(count))).alias("centred"))
    matrix = block_matrix(centred, "centred", count, size)
    values, components = np.linalg.eigh(covariance(matrix, count))
    kept = [i for i in np.argsort(-values)[:most_components] if values[i] > max(values.max(), 0) * LEAST_SHARE]
    if not kept:
        none = F.array().cast("array<double>").alias("whitened")
        return Whitened(centred.select("vec_id", "deviation", none), count, [], 0.0)
    projected = product_with(matrix, components[:, kept] / np.sqrt(values[kept]))
    found = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    spark.createDataFrame(found, "index long, whitened array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = np.abs(covariance(block_matrix(whitened, "whitened", count, len(kept)), count) - np.eye(len(kept))).max()
    joined = centred.select("index", "vec_id", "deviation").join(whitened, "index").drop("index")
    return Whitened(joined, count, (values[kept] / values.sum()).tolist(), float(error))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each."""
    result = whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
    explained = F.array(*map(F.lit, result.explained)).cast("array<double>")
    return result.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(result.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(result.identity_error).alias("identity_error"))
