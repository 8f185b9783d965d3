"""Reading record logs into the standard record columns.

A record log row has the columns of Spark's Kafka source with key and value as
text: topic, partition, offset, key, value, timestamp, timestampType, headers.
The schema is declared, never inferred, so a value that is not JSON is still
read as text and a stream can start on an empty folder.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Union[Column, str]

HEADER_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADER_TYPE),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_records(spark: SparkSession, path: str, format: str = "parquet",
                 streaming: bool = False, **options) -> DataFrame:
    """Read a record log in batch or as a stream with the fixed record schema.

    ``format`` is any file format Spark reads (parquet, json, orc) or
    ``kafka``; for Kafka the binary key and value are decoded as UTF-8 text and
    ``path`` is ignored (pass ``subscribe`` and ``kafka.bootstrap.servers``).
    """
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        raw = reader.format("kafka").options(**options).load()
        return from_kafka(raw)
    if streaming:
        path = streamable_path(spark, path)
        return spark.readStream.format(format).schema(RECORD_SCHEMA).options(**options).load(path)
    return spread_rows(spark.read.format(format).schema(RECORD_SCHEMA).options(**options).load(path))


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal rows over as many partitions as the setting
    ``spark.docfold.inputPartitions`` names; as they were read if it is unset.

    Meant for inputs of a few large row groups, whose rows one task each would
    parse. It shuffles the whole input, so leave it unset for large tables.
    """
    partitions = df.sparkSession.conf.get("spark.docfold.inputPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source watches folders or glob patterns; a single file is
    turned into a glob that matches only itself.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def from_kafka(raw: DataFrame) -> DataFrame:
    """Decode a DataFrame shaped like Spark's Kafka source into record columns."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp"),
        F.col("timestampType").cast("int"),
        (F.col("headers") if "headers" in raw.columns else F.lit(None).cast(HEADER_TYPE)).alias("headers"),
    )
