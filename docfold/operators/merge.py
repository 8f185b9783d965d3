"""Merging keyed changes into stored document state.

Stored state has one entry per (index_name, doc_key): the version (source
offset) of the change last applied, whether it is a delete marker, and the
document. For every key the candidate with the highest version wins; on a
tie the stored entry wins, so merging the same changes again changes
nothing. Delete markers are kept, so a late, older upsert never revives a
deleted document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SCHEMA = T.StructType([
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_key", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("document", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]
STATE_KEYS = ["index_name", "doc_key"]


def changes_as_state(routed: DataFrame) -> DataFrame:
    """Routed changes (destination, key, offset, partition, value, is_delete,
    timestamp) as candidate state entries."""
    return routed.select(
        F.col("destination").alias("index_name"), F.col("key").alias("doc_key"),
        F.col("offset").alias("version"), F.col("partition").alias("source_partition"),
        F.col("is_delete").alias("is_deleted"),
        F.when(~F.col("is_delete"), F.col("value")).alias("document"),
        F.col("timestamp").alias("updated_at"),
    )


def reduce_changes(changes: DataFrame) -> DataFrame:
    """The highest-version change per key (map-side partial aggregation first)."""
    rest = [c for c in STATE_COLUMNS if c not in STATE_KEYS and c != "version"]
    return (changes.filter(F.col("doc_key").isNotNull() & F.col("index_name").isNotNull())
            .groupBy(*STATE_KEYS)
            .agg(F.max(F.struct("version", *rest)).alias("_w"))
            .select(*STATE_KEYS, "_w.*"))


def merge_state(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """New state: per key, the stored entry or a change, whichever has the
    higher version (stored wins ties). Untouched entries pass unchanged."""
    rest = [c for c in STATE_COLUMNS if c not in STATE_KEYS and c != "version"]
    cand = (stored.select(*STATE_COLUMNS).withColumn("_stored", F.lit(True))
            .unionByName(reduce_changes(changes.select(*STATE_COLUMNS))
                         .withColumn("_stored", F.lit(False))))
    return (cand.groupBy(*STATE_KEYS)
            .agg(F.max(F.struct("version", "_stored", *rest)).alias("_w"))
            .select(*STATE_KEYS, "_w.version", *[f"_w.{c}" for c in rest]))
