"""Jobs that turn the change log into per-destination document collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.json import ARRAY, OBJECT, STRING, field, variant_type
from docfold.operators.changes import routed_row_events
from docfold.operators.state import latest_state, routed_changes
from docfold.plans.checked_sql import LATEST_CHANGES
from docfold.sources.tables import read_table

LIVE_DOCUMENT_COUNTS_SQL = "WITH " + LATEST_CHANGES + """
SELECT destination, count(*) AS live_documents
FROM latest WHERE NOT is_delete GROUP BY destination"""


def live_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents per destination after routing, soft deletes and the
    latest change per key."""
    # Only the order and the delete flag decide liveness: the payload is
    # dropped before the per-key shuffle so that only narrow rows move.
    routed = routed_changes(read_table(spark, tables_dir, "change_log")).select(
        "destination", "key", "offset", "partition", "is_delete")
    return latest_state(routed).groupBy("destination").agg(
        F.count(F.lit(1)).alias("live_documents"))


def _embedded_document(payload) -> Column:
    # The embedded document as JSON text, whether carried as text or nested.
    doc = field(payload, "document")
    kind = variant_type(doc)
    return (F.when(kind == STRING, F.try_variant_get(doc, "$", "string"))
            .when(kind.isin(OBJECT, ARRAY), F.to_json(doc)))


def merge_two_change_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One set of collections fed by the record log and relational change events.

    Both sources are keyed alike (the record key is the JSON object of the
    partition key and id). Each source is first reduced by its own order
    (offset, lsn), so a late producer clock cannot reorder one source's
    changes; the two winners of a key are then ordered by event time
    (record timestamp, commit time), the record log winning exact ties.
    """
    log = read_table(spark, tables_dir, "change_log")
    routed = routed_changes(log, keep_payload=True)
    from_log = latest_state(routed.select(
        "destination", "key", F.col("offset").alias("position"), F.col("timestamp").alias("event_time"),
        "is_delete", _embedded_document(F.col("_payload")).alias("document")), order_by="position",
        keep_deletes=True).withColumn("source", F.lit("change_log"))
    events = routed_row_events(read_table(spark, tables_dir, "row_changes")).filter(
        F.col("reason").isNull() & F.col("id").isNotNull())
    from_rows = latest_state(events.select(
        "destination", "key", F.col("lsn").alias("position"), F.col("source_ts").alias("event_time"),
        "is_delete", F.col("document_json").alias("document")), order_by="position",
        keep_deletes=True).withColumn("source", F.lit("row_changes"))
    both = from_log.unionByName(from_rows).withColumn(
        "_rank", F.when(F.col("source") == "change_log", F.lit(1)).otherwise(F.lit(0)))
    winners = latest_state(both.select("destination", "key", "event_time", "_rank", "source", "position",
                                       "is_delete", "document"), order_by="event_time")
    return winners.select("destination", "key", "source", "position", "event_time", "document")
