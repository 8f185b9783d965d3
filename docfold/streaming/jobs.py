"""Structured Streaming jobs over record logs and relational change events.

Every job checkpoints its progress, so a stopped job resumes where it left
off. Sinks are exactly-once: ``foreachBatch`` writers key their output by
the micro-batch id, skip a batch already written and leave unfinished attempts
unread, store merges are idempotent, and the file sink keeps its own commit log.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docfold.functions.time import utc_hour_start
from docfold.operators.actions import index_actions
from docfold.operators.changes import invalid_reason, routed_row_events
from docfold.operators.checks import ERROR, OK, inspect_records
from docfold.operators.merge import changes_as_state
from docfold.operators.state import routed_changes
from docfold.sinks.store import CollectionStore
from docfold.streaming.positions import RANGES, add_positions, unseen_records


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was committed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().getParent().toString() for status in found]


def write_batch_once(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write one micro-batch's output below its own folder unless an earlier
    attempt of the same batch completed it.

    Each attempt has a folder of its own, so what an unfinished one left behind
    neither mixes with the retry's rows nor has to be deleted. ``read_batches``
    reads the completed attempts alone."""
    if _finished(df.sparkSession, f"{path}/attempt=*"):
        return
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of all completed batches that ``write_batch_once`` wrote to ``folder/epoch=<n>``."""
    paths = _finished(spark, f"{folder}/epoch=*/attempt=*")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names)


def run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
        sink: tuple[str, str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a streaming query with a checkpoint; with ``available_now`` it
    processes everything available, then stops, and this call waits."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        fmt, path = sink
        writer = writer.format(fmt).option("path", path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def sync_stream(records: DataFrame, folder: str, checkpoint: str,
                available_now: bool = True) -> CollectionStore:
    """Keep per-destination collections current from a record stream.

    Each micro-batch quarantines rejected rows (``folder/quarantine``) and
    merges routed rows into the store at ``folder/collections``, which keeps
    delete markers with their offsets: a late, older change loses, and a
    replayed or retried batch changes nothing.
    """
    spark = records.sparkSession
    store = CollectionStore(spark, f"{folder}/collections")

    def handle(batch: DataFrame, epoch: int) -> None:
        tagged = inspect_records(batch)
        bad = tagged.filter(F.col("status") == ERROR).select(*batch.columns, "error")
        write_batch_once(bad, f"{folder}/quarantine/epoch={epoch}", "error")
        positions = batch.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
        store.merge(changes_as_state(routed_changes(batch)), positions=positions)

    run(records, checkpoint, handle, available_now=available_now)
    return store


def run_on_unseen(records: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """``run`` with each source position passed once, whatever order its copies come in.

    There is no watermark, so a copy that comes back days later, or a batch of old
    offsets read after newer ones, is still recognised. What was seen is kept as
    offset ranges below the checkpoint, one small table per batch."""
    spark = records.sparkSession
    folder = f"{checkpoint}/positions"

    def handle(batch: DataFrame, epoch: int) -> None:
        paths = _finished(spark, f"{folder}/epoch={epoch - 1}/attempt=*")
        seen = spark.read.schema(RANGES).parquet(*paths) if paths else spark.createDataFrame([], RANGES)
        handler(unseen_records(batch, seen), epoch)
        write_batch_once(add_positions(seen, batch), f"{folder}/epoch={epoch}")

    run(records, checkpoint, handle)


def stream_distinct_records(records: DataFrame, out: str, checkpoint: str) -> None:
    """Write each distinct source position once to Parquet, exactly once,
    for input split into batches in any way and order, across restarts.
    ``read_batches`` reads the result."""
    def handle(unseen: DataFrame, epoch: int) -> None:
        write_batch_once(unseen.select("topic", "partition", "offset", "key", "value", "timestamp"), f"{out}/epoch={epoch}")

    run_on_unseen(records, checkpoint, handle)


def stream_index_actions(records: DataFrame, out: str, checkpoint: str) -> None:
    """Write one search-index loader action per routed record as JSON lines;
    the file sink's commit log makes the output exactly once."""
    run(index_actions(routed_changes(records)), checkpoint, sink=("json", out))


HOURLY_SCHEMA = T.StructType([
    T.StructField("destination", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("upserts", T.LongType()), T.StructField("deletes", T.LongType())])


def stream_hourly_changes(records: DataFrame, out: str, checkpoint: str) -> None:
    """Count upserts and deletes per destination and UTC hour for ``hourly_changes``;
    a position delivered again counts once.

    Each batch adds its own counts of the hours it touches, so a record may be late
    by any time, and what is stored doesn't grow with the number of records."""
    def handle(unseen: DataFrame, epoch: int) -> None:
        d = F.col("is_delete")
        hour = utc_hour_start(F.col("timestamp")).alias("window_start")
        write_batch_once(routed_changes(unseen, require_key=False).groupBy("destination", hour).agg(
            F.count_if(~d).alias("upserts"), F.count_if(d).alias("deletes")), f"{out}/epoch={epoch}")

    run_on_unseen(records, checkpoint, handle)


def hourly_changes(spark: SparkSession, out: str) -> DataFrame:
    """Upserts and deletes per destination and UTC hour, over all batches."""
    return sum_partials(spark, out, ["destination", "window_start"], ["upserts", "deletes"], HOURLY_SCHEMA)


def stream_error_monitor(records: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Rejected records per error code and UTC hour, with every rejected row
    written to a quarantine sink as it arrives."""
    def handle(batch: DataFrame, epoch: int) -> None:
        tagged = inspect_records(batch)
        bad = tagged.filter(F.col("status") == ERROR)
        write_batch_once(bad.select(*batch.columns, "error"), f"{quarantine}/epoch={epoch}", "error")
        partial = (bad.groupBy(utc_hour_start(F.col("timestamp")).alias("window_start"), "error")
                   .agg(F.count(F.lit(1)).alias("rows")))
        write_batch_once(partial, f"{out}/epoch={epoch}")

    run(records, checkpoint, handle)


def sum_partials(spark: SparkSession, path: str, keys: list[str], values: list[str],
                 schema) -> DataFrame:
    """Add up per-batch partial counts written by the monitors."""
    parts = read_batches(spark, path, schema)
    return parts.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def stream_row_events(events: DataFrame, folder: str, checkpoint: str, buckets: int = 16) -> None:
    """Capture relational change events: invalid ones (unknown op, missing
    image, id or routing) go to ``folder/quarantine`` with their reason;
    applicable ones are appended to the event log ``folder/events``,
    bucketed by row id. The log, not arrival order, decides the result:
    see ``row_collections``."""
    def handle(batch: DataFrame, epoch: int) -> None:
        reason = invalid_reason(F.col("op"), F.col("before"), F.col("after"))
        tagged = batch.withColumn("reason", reason)
        write_batch_once(tagged.filter(F.col("reason").isNotNull()),
                         f"{folder}/quarantine/epoch={epoch}", "reason")
        good = tagged.filter(F.col("reason").isNull()).drop("reason")
        rid = F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))
        bucket = F.pmod(F.xxhash64(rid), F.lit(buckets)).cast("int")
        write_batch_once(good.withColumn("bucket", bucket), f"{folder}/events/epoch={epoch}", "bucket")

    run(events, checkpoint, handle)


def row_collections(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Live documents per (destination, id) from the captured event log:
    the highest lsn wins whatever the arrival order, and a delete without
    routing fields takes the destination of the id's latest earlier
    routable event."""
    log = read_batches(spark, f"{folder}/events", schema)
    routed = routed_row_events(log).filter(F.col("reason").isNull())
    latest = (routed.groupBy("destination", "id")
              .agg(F.max(F.struct("lsn", "is_delete", "document_json")).alias("_w"))
              .select("destination", "id", "_w.*"))
    return latest.filter(~F.col("is_delete")).select("destination", "id", "lsn", "document_json")


def live_counts(store: CollectionStore) -> DataFrame:
    """Live documents per destination in a collection store."""
    return (store.read(live_only=True).groupBy(F.col("index_name").alias("destination"))
            .agg(F.count(F.lit(1)).alias("live_documents")))


__all__ = ["OK", "hourly_changes", "live_counts", "read_batches", "row_collections", "run", "run_on_unseen",
           "stream_distinct_records", "stream_error_monitor", "stream_hourly_changes", "stream_index_actions", "stream_row_events",
           "sum_partials", "sync_stream", "write_batch_once"]
