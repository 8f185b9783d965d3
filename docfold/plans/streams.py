"""Streaming jobs run over the stored tables as streams.

Each job reads its table with the file stream source, processes everything
available with a checkpoint, and returns the accumulated result read from
its sink. Job state lives below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docfold.plans.checked_sql import CHECKED_CHANGES
from docfold.plans.index import SYNC_DOCUMENT_COLLECTIONS_SQL, live_rows
from docfold.plans.collections import LIVE_DOCUMENT_COUNTS_SQL
from docfold.plans.cdc import CDC_ROWS_TO_COLLECTIONS_SQL
from docfold.session import job_folder
from docfold.sinks.records import ACTION_SCHEMA
from docfold.sources.records import read_records, streamable_path
from docfold.sources.tables import table_path
from docfold.streaming import jobs

ERROR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("error", T.StringType()),
    T.StructField("rows", T.LongType())])
DISTINCT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("timestamp", T.TimestampType())])


# A micro-batch takes as many files as fit in this size, one at least.
BATCH_BYTES = 64 << 30


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, "change_log"), streaming=True,
                        maxBytesPerTrigger=BATCH_BYTES)


def sync_document_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming sync of the change log into per-destination collections."""
    folder = job_folder(spark, "sync-stream")
    store = jobs.sync_stream(_stream(spark, tables_dir), folder, f"{folder}/checkpoint")
    return live_rows(store.read())


SYNC_DOCUMENT_STREAM_SQL = SYNC_DOCUMENT_COLLECTIONS_SQL


def stream_live_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents per destination, kept by a streaming sync."""
    folder = job_folder(spark, "live-stream")
    store = jobs.sync_stream(_stream(spark, tables_dir), folder, f"{folder}/checkpoint")
    return jobs.live_counts(store)


STREAM_LIVE_COUNTS_SQL = LIVE_DOCUMENT_COUNTS_SQL


def stream_change_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed upserts and deletes per destination and UTC hour, from a stream."""
    folder = job_folder(spark, "rate-stream")
    jobs.stream_hourly_changes(_stream(spark, tables_dir), f"{folder}/counts", f"{folder}/checkpoint")
    return jobs.hourly_changes(spark, f"{folder}/counts")


STREAM_CHANGE_RATE_WINDOWS_SQL = "WITH " + CHECKED_CHANGES + """,
p AS (SELECT DISTINCT topic, "partition", "offset", destination, is_delete, "timestamp" FROM routed)
SELECT destination, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       count(*) FILTER (WHERE NOT is_delete) AS upserts, count(*) FILTER (WHERE is_delete) AS deletes
FROM p GROUP BY ALL"""


def stream_error_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per error code and UTC hour, from a stream."""
    folder = job_folder(spark, "error-stream")
    jobs.stream_error_monitor(_stream(spark, tables_dir), f"{folder}/counts",
                              f"{folder}/quarantine", f"{folder}/checkpoint")
    return jobs.sum_partials(spark, f"{folder}/counts", ["window_start", "error"], ["rows"],
                             ERROR_SCHEMA)


STREAM_ERROR_MONITOR_SQL = "WITH " + CHECKED_CHANGES + """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, check_code AS error, count(*) AS rows
FROM checked WHERE check_code NOT IN ('DROPPED', 'OK') GROUP BY ALL"""


def stream_dedupe_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source position once, from a stream with replays."""
    folder = job_folder(spark, "dedupe-stream")
    jobs.stream_distinct_records(_stream(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint")
    return jobs.read_batches(spark, f"{folder}/out", DISTINCT_SCHEMA)


STREAM_DEDUPE_REPLAYS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM change_log"""


def stream_index_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-index loader actions produced from a stream, exactly once."""
    folder = job_folder(spark, "actions-stream")
    jobs.stream_index_actions(_stream(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.schema(ACTION_SCHEMA).json(f"{folder}/out")


STREAM_INDEX_ACTIONS_SQL = "WITH " + CHECKED_CHANGES + """
SELECT CASE WHEN is_delete THEN 'delete' ELSE 'upsert' END AS action, destination AS index,
       key AS id, "offset" AS version, "partition", CASE WHEN is_delete THEN NULL ELSE value END AS document
FROM routed WHERE key IS NOT NULL"""


def stream_cdc_to_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents per destination from a stream of relational change events."""
    folder = job_folder(spark, "cdc-stream")
    path = table_path(tables_dir, "row_changes")
    schema = spark.read.parquet(path).schema
    events = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(
        streamable_path(spark, path))
    jobs.stream_row_events(events, folder, f"{folder}/checkpoint")
    return jobs.row_collections(spark, folder, schema)


STREAM_CDC_TO_COLLECTIONS_SQL = CDC_ROWS_TO_COLLECTIONS_SQL
