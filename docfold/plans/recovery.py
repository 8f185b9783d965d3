"""Jobs that undo, replay by day or rescue changes of stored collections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators.checks import ERROR, inspect_records
from docfold.operators.recovery import SOURCE_POSITION, checked_changes, recovered_changes, related_records
from docfold.operators.restore import daily_changes, restore_actions
from docfold.operators.state import ROUTED_COLUMNS, routed_changes
from docfold.plans.checked_sql import CHECKED_CHANGES
from docfold.plans.documents import TIMED_CHANGES, saved
from docfold.session import job_folder
from docfold.sinks.quarantine import write_quarantine
from docfold.sinks.store import merge_collections
from docfold.sources.tables import read_table

RESTORE_TIME = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)


def restore_collections_to_time(spark: SparkSession, tables_dir: str, moment: dt.datetime = RESTORE_TIME) -> DataFrame:
    """Index actions that bring the merged collections back to the documents that
    were live at ``moment``, to undo a bad load."""
    changes = saved(routed_changes(read_table(spark, tables_dir, "change_log")), "restore")
    return restore_actions(read_table(spark, tables_dir, "index_state"), changes, moment)


# Per key: the stored entry, and the changes that are newer, with the text of live documents.
NEWER_CHANGES = TIMED_CHANGES + """,
newer AS (
  SELECT t.*, s.version AS stored_version, coalesce(NOT s.is_deleted, false) AS stored_live, s.document AS stored_text
  FROM timed t LEFT JOIN index_state s ON s.index_name = t.destination AND s.doc_key = t.key
  WHERE s.version IS NULL OR t."offset" > s.version)"""

RESTORE_COLLECTIONS_TO_TIME_SQL = "WITH " + NEWER_CHANGES + """,
ends AS (
  SELECT destination, key, any_value(stored_live) AS stored_live, any_value(stored_text) AS stored_text,
         max("offset") AS newest_version,
         arg_max({'live': NOT is_delete, 'text': value}, ("offset", topic, "partition")) AS now,
         arg_max({'live': NOT is_delete, 'text': value}, ("offset", topic, "partition"))
           FILTER (WHERE valid_from <= TIMESTAMPTZ '2026-10-15 00:00:00+00') AS early
  FROM newer GROUP BY destination, key),
states AS (
  SELECT *, CASE WHEN early IS NULL THEN stored_live ELSE early.live END AS was_live,
         CASE WHEN early IS NULL THEN stored_text ELSE early.text END AS old_text FROM ends)
SELECT destination AS index_name, key AS doc_key, CASE WHEN was_live THEN 'upsert' ELSE 'delete' END AS action,
       newest_version, CASE WHEN was_live THEN old_text END AS document
FROM states WHERE was_live <> now.live OR (was_live AND old_text IS DISTINCT FROM now.text)"""


def daily_change_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One export per UTC day of what its changes amount to, for consumers that
    load the collections once a day."""
    changes = saved(routed_changes(read_table(spark, tables_dir, "change_log")), "daily")
    exports = daily_changes(read_table(spark, tables_dir, "index_state"), changes)
    folder = job_folder(spark, "exports")
    exports.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    return spark.read.schema(exports.schema).parquet(folder).select(*exports.columns)


DAILY_CHANGE_EXPORT_SQL = "WITH " + NEWER_CHANGES + """,
days AS (
  SELECT CAST(timezone('UTC', valid_from) AS DATE) AS day, destination, key, max("offset") AS version,
         any_value(stored_live) AS stored_live, any_value(stored_text) AS stored_text,
         arg_max(NOT is_delete, ("offset", topic, "partition")) AS live,
         arg_max({'text': value}, ("offset", topic, "partition")).text AS text
  FROM newer GROUP BY ALL),
pairs AS (
  SELECT *, lag(live, 1, stored_live) OVER w AS was_live, lag(text, 1, stored_text) OVER w AS old_text
  FROM days WINDOW w AS (PARTITION BY destination, key ORDER BY day))
SELECT day, destination AS index_name, key AS doc_key,
       CASE WHEN NOT was_live THEN 'inserted' WHEN NOT live THEN 'deleted' ELSE 'updated' END AS change,
       version, CASE WHEN live THEN text END AS document
FROM pairs WHERE live <> was_live OR (live AND text IS DISTINCT FROM old_text)"""


def recover_unroutable_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes rejected for their routing fields, with the destination that their
    document's history gives. Those with one are merged into the collections along
    with all routed changes; other rejected rows stay in quarantine."""
    log = read_table(spark, tables_dir, "change_log")
    rejected = saved(inspect_records(log).where(F.col("status") == ERROR).select(*log.columns, "error"), "rejected")
    recovered = saved(recovered_changes(saved(checked_changes(related_records(log, rejected)), "checked")), "recovered")
    usable = recovered.where(F.col("destination").isNotNull())
    folder = job_folder(spark, "recovery")
    merge_collections(routed_changes(log).unionByName(usable.select(*ROUTED_COLUMNS)), f"{folder}/collections")
    write_quarantine(rejected.join(usable.select(*SOURCE_POSITION), SOURCE_POSITION, "left_anti"), f"{folder}/quarantine")
    return recovered.select(*SOURCE_POSITION, "key", "error", "destination", "is_delete", "newest")


RECOVER_UNROUTABLE_CHANGES_SQL = "WITH " + CHECKED_CHANGES + """,
once AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, check_code, check_code IN ('OK', 'NOT_STRING:__deleted') AS routable
  FROM checked WHERE check_code NOT IN ('DROPPED', 'MALFORMED_JSON', 'NOT_OBJECT')),
named AS (
  SELECT *, coalesce(json_type(value, '$.__deleted') IN ('VARCHAR', 'NULL'), true) AS flag_valid,
         coalesce(json_type(value, '$.__deleted') = 'VARCHAR' AND lower(json_extract_string(value, '$.__deleted')) = 'true', false) AS is_delete,
         CASE WHEN routable THEN replace(json_extract_string(value, '$.projectname'), '.', '-') || '$'
           || replace(json_extract_string(value, '$.resourcename'), '.', '-') END AS own
  FROM once),
looked_up AS (
  SELECT *, last_value(own IGNORE NULLS) OVER (
      PARTITION BY topic, "partition", key ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM named),
placed AS (
  SELECT *, CASE WHEN check_code = 'OK' THEN own WHEN NOT routable AND flag_valid AND key IS NOT NULL THEN known END AS destination
  FROM looked_up),
ranked AS (SELECT *, max("offset") OVER (PARTITION BY destination, key) AS newest_offset FROM placed)
SELECT topic, "partition", "offset", key, check_code AS error, destination,
       CASE WHEN destination IS NOT NULL THEN is_delete END AS is_delete,
       CASE WHEN destination IS NOT NULL THEN "offset" >= newest_offset END AS newest
FROM ranked WHERE NOT routable"""
