"""Jobs that keep stored document collections in step with the change log:
sync, merge, batched and resumed merges, purges and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.functions.names import index_name
from docfold.operators.actions import index_actions
from docfold.operators.chain import route_and_tombstone
from docfold.operators.checks import ERROR, inspect_records
from docfold.operators.merge import STATE_COLUMNS, changes_as_state, merge_state
from docfold.operators.state import latest_state, routed_changes
from docfold.plans.checked_sql import CHECKED_CHANGES, LATEST_CHANGES
from docfold.session import job_folder
from docfold.sinks.delivery import broker_records, bulk_lines, deliver, send_bulk
from docfold.sinks.quarantine import write_quarantine
from docfold.sinks.records import ACTION_SCHEMA, write_actions, write_records
from docfold.sinks.store import CollectionStore
from docfold.sources.records import RECORD_SCHEMA, read_records
from docfold.sources.tables import read_table, table_path

LIVE_COLUMNS = ["destination", "key", "offset", "partition", "value"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, "change_log"))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_state").select(*STATE_COLUMNS)


def _changes(log: DataFrame) -> DataFrame:
    return changes_as_state(routed_changes(log))


def sync_collections(spark: SparkSession, log: DataFrame, store: CollectionStore,
                     quarantine_path: str) -> int:
    """Apply a batch of records to a collection store: rejected rows go to
    quarantine with their error code, routed rows are merged. Returns the
    published store version."""
    tagged = inspect_records(log)
    bad = tagged.filter(F.col("status") == ERROR).select(*log.columns, "error")
    write_quarantine(bad, quarantine_path)
    positions = log.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
    return store.merge(_changes(log), positions=positions)


def live_rows(state: DataFrame) -> DataFrame:
    """Live store rows in the shape of synchronised documents."""
    return state.filter(~F.col("is_deleted")).select(
        F.col("index_name").alias("destination"), F.col("doc_key").alias("key"),
        F.col("version").alias("offset"), F.col("source_partition").alias("partition"),
        F.col("document").alias("value"))


def sync_document_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch sync: apply the whole change log to empty collections, one per
    destination, and return every live document."""
    folder = job_folder(spark, "sync")
    store = CollectionStore.sized_for(spark, f"{folder}/collections",
                                      table_path(tables_dir, "change_log"))
    sync_collections(spark, _log(spark, tables_dir), store, f"{folder}/quarantine")
    return live_rows(store.read())


SYNC_DOCUMENT_COLLECTIONS_SQL = "WITH " + LATEST_CHANGES + """
SELECT destination, key, "offset", "partition", value FROM latest WHERE NOT is_delete"""


def merge_changes_into_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the change log into the stored collections, delete markers kept."""
    store = CollectionStore.sized_for(spark, job_folder(spark, "index"),
                                      table_path(tables_dir, "change_log"),
                                      table_path(tables_dir, "index_state"))
    store.load(_stored(spark, tables_dir))
    store.merge(_changes(_log(spark, tables_dir)))
    return store.read().select("index_name", "doc_key", "version", "is_deleted", "document")


MERGED_STATE = LATEST_CHANGES + """,
cand AS (
  SELECT index_name, doc_key, version, is_deleted, document, 1 AS stored FROM index_state
  UNION ALL
  SELECT destination, key, "offset", is_delete, CASE WHEN is_delete THEN NULL ELSE value END, 0
  FROM latest),
merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY index_name, doc_key ORDER BY version DESC, stored DESC) AS rk
    FROM cand) WHERE rk = 1)"""

MERGE_CHANGES_INTO_INDEX_SQL = "WITH " + MERGED_STATE + """
SELECT index_name, doc_key, version, is_deleted, document FROM merged"""


def merge_changes_in_batches(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Merge the change log into the stored collections in successive
    offset-range batches, each merge reading the state the previous one
    published; the result equals one merge of the whole log."""
    log = _log(spark, tables_dir)
    cuts = log.approxQuantile("offset", [i / batches for i in range(1, batches)], 0.001)
    bounds = [None, *cuts, None]
    store = CollectionStore.sized_for(spark, job_folder(spark, "batches"),
                                      table_path(tables_dir, "change_log"),
                                      table_path(tables_dir, "index_state"))
    store.load(_stored(spark, tables_dir))
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("offset") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("offset") <= F.lit(hi))
        store.merge(_changes(log.filter(cond)))
    return store.read().select("index_name", "doc_key", "version", "is_deleted", "document")


MERGE_CHANGES_IN_BATCHES_SQL = MERGE_CHANGES_INTO_INDEX_SQL


def partition_lag(store: CollectionStore, log: DataFrame) -> DataFrame:
    """How far the store lags the log, per source partition: the newest
    offset in the log, the position the store has applied (null if none)
    and the number of records still to apply. One pass over the log; the
    stored positions hold one row per source partition."""
    applied = store.positions().withColumnRenamed("offset", "applied_offset")
    pending = F.col("applied_offset").isNull() | (F.col("offset") > F.col("applied_offset"))
    return (log.select("topic", "partition", "offset")
            .join(applied, ["topic", "partition"], "left")
            .groupBy("topic", "partition")
            .agg(F.max("offset").alias("log_end_offset"), F.max("applied_offset").alias("applied_offset"),
                 F.sum(pending.cast("long")).alias("pending_records")))


def resume_from_positions(store: CollectionStore, log: DataFrame) -> int:
    """Resume a stopped sync: apply only the records after the position the
    store has applied for their source partition (all records of a partition
    it has never seen), and advance the stored positions. Returns the
    published version."""
    done = store.positions().withColumnRenamed("offset", "_applied")
    rest = (log.join(done, ["topic", "partition"], "left")
            .filter(F.col("_applied").isNull() | (F.col("offset") > F.col("_applied")))
            .select(*log.columns))
    return store.merge(_changes(rest),
                       positions=rest.groupBy("topic", "partition").agg(F.max("offset").alias("offset")))


def index_live_counts_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents and kept delete markers per collection after a merge."""
    merged = merge_state(_stored(spark, tables_dir), _changes(_log(spark, tables_dir)))
    counts = merged.groupBy("index_name").agg(
        F.sum((~F.col("is_deleted")).cast("long")).alias("live_documents"),
        F.sum(F.col("is_deleted").cast("long")).alias("deleted_markers"))
    return counts.filter(F.col("live_documents") > 0)


INDEX_LIVE_COUNTS_AFTER_MERGE_SQL = "WITH " + MERGED_STATE + """
SELECT index_name, count(*) FILTER (WHERE NOT is_deleted) AS live_documents,
       count(*) FILTER (WHERE is_deleted) AS deleted_markers
FROM merged GROUP BY index_name HAVING count(*) FILTER (WHERE NOT is_deleted) > 0"""


def purge_delete_markers(spark: SparkSession, tables_dir: str, retention_days: int = 30) -> DataFrame:
    """Drop delete markers older than the retention period, measured back from
    the newest update in the store, as a new store version."""
    stored = read_table(spark, tables_dir, "index_state")
    store = CollectionStore.sized_for(spark, job_folder(spark, "purge"),
                                      table_path(tables_dir, "change_log"),
                                      table_path(tables_dir, "index_state"))
    store.load(stored.select(*STATE_COLUMNS))
    newest = stored.agg(F.max("updated_at")).scalar()
    cutoff = newest - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    store.rewrite(~(F.col("is_deleted") & (F.col("updated_at") < cutoff)))
    return store.read().select("index_name", "doc_key", "version", "is_deleted", "document",
                               "updated_at")


PURGE_DELETE_MARKERS_SQL = """
SELECT index_name, doc_key, version, is_deleted, document, updated_at FROM index_state
WHERE NOT (is_deleted AND updated_at < (SELECT max(updated_at) FROM index_state) - INTERVAL 30 DAY)"""


def reconcile_index_with_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the change log does to each stored or changed document."""
    stored = read_table(spark, tables_dir, "index_state").select(
        "index_name", "doc_key", F.col("version").alias("_sv"), F.col("is_deleted").alias("_sd"))
    latest = latest_state(routed_changes(_log(spark, tables_dir))
                          .select("destination", "key", "offset", "is_delete"), keep_deletes=True)
    changes = latest.select(F.col("destination").alias("index_name"), F.col("key").alias("doc_key"),
                            F.col("offset").alias("_co"), F.col("is_delete").alias("_cd"))
    j = stored.join(changes, ["index_name", "doc_key"], "full")
    applies = F.col("_co").isNotNull() & (F.col("_sv").isNull() | (F.col("_co") > F.col("_sv")))
    state = F.when(F.col("_sv").isNull(), "absent").when(F.col("_sd"), "marker").otherwise("live")
    status = (F.when(~applies, "unchanged")
              .when((state == "absent") & ~F.col("_cd"), "inserted")
              .when(state == "absent", "delete_unknown")
              .when((state == "live") & ~F.col("_cd"), "updated")
              .when(state == "live", "deleted")
              .when(~F.col("_cd"), "revived")
              .otherwise("still_deleted"))
    return j.select("index_name", "doc_key", status.alias("status"))


RECONCILE_INDEX_WITH_CHANGES_SQL = "WITH " + LATEST_CHANGES + """
SELECT coalesce(s.index_name, l.destination) AS index_name, coalesce(s.doc_key, l.key) AS doc_key,
  CASE WHEN l."offset" IS NULL OR (s.version IS NOT NULL AND l."offset" <= s.version) THEN 'unchanged'
       WHEN s.version IS NULL THEN CASE WHEN l.is_delete THEN 'delete_unknown' ELSE 'inserted' END
       WHEN NOT s.is_deleted THEN CASE WHEN l.is_delete THEN 'deleted' ELSE 'updated' END
       ELSE CASE WHEN l.is_delete THEN 'still_deleted' ELSE 'revived' END END AS status
FROM index_state s FULL OUTER JOIN latest l ON s.index_name = l.destination AND s.doc_key = l.key"""


def untouched_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live stored documents that receive no change at all."""
    stored = read_table(spark, tables_dir, "index_state").filter(~F.col("is_deleted"))
    touched = routed_changes(_log(spark, tables_dir)).select(
        F.col("destination").alias("index_name"), F.col("key").alias("doc_key")).distinct()
    return stored.join(touched, ["index_name", "doc_key"], "left_anti").select(
        "index_name", "doc_key", "version", "updated_at")


UNTOUCHED_INDEX_DOCUMENTS_SQL = "WITH " + CHECKED_CHANGES + """
SELECT index_name, doc_key, version, updated_at FROM index_state s
WHERE NOT is_deleted AND NOT EXISTS (
  SELECT 1 FROM routed r WHERE r.destination = s.index_name AND r.key = s.doc_key)"""


def orphan_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes of documents never live before, in the store or in the log."""
    routed = (routed_changes(_log(spark, tables_dir))
              .select("destination", "key", "topic", "partition", "offset", "is_delete").distinct())
    first_upsert = (routed.filter(~F.col("is_delete")).groupBy("destination", "key")
                    .agg(F.min("offset").alias("_first_upsert")))
    live_stored = (read_table(spark, tables_dir, "index_state").filter(~F.col("is_deleted"))
                   .select(F.col("index_name").alias("destination"), F.col("doc_key").alias("key")))
    deletes = routed.filter(F.col("is_delete")).join(first_upsert, ["destination", "key"], "left")
    orphans = deletes.filter(F.col("_first_upsert").isNull() | (F.col("_first_upsert") > F.col("offset")))
    return (orphans.join(live_stored, ["destination", "key"], "left_anti")
            .select("destination", "key", "offset").distinct())


ORPHAN_DELETES_SQL = "WITH " + CHECKED_CHANGES + """,
r AS (SELECT DISTINCT destination, key, "offset", is_delete FROM routed WHERE key IS NOT NULL)
SELECT DISTINCT destination, key, "offset" FROM r d
WHERE is_delete
  AND NOT EXISTS (SELECT 1 FROM r u WHERE u.destination = d.destination AND u.key = d.key
                  AND NOT u.is_delete AND u."offset" < d."offset")
  AND NOT EXISTS (SELECT 1 FROM index_state s WHERE s.index_name = d.destination
                  AND s.doc_key = d.key AND NOT s.is_deleted)"""


def snapshot_then_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An initial load of stored documents followed by the change log; every
    change beats the snapshot."""
    snapshot = (read_table(spark, tables_dir, "index_state").filter(~F.col("is_deleted"))
                .select(F.col("index_name").alias("destination"), F.col("doc_key").alias("key"),
                        F.lit(-1).cast("bigint").alias("offset"), F.lit(False).alias("is_delete"),
                        F.lit("snapshot").alias("source")))
    changes = routed_changes(_log(spark, tables_dir)).select(
        "destination", "key", "offset", "is_delete", F.lit("change").alias("source"))
    live = latest_state(snapshot.unionByName(changes))
    return live.select("destination", "key", "source",
                       F.when(F.col("source") == "change", F.col("offset")).alias("offset"))


SNAPSHOT_THEN_CHANGES_SQL = "WITH " + LATEST_CHANGES + """
SELECT coalesce(l.destination, s.index_name) AS destination, coalesce(l.key, s.doc_key) AS key,
       CASE WHEN l.key IS NULL THEN 'snapshot' ELSE 'change' END AS source, l."offset" AS "offset"
FROM (SELECT * FROM index_state WHERE NOT is_deleted) s
FULL OUTER JOIN latest l ON s.index_name = l.destination AND s.doc_key = l.key
WHERE (l.key IS NULL) OR NOT l.is_delete"""


def bulk_index_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One search-index loader action per routed record, written as JSON lines."""
    actions = index_actions(routed_changes(_log(spark, tables_dir)))
    path = job_folder(spark, "actions")
    write_actions(actions, path)
    return spark.read.schema(ACTION_SCHEMA).json(path)


BULK_INDEX_ACTIONS_SQL = "WITH " + CHECKED_CHANGES + """
SELECT CASE WHEN is_delete THEN 'delete' ELSE 'upsert' END AS action, destination AS index,
       key AS id, "offset" AS version, "partition", CASE WHEN is_delete THEN NULL ELSE value END AS document
FROM routed WHERE key IS NOT NULL"""


def route_change_log_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route and tombstone the log, append each record to the log named by
    its destination (tombstones kept), quarantine invalid rows, and read the
    written logs back."""
    log = _log(spark, tables_dir)
    chained = route_and_tombstone(log, on_error="tag")
    folder = job_folder(spark, "topics")
    write_quarantine(chained.filter(F.col("error").isNotNull()), f"{folder}/quarantine")
    write_records(chained.filter(F.col("error").isNull()).drop("error"), f"{folder}/logs")
    back = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/logs")
    return back.select("topic", "partition", "offset", "key", "value", "timestamp")


ROUTE_CHANGE_LOG_TO_TOPICS_SQL = "WITH " + CHECKED_CHANGES + """
SELECT destination AS topic, "partition", "offset", key,
       CASE WHEN is_delete THEN NULL ELSE value END AS value, "timestamp"
FROM routed"""


def shared_index_names(destinations: DataFrame) -> DataFrame:
    """Each distinct ``destination`` with the name a search index accepts for
    it, and whether another destination would go to the same index."""
    named = destinations.select("destination").distinct().withColumn("index_name", index_name("destination"))
    sharing = F.count("index_name").over(Window.partitionBy("index_name"))
    return named.select("destination", "index_name", (sharing > 1).alias("collides"))


def index_name_sanitizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index names for all destinations of the change log, and which of them collide."""
    return shared_index_names(routed_changes(_log(spark, tables_dir), require_key=False))


def deliver_to_message_broker(spark: SparkSession, tables_dir: str,
                              bootstrap_servers: str | None = None) -> DataFrame:
    """Routed records and tombstones as produced to one log per destination;
    sent to the broker when ``bootstrap_servers`` is given."""
    routed = routed_changes(_log(spark, tables_dir)).withColumnRenamed("topic", "source_topic")
    records = broker_records(routed)
    if bootstrap_servers:
        deliver(records, bootstrap_servers)
    return records


def load_search_index_cluster(spark: SparkSession, tables_dir: str,
                              endpoint: str | None = None) -> DataFrame:
    """Bulk-load lines (upserts and deletes, one index per destination, with
    external versions); sent with retries when ``endpoint`` is given."""
    lines = bulk_lines(index_actions(routed_changes(_log(spark, tables_dir))))
    if endpoint:
        send_bulk(lines, endpoint)
    return lines


def move_cleanup_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete actions for copies a document left behind when it moved.

    Routing names a document's destination after its payload, so when a
    document's project or resource changes, later changes go to the new
    destination and nothing deletes the copy at the old one. Here a key's
    current destination is the one of its highest-offset routed change;
    every other destination where the key is still live gets a delete
    action whose version is that offset, so it beats the stale copy in an
    externally versioned index. The log is parsed once: the per-(destination,
    key) winners are reduced per key to the current destination and the
    list of destinations where the key is live, a list no longer than the
    number of destinations. Both steps aggregate map-side before their
    shuffle, so a key holding a large share of all rows costs one partial
    row per task.
    """
    winners = latest_state(routed_changes(_log(spark, tables_dir))
                           .select("destination", "key", "offset", "is_delete"), keep_deletes=True)
    per_key = winners.groupBy("key").agg(
        F.max(F.struct("offset", "destination")).alias("_c"),
        F.collect_list(F.when(~F.col("is_delete"), F.col("destination"))).alias("_live"))
    stale = per_key.select("key", F.col("_c.offset").alias("version"),
                           F.col("_c.destination").alias("current_destination"),
                           F.explode("_live").alias("destination")).filter(
        F.col("destination") != F.col("current_destination"))
    return stale.select(F.lit("delete").alias("action"), F.col("destination").alias("index"),
                        F.col("key").alias("id"), "version", "current_destination")


MOVE_CLEANUP_DELETES_SQL = "WITH " + LATEST_CHANGES + """,
cur AS (
  SELECT key, max("offset") AS version, arg_max(destination, ("offset", destination)) AS current_destination
  FROM latest GROUP BY key)
SELECT 'delete' AS action, l.destination AS index, l.key AS id, c.version, c.current_destination
FROM latest l JOIN cur c USING (key)
WHERE NOT l.is_delete AND l.destination <> c.current_destination"""
