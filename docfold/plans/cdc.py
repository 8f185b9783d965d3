"""Jobs over relational change events (row images with op, before, after):
capture lag, ordering, coverage, transactions, validation, and collections
built from row images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.names import destination_name
from docfold.functions.time import seconds_between, utc_date
from docfold.operators.changes import (
    DELETE_OP, VALID_OPS, chosen_image, flatten_changes, invalid_reason, routable_image,
    routed_row_events,
)
from docfold.operators.dominance import dominance_counts
from docfold.session import job_folder
from docfold.sinks.quarantine import write_quarantine
from docfold.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "row_changes")


def _once(df: DataFrame, *cols) -> DataFrame:
    """Replayed events (same lsn) are identical; keep one per lsn."""
    return df.select("lsn", *cols).distinct()


def capture_lag_by_table_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between commit and capture per source table and UTC commit day."""
    ev = _once(_events(spark, tables_dir), "source_table", "source_ts", "emitted_at")
    lag = seconds_between(F.col("emitted_at"), F.col("source_ts"))
    return (ev.select("source_table", utc_date(F.col("source_ts")).alias("day"), lag.alias("lag"))
            .groupBy("source_table", "day")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("lag").alias("avg_lag_s"),
                 F.max("lag").alias("max_lag_s"),
                 F.sum((F.col("lag") > 3600).cast("long")).alias("late_events")))


CAPTURE_LAG_BY_TABLE_DAY_SQL = """
WITH e AS (SELECT DISTINCT lsn, source_table, source_ts, emitted_at FROM row_changes),
l AS (SELECT source_table, CAST(timezone('UTC', source_ts) AS DATE) AS day,
             (epoch_us(emitted_at) - epoch_us(source_ts)) / 1e6 AS lag FROM e)
SELECT source_table, day, count(*) AS events, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 3600) AS late_events
FROM l GROUP BY source_table, day"""


def update_image_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events per table and op carry before and after images."""
    ev = _once(_events(spark, tables_dir), "source_table", "op",
               F.col("before").isNotNull().alias("_b"), F.col("after").isNotNull().alias("_a"),
               (F.col("before").isNotNull() & F.col("before.resource_name").isNull()).alias("_p"))
    return ev.groupBy("source_table", "op").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("_b").cast("long")).alias("with_before"),
        F.sum(F.col("_a").cast("long")).alias("with_after"),
        F.sum(F.col("_p").cast("long")).alias("partial_before"))


UPDATE_IMAGE_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT lsn, source_table, op, before IS NOT NULL AS b, after IS NOT NULL AS a,
                  before IS NOT NULL AND before.resource_name IS NULL AS p FROM row_changes)
SELECT source_table, op, count(*) AS events, count(*) FILTER (WHERE b) AS with_before,
       count(*) FILTER (WHERE a) AS with_after, count(*) FILTER (WHERE p) AS partial_before
FROM e GROUP BY source_table, op"""


def cdc_latest_row_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of every source row, deletes kept as markers."""
    ev = _events(spark, tables_dir).filter(F.col("op").isin(*VALID_OPS))
    rid = F.when(F.col("op") == DELETE_OP, F.col("before.id")).otherwise(F.col("after.id"))
    rows = ev.select(rid.alias("id"), "lsn", "op", F.col("after.resource_name").alias("resource_name"),
                     F.col("after.document_json").alias("document_json"),
                     F.col("after.last_modified_at").alias("last_modified_at"))
    latest = (rows.filter(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max(F.struct("lsn", "op", "resource_name", "document_json", "last_modified_at"))
                   .alias("_w"))
              .select("id", "_w.*"))
    deleted = F.col("op") == DELETE_OP
    return latest.select("id", "lsn", "op", deleted.alias("is_deleted"),
                         F.when(~deleted, F.col("resource_name")).alias("resource_name"),
                         F.when(~deleted, F.col("document_json")).alias("document_json"),
                         "last_modified_at")


CDC_LATEST_ROW_IMAGES_SQL = """
WITH e AS (SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, lsn, op,
                  after.resource_name AS resource_name, after.document_json AS document_json,
                  after.last_modified_at AS last_modified_at
           FROM row_changes WHERE op IN ('r', 'c', 'u', 'd')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn
                     FROM e WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, lsn, op, op = 'd' AS is_deleted,
       CASE WHEN op = 'd' THEN NULL ELSE resource_name END AS resource_name,
       CASE WHEN op = 'd' THEN NULL ELSE document_json END AS document_json, last_modified_at
FROM w"""


def cdc_change_counts_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events per destination built from the row image, by kind."""
    ev = _events(spark, tables_dir).filter(F.col("op").isin(*VALID_OPS))
    image = chosen_image(F.col("op"), F.col("before"), F.col("after"))
    rows = ev.select("lsn", "op", image.alias("_img")).filter(routable_image(F.col("_img")))
    rows = _once(rows, "op", destination_name(F.col("_img.project_name"), F.col("_img.resource_name"))
                 .alias("destination"), F.col("_img.id").alias("id"))
    op = F.col("op")
    return rows.groupBy("destination").agg(
        F.sum((op == "r").cast("long")).alias("snapshot_reads"),
        F.sum((op == "c").cast("long")).alias("inserts"),
        F.sum((op == "u").cast("long")).alias("updates"),
        F.sum((op == "d").cast("long")).alias("deletes"),
        F.count_distinct("id").alias("distinct_ids"))


JAVA_BLANK_RE = (r"[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
                 r"\x{2028}\x{2029}\x{205F}\x{3000}]*")

IMAGE_EVENTS = f"""
img AS (
  SELECT lsn, op, tx_id, CASE WHEN op = 'd' THEN before ELSE after END AS im
  FROM row_changes WHERE op IN ('r', 'c', 'u', 'd')),
routable AS (
  SELECT DISTINCT lsn, op, im.id AS id,
    replace(im.project_name, '.', '-') || '$' || replace(im.resource_name, '.', '-') AS destination
  FROM img WHERE im IS NOT NULL AND im.project_name IS NOT NULL AND im.resource_name IS NOT NULL
    AND NOT regexp_full_match(im.project_name, '{JAVA_BLANK_RE}')
    AND NOT regexp_full_match(im.resource_name, '{JAVA_BLANK_RE}'))"""

CDC_CHANGE_COUNTS_PER_DESTINATION_SQL = "WITH " + IMAGE_EVENTS + """
SELECT destination, count(*) FILTER (WHERE op = 'r') AS snapshot_reads,
       count(*) FILTER (WHERE op = 'c') AS inserts, count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes, count(DISTINCT id) AS distinct_ids
FROM routable GROUP BY destination"""


def flatten_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row images with a string delete flag, as the tombstone step expects."""
    flat = flatten_changes(_events(spark, tables_dir))
    return flat.select("lsn", "op", "id", "project_name", "resource_name", "document_json",
                       "__deleted", "error")


FLATTEN_ROW_CHANGES_SQL = """
WITH f AS (SELECT lsn, op, CASE WHEN op IN ('r', 'c', 'u') THEN after WHEN op = 'd' THEN before END AS im,
                  CASE WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'BAD_OP'
                       WHEN (CASE WHEN op IN ('r', 'c', 'u') THEN after ELSE before END) IS NULL THEN 'NO_IMAGE'
                  END AS error FROM row_changes)
SELECT lsn, op, CASE WHEN error IS NULL THEN im.id END AS id,
       CASE WHEN error IS NULL THEN im.project_name END AS project_name,
       CASE WHEN error IS NULL THEN im.resource_name END AS resource_name,
       CASE WHEN error IS NULL THEN im.document_json END AS document_json,
       CASE WHEN error IS NULL THEN CASE WHEN op = 'd' THEN 'true' ELSE 'false' END END AS __deleted,
       error
FROM f"""


def cdc_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source transaction: events, lsn range, kinds of change, commit time."""
    ev = _once(_events(spark, tables_dir), "tx_id", "op", "source_ts")
    op = F.col("op")
    return ev.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.sum(op.isin("c", "r").cast("long")).alias("inserts"),
        F.sum((op == "u").cast("long")).alias("updates"),
        F.sum((op == "d").cast("long")).alias("deletes"),
        F.sum(F.coalesce(~op.isin(*VALID_OPS), F.lit(True)).cast("long")).alias("other_ops"),
        F.max("source_ts").alias("commit_ts"))


CDC_TRANSACTIONS_SQL = """
WITH e AS (SELECT DISTINCT lsn, tx_id, op, source_ts FROM row_changes)
SELECT tx_id, count(*) AS events, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
       count(*) FILTER (WHERE op IN ('c', 'r')) AS inserts, count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes,
       count(*) FILTER (WHERE op IS NULL OR op NOT IN ('r', 'c', 'u', 'd')) AS other_ops,
       max(source_ts) AS commit_ts
FROM e GROUP BY tx_id"""


def cdc_invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events that cannot be applied, with the first reason."""
    ev = _events(spark, tables_dir)
    reason = invalid_reason(F.col("op"), F.col("before"), F.col("after"))
    return _once(ev.select("lsn", "op", reason.alias("reason")), "op", "reason") \
        .filter(F.col("reason").isNotNull())


CDC_INVALID_EVENTS_SQL = f"""
WITH e AS (SELECT DISTINCT lsn, op, CASE WHEN op = 'd' THEN before WHEN op IN ('r', 'c', 'u') THEN after END AS im
           FROM row_changes),
r AS (SELECT lsn, op, CASE
        WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'BAD_OP'
        WHEN im IS NULL THEN 'NO_IMAGE'
        WHEN im.id IS NULL THEN 'NO_ID'
        WHEN op <> 'd' AND (im.project_name IS NULL OR im.resource_name IS NULL
             OR regexp_full_match(im.project_name, '{JAVA_BLANK_RE}')
             OR regexp_full_match(im.resource_name, '{JAVA_BLANK_RE}')) THEN 'MISSING_ROUTING'
      END AS reason FROM e)
SELECT lsn, op, reason FROM r WHERE reason IS NOT NULL"""


def cdc_rows_to_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents per destination built from relational change events.

    Events that cannot be applied go to a quarantine folder with their reason."""
    write_quarantine(cdc_invalid_events(spark, tables_dir).withColumnRenamed("reason", "error"),
                     job_folder(spark, "cdc-quarantine"))
    routed = routed_row_events(_events(spark, tables_dir)).filter(F.col("reason").isNull())
    latest = (routed.groupBy("destination", "id")
              .agg(F.max(F.struct("lsn", "is_delete", "document_json")).alias("_w"))
              .select("destination", "id", "_w.*"))
    return latest.filter(~F.col("is_delete")).select("destination", "id", "lsn", "document_json")


CDC_ROWS_TO_COLLECTIONS_SQL = f"""
WITH e AS (
  SELECT DISTINCT lsn, op, CASE WHEN op = 'd' THEN before ELSE after END AS im,
         after.document_json AS document_json
  FROM row_changes WHERE op IN ('r', 'c', 'u', 'd')),
v AS (
  SELECT lsn, op, im.id AS id, document_json,
    CASE WHEN im.project_name IS NOT NULL AND im.resource_name IS NOT NULL
          AND NOT regexp_full_match(im.project_name, '{JAVA_BLANK_RE}')
          AND NOT regexp_full_match(im.resource_name, '{JAVA_BLANK_RE}')
         THEN replace(im.project_name, '.', '-') || '$' || replace(im.resource_name, '.', '-') END AS own
  FROM e WHERE im IS NOT NULL AND im.id IS NOT NULL),
d AS (
  SELECT v.*, CASE WHEN own IS NOT NULL THEN own WHEN op = 'd' THEN
      (SELECT arg_max(u.own, u.lsn) FROM v u WHERE u.id = v.id AND u.lsn < v.lsn AND u.op <> 'd'
       AND u.own IS NOT NULL) END AS destination
  FROM v WHERE own IS NOT NULL OR op = 'd'),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY destination, id ORDER BY lsn DESC) AS rn
                     FROM d WHERE destination IS NOT NULL) WHERE rn = 1)
SELECT destination, id, lsn, document_json FROM w WHERE op <> 'd'"""


def out_of_order_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events captured after an event with a higher log sequence number, and
    by how many such events they were overtaken."""
    ev = _once(_events(spark, tables_dir), "emitted_at")
    counted = dominance_counts(ev, "lsn", "emitted_at", "overtaken_by")
    return counted.filter(F.col("overtaken_by") > 0).select("lsn", "emitted_at", "overtaken_by")


OUT_OF_ORDER_CAPTURES_SQL = """
WITH e AS (SELECT DISTINCT lsn, emitted_at FROM row_changes)
SELECT a.lsn, a.emitted_at, count(*) AS overtaken_by
FROM e a JOIN e b ON b.lsn > a.lsn AND b.emitted_at < a.emitted_at
GROUP BY a.lsn, a.emitted_at"""
