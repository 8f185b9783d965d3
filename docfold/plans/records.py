"""Record-level jobs over the change log: routing, soft deletes, checks,
error tags, headers, keys and embedded-document expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.json import OBJECT, field, integer_field, parse_json, string_field, variant_type
from docfold.functions.names import destination_name
from docfold.operators.chain import route_and_tombstone
from docfold.operators.checks import OK, inspect_records, with_payload
from docfold.operators.deletes import deletes_to_tombstones as tombstone_deletes
from docfold.operators.expand import expand_json_fields
from docfold.operators.routing import route_by_fields
from docfold.operators.validation import (
    drop_tombstones as drop_tombstone_records, flag_deletes as flag_delete_records,
    require_objects as require_object_records, require_string_fields as require_fields,
    tag_errors,
)
from docfold.plans.checked_sql import CHECKED_CHANGES
from docfold.session import job_folder
from docfold.sinks.quarantine import write_quarantine
from docfold.sources.records import read_records
from docfold.sources.tables import read_table, table_path

POSITION = ["topic", "partition", "offset"]
BASIC = POSITION + ["key", "value"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_log")


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every record to <projectname>$<resourcename>, tagging failures."""
    return route_by_fields(_log(spark, tables_dir).select(*BASIC), on_error="tag")


ROUTE_RECORDS_SQL = "WITH " + CHECKED_CHANGES + """
SELECT CASE WHEN check_code IN ('OK', 'NOT_STRING:__deleted') THEN
         replace(json_extract_string(value, '$.projectname'), '.', '-') || '$'
         || replace(json_extract_string(value, '$.resourcename'), '.', '-')
       ELSE topic END AS topic,
       "partition", "offset", key, value,
       CASE WHEN check_code IN ('OK', 'NOT_STRING:__deleted') THEN NULL ELSE check_code END AS error
FROM checked WHERE check_code <> 'DROPPED'"""


def deletes_to_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null the value of soft-deleted records; tag non-object payloads and bad flags."""
    return tombstone_deletes(_log(spark, tables_dir).select(*BASIC), on_error="tag")


DELETES_TO_TOMBSTONES_SQL = """
WITH t AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'DROPPED'
      WHEN NOT json_valid(value) THEN 'MALFORMED_JSON'
      WHEN json_type(value) = 'NULL' THEN 'DROPPED'
      WHEN json_type(value) <> 'OBJECT' THEN 'NOT_OBJECT'
      WHEN json_type(value, '$.__deleted') NOT IN ('VARCHAR', 'NULL') THEN 'NOT_STRING:__deleted'
      ELSE 'OK' END AS code
  FROM change_log)
SELECT topic, "partition", "offset", key,
       CASE WHEN code = 'OK' AND json_type(value, '$.__deleted') = 'VARCHAR'
                 AND lower(json_extract_string(value, '$.__deleted')) = 'true'
            THEN NULL ELSE value END AS value,
       CASE WHEN code = 'OK' THEN NULL ELSE code END AS error
FROM t WHERE code <> 'DROPPED'"""


def drop_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that carries a value (not SQL null, not JSON null)."""
    return drop_tombstone_records(_log(spark, tables_dir).select(*BASIC))


DROP_TOMBSTONES_SQL = """
SELECT topic, "partition", "offset", key, value FROM change_log
WHERE value IS NOT NULL AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) END, '') <> 'NULL'"""


def require_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each non-tombstone record whose payload is not a JSON object."""
    return require_object_records(_log(spark, tables_dir).select(*POSITION, "value")).drop("value")


REQUIRE_OBJECTS_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN NOT json_valid(value) THEN 'MALFORMED_JSON'
            WHEN json_type(value) <> 'OBJECT' THEN 'NOT_OBJECT' END AS error
FROM change_log
WHERE value IS NOT NULL AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) END, '') <> 'NULL'"""


def require_string_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the routing fields from object payloads, tagging the first failure."""
    out = require_fields(_log(spark, tables_dir).select(*POSITION, "value"))
    return out.drop("value")


REQUIRE_STRING_FIELDS_SQL = "WITH " + CHECKED_CHANGES + """
SELECT topic, "partition", "offset",
  CASE WHEN check_code IN ('OK', 'NOT_STRING:__deleted') THEN json_extract_string(value, '$.projectname') END AS projectname,
  CASE WHEN check_code IN ('OK', 'NOT_STRING:__deleted') THEN json_extract_string(value, '$.resourcename') END AS resourcename,
  CASE WHEN check_code IN ('OK', 'NOT_STRING:__deleted') THEN NULL ELSE check_code END AS error
FROM checked WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'"""


def flag_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify object payloads as deletes by their string delete flag."""
    return flag_delete_records(_log(spark, tables_dir).select(*POSITION, "value")).drop("value")


FLAG_DELETES_SQL = """
SELECT topic, "partition", "offset",
  CASE WHEN json_type(value, '$.__deleted') NOT IN ('VARCHAR', 'NULL') THEN NULL
       ELSE coalesce(json_type(value, '$.__deleted') = 'VARCHAR'
                     AND lower(json_extract_string(value, '$.__deleted')) = 'true', false) END AS is_deleted,
  CASE WHEN json_type(value, '$.__deleted') NOT IN ('VARCHAR', 'NULL') THEN 'NOT_STRING:__deleted' END AS error
FROM (SELECT * FROM change_log WHERE json_valid(value))
WHERE json_type(value) = 'OBJECT'"""


def destination_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination of every catalog resource, and whether two resources collide."""
    cat = read_table(spark, tables_dir, "resource_catalog")
    named = cat.select("resource_id", "project_name", "resource_name",
                       destination_name("project_name", "resource_name").alias("destination"))
    sources = (named.filter(F.col("destination").isNotNull())
               .groupBy("destination")
               .agg(F.count_distinct("project_name", "resource_name").alias("_sources")))
    return (named.join(sources, "destination", "left")
            .select("resource_id", "destination",
                    F.coalesce(F.col("_sources") > 1, F.lit(False)).alias("collides")))


DESTINATION_NAMES_SQL = """
WITH n AS (
  SELECT resource_id, project_name, resource_name,
         replace(project_name, '.', '-') || '$' || replace(resource_name, '.', '-') AS destination
  FROM resource_catalog),
s AS (SELECT destination, count(DISTINCT (project_name, resource_name)) AS k FROM n
      WHERE destination IS NOT NULL GROUP BY destination)
SELECT resource_id, n.destination, coalesce(s.k > 1, false) AS collides
FROM n LEFT JOIN s ON n.destination = s.destination"""


def route_then_tombstone_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing then tombstoning; rows failing any check are left out."""
    out = route_and_tombstone(_log(spark, tables_dir).select(*BASIC), on_error="tag")
    return out.filter(F.col("error").isNull()).drop("error")


ROUTE_THEN_TOMBSTONE_CHAIN_SQL = "WITH " + CHECKED_CHANGES + """
SELECT destination AS topic, "partition", "offset", key,
       CASE WHEN is_delete THEN NULL ELSE value END AS value
FROM routed"""


def tag_record_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status ('dropped', 'error', 'ok') and first error of every record."""
    return tag_errors(_log(spark, tables_dir).select(*POSITION, "value")).drop("value")


TAG_RECORD_ERRORS_SQL = "WITH " + CHECKED_CHANGES + """
SELECT topic, "partition", "offset",
  CASE check_code WHEN 'DROPPED' THEN 'dropped' WHEN 'OK' THEN 'ok' ELSE 'error' END AS status,
  CASE WHEN check_code IN ('DROPPED', 'OK') THEN NULL ELSE check_code END AS error
FROM checked"""


def error_counts_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per source topic and error code."""
    tagged = inspect_records(_log(spark, tables_dir).select("topic", "value"))
    return (tagged.filter(F.col("error").isNotNull() & ~F.col("is_tombstone"))
            .groupBy("topic", "error").agg(F.count(F.lit(1)).alias("rows")))


ERROR_COUNTS_BY_CODE_SQL = "WITH " + CHECKED_CHANGES + """
SELECT topic, check_code AS error, count(*) AS rows FROM checked
WHERE check_code NOT IN ('DROPPED', 'OK') GROUP BY topic, check_code"""


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected records, original columns and error code, to a quarantine
    folder, and return their positions and codes as written."""
    log = _log(spark, tables_dir)
    tagged = inspect_records(log)
    bad = tagged.filter(F.col("status") == "error").select(*log.columns, "error")
    folder = job_folder(spark, "quarantine")
    write_quarantine(bad, folder)
    return spark.read.schema(bad.schema).parquet(folder).select(*POSITION, "error")


QUARANTINE_BAD_RECORDS_SQL = "WITH " + CHECKED_CHANGES + """
SELECT topic, "partition", "offset", check_code AS error FROM checked
WHERE check_code NOT IN ('DROPPED', 'OK')"""


def read_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log with the declared record schema, every row as stored."""
    recs = read_records(spark, table_path(tables_dir, "change_log"))
    return recs.select("topic", "partition", "offset", "key", "value", "timestamp", "headers")


READ_CHANGE_LOG_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp", headers FROM change_log"""


def record_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message header, in list order, value decoded as UTF-8."""
    log = _log(spark, tables_dir).select(*POSITION, "headers")
    return log.select(*POSITION, F.posexplode("headers").alias("position", "h")).select(
        *POSITION, F.col("position").cast("int"), F.col("h.key").alias("header_key"),
        F.decode(F.col("h.value"), "UTF-8").alias("header_value"))


RECORD_HEADERS_SQL = """
SELECT topic, "partition", "offset", CAST(pos - 1 AS INTEGER) AS position,
       headers[pos].key AS header_key, decode(headers[pos].value) AS header_value
FROM (SELECT *, unnest(range(1, len(headers) + 1)) AS pos FROM change_log
      WHERE headers IS NOT NULL AND len(headers) > 0)"""


def decode_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ids from the JSON record key, checked against the payload's id."""
    log = _log(spark, tables_dir).select(*POSITION, "key", "value").filter(F.col("key").isNotNull())
    staged = with_payload(log).select(
        *POSITION, parse_json(F.col("key")).alias("_k"), "_payload", "payload_type")
    out = staged.select(
        *POSITION,
        integer_field(F.col("_k"), "id").alias("key_id"),
        integer_field(F.col("_k"), "document_partition_key").try_cast("int").alias("key_partition_key"),
        F.when(F.col("payload_type") == OBJECT, integer_field(F.col("_payload"), "id")).alias("payload_id"),
    )
    return out.withColumn("id_matches", F.col("key_id") == F.col("payload_id"))


DECODE_RECORD_KEYS_SQL = """
WITH k AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_valid(key) THEN CASE WHEN json_type(key) = 'OBJECT' THEN
      CASE WHEN json_type(key, '$.id') IN ('BIGINT', 'UBIGINT')
           THEN CAST(json_extract(key, '$.id') AS BIGINT) END END END AS key_id,
    CASE WHEN json_valid(key) THEN CASE WHEN json_type(key) = 'OBJECT' THEN
      CASE WHEN json_type(key, '$.document_partition_key') IN ('BIGINT', 'UBIGINT')
           THEN CAST(json_extract(key, '$.document_partition_key') AS INTEGER) END END END AS key_partition_key,
    CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN
      CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
           THEN CAST(json_extract(value, '$.id') AS BIGINT) END END END AS payload_id
  FROM change_log WHERE key IS NOT NULL)
SELECT *, key_id = payload_id AS id_matches FROM k"""


def expand_document_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand the embedded document text and report its JSON type and id."""
    log = _log(spark, tables_dir).select(*POSITION, "value")
    expanded = with_payload(expand_json_fields(log, ("document",)))
    doc = field(F.col("_payload"), "document")
    kind = F.when(F.col("payload_type") == OBJECT, F.coalesce(variant_type(doc), F.lit("absent")))
    return expanded.select(
        *POSITION, kind.alias("document_kind"),
        F.when(F.col("payload_type") == OBJECT,
               string_field(F.col("_payload"), "document", "id")).alias("document_uuid"))


EXPAND_DOCUMENT_FIELD_SQL = """
WITH d AS (
  SELECT topic, "partition", "offset", value, is_obj,
    CASE WHEN is_obj THEN json_type(value, '$.document') END AS dt,
    CASE WHEN is_obj THEN json_extract_string(value, '$.document') END AS dtext
  FROM (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
        FROM change_log)),
e AS (
  SELECT *, coalesce(CASE WHEN dt = 'VARCHAR' THEN json_valid(dtext) END, false) AS expands FROM d)
SELECT topic, "partition", "offset",
  CASE WHEN NOT coalesce(is_obj, false) THEN NULL
       WHEN dt IS NULL THEN 'absent'
       ELSE CASE coalesce(CASE WHEN expands THEN json_type(dtext) END, dt)
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
  END AS document_kind,
  CASE WHEN coalesce(is_obj, false) THEN
    CASE WHEN expands THEN CASE WHEN json_type(dtext) = 'OBJECT' THEN
           CASE WHEN json_type(dtext, '$.id') = 'VARCHAR' THEN json_extract_string(dtext, '$.id') END END
         WHEN dt = 'OBJECT' THEN
           CASE WHEN json_type(value, '$.document.id') = 'VARCHAR' THEN json_extract_string(value, '$.document.id') END
    END
  END AS document_uuid
FROM e"""
