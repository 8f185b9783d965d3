"""Profiles of the change log: replays, lateness, skew, collisions, payload
shapes and sizes, per-document histories and derived quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.functions.json import (
    ARRAY, BOOLEAN, NULL, OBJECT, STRING, field, integer_field, parse_json, string_field,
    variant_type,
)
from docfold.functions.time import seconds_between, utc_date
from docfold.operators.checks import (
    DELETE_FLAG, add_once, inspect_records, is_delete_text, with_payload,
)
from docfold.operators.heavy import heavy_hitters
from docfold.operators.ordered import previous_in_order, running_max_before
from docfold.operators.state import latest_state, routed_changes
from docfold.plans.checked_sql import CHECKED_CHANGES, LATEST_CHANGES
from docfold.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_log")


def destination_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations reached from more than one exact (projectname, resourcename)."""
    insp = inspect_records(_log(spark, tables_dir).select("value"))
    routed = insp.filter(~F.col("is_tombstone") & F.col("route_error").isNull())
    return (routed.groupBy("destination")
            .agg(F.count_distinct(F.col("field_values")[0], F.col("field_values")[1]).alias("sources"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("sources") >= 2))


DESTINATION_COLLISIONS_SQL = "WITH " + CHECKED_CHANGES + """,
r AS (SELECT json_extract_string(value, '$.projectname') AS p,
             json_extract_string(value, '$.resourcename') AS n,
             replace(json_extract_string(value, '$.projectname'), '.', '-') || '$'
             || replace(json_extract_string(value, '$.resourcename'), '.', '-') AS destination
      FROM checked WHERE check_code IN ('OK', 'NOT_STRING:__deleted'))
SELECT destination, count(DISTINCT (p, n)) AS sources, count(*) AS rows
FROM r GROUP BY destination HAVING count(DISTINCT (p, n)) >= 2"""


def _live(spark: SparkSession, tables_dir: str, *extra_cols) -> DataFrame:
    return latest_state(
        routed_changes(_log(spark, tables_dir), keep_payload=bool(extra_cols))
        .select("destination", "key", "offset", "partition", "timestamp", "value", "is_delete",
                *extra_cols))


def stale_copies_after_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys live in more than one destination after sync."""
    live = latest_state(routed_changes(_log(spark, tables_dir))
                        .select("destination", "key", "offset", "is_delete"))
    return (live.groupBy("key")
            .agg(F.count(F.lit(1)).alias("destinations"),
                 F.max(F.struct("offset", "destination"))["destination"].alias("latest_destination"))
            .filter(F.col("destinations") >= 2))


STALE_COPIES_AFTER_MOVE_SQL = "WITH " + LATEST_CHANGES + """
SELECT key, count(*) AS destinations, arg_max(destination, ("offset", destination)) AS latest_destination
FROM latest WHERE NOT is_delete GROUP BY key HAVING count(*) >= 2"""


def _distinct_positions(df: DataFrame, *cols: str) -> DataFrame:
    """One row per source position; replays of a position are identical."""
    return df.select(*POSITION, *cols).distinct()


def resurrected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written again after a delete in the same destination."""
    routed = _distinct_positions(routed_changes(_log(spark, tables_dir)),
                                 "destination", "key", "is_delete")
    d = F.col("is_delete")
    agg = routed.groupBy("destination", "key").agg(
        F.sum(d.cast("long")).alias("deletes"),
        F.min(F.when(d, F.col("offset"))).alias("first_delete_offset"),
        F.max(F.when(~d, F.col("offset"))).alias("_last_upsert"),
        F.max(F.struct("offset", ~d))["col2"].alias("live"),
    )
    return (agg.filter(F.col("_last_upsert") > F.col("first_delete_offset"))
            .select("destination", "key", "deletes", "first_delete_offset", "live"))


RESURRECTED_DOCUMENTS_SQL = "WITH " + CHECKED_CHANGES + """,
p AS (SELECT DISTINCT topic, "partition", "offset", destination, key, is_delete FROM routed
      WHERE key IS NOT NULL),
a AS (SELECT destination, key, sum(CASE WHEN is_delete THEN 1 ELSE 0 END) AS deletes,
             min(CASE WHEN is_delete THEN "offset" END) AS first_delete_offset,
             max(CASE WHEN NOT is_delete THEN "offset" END) AS last_upsert,
             NOT arg_max(is_delete, ("offset", NOT is_delete)) AS live
      FROM p GROUP BY destination, key)
SELECT destination, key, deletes, first_delete_offset, live FROM a
WHERE last_upsert > first_delete_offset"""


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions delivered more than once, and whether all copies are equal.

    Positions are counted first on the position columns alone; only the
    replayed ones are then compared by content.
    """
    log = _log(spark, tables_dir)
    replayed = (log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") >= 2))
    content = (log.join(replayed.select(*POSITION), POSITION, "left_semi")
               .select(*POSITION, "key", "value", "timestamp", "headers").distinct()
               .groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_variants")))
    return (replayed.join(content, POSITION)
            .select(*POSITION, "copies", (F.col("_variants") == 1).alias("identical")))


REPLAYED_RECORDS_SQL = """
WITH c AS (SELECT topic, "partition", "offset", count(*) AS copies FROM change_log
           GROUP BY ALL HAVING count(*) >= 2),
v AS (SELECT topic, "partition", "offset", count(*) AS variants FROM (
        SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", headers FROM change_log)
      GROUP BY ALL)
SELECT c.topic, c."partition", c."offset", copies, variants = 1 AS identical
FROM c JOIN v USING (topic, "partition", "offset")"""


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source partition: rows, distinct offsets, range, gaps and tombstones."""
    log = _log(spark, tables_dir)
    per_offset = log.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("value").isNull().cast("long")).alias("_t"))
    out = per_offset.groupBy("topic", "partition").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.sum("_t").alias("tombstones"))
    return out.select(
        "topic", "partition", "rows", "distinct_offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        "tombstones")


PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM change_log GROUP BY topic, "partition\""""


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than a record before them in the same source partition."""
    pos = _log(spark, tables_dir).select(*POSITION, "timestamp").distinct()
    withmax = running_max_before(pos, ["topic", "partition"], "offset", "timestamp", "_before")
    return (withmax.filter(F.col("timestamp") < F.col("_before"))
            .select(*POSITION, seconds_between(F.col("_before"), F.col("timestamp"))
                    .alias("lateness_seconds")))


LATE_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p)
SELECT topic, "partition", "offset",
       (epoch_us(before) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM m WHERE "timestamp" < before"""


def delete_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the delete flag is written in object payloads."""
    staged = with_payload(_log(spark, tables_dir).select("value")).filter(
        F.col("payload_type") == OBJECT)
    flag = field(F.col("_payload"), DELETE_FLAG)
    typed = staged.select(flag.alias("_flag")).select(
        F.coalesce(variant_type(F.col("_flag")), F.lit("absent")).alias("flag_type"),
        F.col("_flag"))
    text = (F.when(F.col("flag_type") == STRING, F.try_variant_get("_flag", "$", "string"))
            .when(F.col("flag_type") == BOOLEAN, F.try_variant_get("_flag", "$", "string")))
    means = (F.when(F.col("flag_type") == STRING, is_delete_text(F.col("flag_text")))
             .when(F.col("flag_type").isin(NULL, "absent"), F.lit(False)))
    return (typed.select("flag_type", text.alias("flag_text"))
            .groupBy("flag_type", "flag_text").agg(F.count(F.lit(1)).alias("rows"))
            .select("flag_type", "flag_text", means.alias("means_delete"), "rows"))


DELETE_FLAG_VALUES_SQL = """
WITH o AS (SELECT value FROM (SELECT value FROM change_log WHERE json_valid(value))
           WHERE json_type(value) = 'OBJECT'),
t AS (SELECT json_type(value, '$.__deleted') AS jt,
             json_extract_string(value, '$.__deleted') AS s FROM o),
k AS (SELECT CASE WHEN jt IS NULL THEN 'absent' WHEN jt = 'VARCHAR' THEN 'string'
                  WHEN jt = 'BOOLEAN' THEN 'boolean' WHEN jt = 'NULL' THEN 'null'
                  WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array'
                  ELSE 'number' END AS flag_type,
             CASE WHEN jt IN ('VARCHAR', 'BOOLEAN') THEN s END AS flag_text FROM t)
SELECT flag_type, flag_text,
  CASE WHEN flag_type = 'string' THEN coalesce(lower(flag_text) = 'true', false)
       WHEN flag_type IN ('null', 'absent') THEN false END AS means_delete,
  count(*) AS rows
FROM k GROUP BY flag_type, flag_text"""


def hot_keys_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most rows, and their share of all rows."""
    log = _log(spark, tables_dir).select("key")
    total = log.agg(F.count(F.lit(1))).scalar()
    top = (log.filter(F.col("key").isNotNull()).groupBy("key")
           .agg(F.count(F.lit(1)).alias("rows"))
           .orderBy(F.col("rows").desc(), F.col("key").asc()).limit(10))
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("key").asc()))
    return top.select(rank.cast("int").alias("rank"), "key", "rows",
                      (F.col("rows") / total).alias("share"))


HOT_KEYS_TOP10_SQL = """
WITH k AS (SELECT key, count(*) AS rows FROM change_log WHERE key IS NOT NULL GROUP BY key
           ORDER BY rows DESC, key ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, key ASC) AS INTEGER) AS rank, key, rows,
       rows / (SELECT count(*) FROM change_log) AS share
FROM k"""


def changes_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routed document: upserts, deletes, offset range and time range."""
    routed = _distinct_positions(
        routed_changes(_log(spark, tables_dir), strict=False),
        "destination", "key", "is_delete", "timestamp")
    d = F.col("is_delete")
    return routed.groupBy("destination", "key").agg(
        F.sum((~d).cast("long")).alias("upserts"), F.sum(d.cast("long")).alias("deletes"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


ROUTABLE = CHECKED_CHANGES + """,
routable AS (
  SELECT topic, "partition", "offset", key, value, "timestamp",
    replace(json_extract_string(value, '$.projectname'), '.', '-') || '$'
      || replace(json_extract_string(value, '$.resourcename'), '.', '-') AS destination,
    coalesce(json_type(value, '$.__deleted') = 'VARCHAR'
      AND lower(json_extract_string(value, '$.__deleted')) = 'true', false) AS is_delete
  FROM checked WHERE check_code IN ('OK', 'NOT_STRING:__deleted')
)"""

CHANGES_PER_DOCUMENT_SQL = "WITH " + ROUTABLE + """,
p AS (SELECT DISTINCT topic, "partition", "offset", destination, key, is_delete, "timestamp"
      FROM routable WHERE key IS NOT NULL)
SELECT destination, key, count(*) FILTER (WHERE NOT is_delete) AS upserts,
       count(*) FILTER (WHERE is_delete) AS deletes, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM p GROUP BY destination, key"""


def daily_change_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed upserts, deletes and distinct keys per destination and UTC day."""
    routed = _distinct_positions(
        routed_changes(_log(spark, tables_dir), strict=False, require_key=False),
        "destination", "key", "is_delete", "timestamp")
    d = F.col("is_delete")
    return (routed.withColumn("day", utc_date(F.col("timestamp")))
            .groupBy("destination", "day").agg(
                F.sum((~d).cast("long")).alias("upserts"), F.sum(d.cast("long")).alias("deletes"),
                F.count_distinct("key").alias("distinct_keys")))


DAILY_CHANGE_VOLUME_SQL = "WITH " + ROUTABLE + """,
p AS (SELECT DISTINCT topic, "partition", "offset", destination, key, is_delete, "timestamp"
      FROM routable)
SELECT destination, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) FILTER (WHERE NOT is_delete) AS upserts, count(*) FILTER (WHERE is_delete) AS deletes,
       count(DISTINCT key) AS distinct_keys
FROM p GROUP BY ALL"""


def key_partition_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that appear in more than one source partition of a topic."""
    log = _log(spark, tables_dir).select("topic", "key", "partition").filter(F.col("key").isNotNull())
    per_part = log.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return (per_part.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_n").alias("rows"))
            .filter(F.col("partitions") >= 2))


KEY_PARTITION_CONSISTENCY_SQL = """
SELECT topic, key, count(DISTINCT "partition") AS partitions, count(*) AS rows
FROM change_log WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2"""


def unpaired_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tombstones not preceded by a soft delete of the same key, and soft
    deletes not followed by a tombstone."""
    log = _log(spark, tables_dir).select(*POSITION, "key", "value").filter(F.col("key").isNotNull())
    insp = inspect_records(log, fields=())
    marked = insp.select(
        "topic", "partition", "offset", "key",
        F.col("value").isNull().alias("raw_tomb"),
        F.coalesce((F.col("payload_type") == OBJECT) & F.col("is_delete"), F.lit(False)).alias("soft_delete"),
    ).distinct()
    seq = previous_in_order(marked, ["topic", "key"], "offset", ["soft_delete"])
    paired = F.col("raw_tomb") & F.coalesce(F.col("prev_soft_delete"), F.lit(False))
    lone_tombs = seq.filter(F.col("raw_tomb") & ~paired).select(
        "topic", "key", "offset", F.lit("tombstone_without_delete").alias("kind"))
    followed = seq.filter(paired).select("topic", "key", F.col("prev_offset").alias("offset"))
    lone_deletes = (seq.filter(F.col("soft_delete")).select("topic", "key", "offset")
                    .join(followed, ["topic", "key", "offset"], "left_anti")
                    .withColumn("kind", F.lit("delete_without_tombstone")))
    return lone_tombs.unionByName(lone_deletes)


UNPAIRED_TOMBSTONES_SQL = """
WITH p AS (
  SELECT DISTINCT topic, key, "offset", value IS NULL AS raw_tomb,
    coalesce(CASE WHEN json_valid(value) THEN
      CASE WHEN json_type(value) = 'OBJECT' THEN
        json_type(value, '$.__deleted') = 'VARCHAR' AND lower(json_extract_string(value, '$.__deleted')) = 'true'
      END END, false) AS soft_delete
  FROM change_log WHERE key IS NOT NULL),
s AS (SELECT *, lag(soft_delete) OVER w AS prev_soft, lead(raw_tomb) OVER w AS next_tomb
      FROM p WINDOW w AS (PARTITION BY topic, key ORDER BY "offset"))
SELECT topic, key, "offset", 'tombstone_without_delete' AS kind FROM s
WHERE raw_tomb AND NOT coalesce(prev_soft, false)
UNION ALL
SELECT topic, key, "offset", 'delete_without_tombstone' AS kind FROM s
WHERE soft_delete AND NOT coalesce(next_tomb, false)"""


def with_embedded_school(routed: DataFrame) -> DataFrame:
    """Add ``school_id``: schoolReference.schoolId of the embedded document,
    nested or carried as JSON text; the text is parsed once per row."""
    p = F.col("_payload")
    staged = add_once(routed, _dkind=variant_type(field(p, "document")),
                      _dtext=string_field(p, "document"))
    staged = add_once(staged, _inner=parse_json(F.col("_dtext")))
    staged = add_once(staged, _ikind=variant_type(F.col("_inner")))
    school = (F.when(F.col("_dkind") == OBJECT,
                     integer_field(p, "document", "schoolReference", "schoolId"))
              .when(F.col("_ikind") == OBJECT, integer_field(F.col("_inner"), "schoolReference", "schoolId")))
    return staged.withColumn("school_id", school).drop("_dkind", "_dtext", "_inner", "_ikind")


def live_documents_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents per referenced school and destination."""
    routed = with_embedded_school(routed_changes(_log(spark, tables_dir), keep_payload=True))
    live = latest_state(routed.select("destination", "key", "offset", "is_delete", "school_id"))
    counts = (live.filter(F.col("school_id").isNotNull())
              .groupBy("school_id", "destination").agg(F.count(F.lit(1)).alias("documents")))
    schools = read_table(spark, tables_dir, "schools").select("school_id", "local_education_agency_id")
    return counts.join(schools, "school_id", "left").select(
        "school_id", "destination", "documents", "local_education_agency_id")


EMBEDDED_SCHOOL = """
CASE WHEN json_type(value, '$.document') = 'OBJECT' THEN
       CASE WHEN json_type(value, '$.document.schoolReference.schoolId') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(value, '$.document.schoolReference.schoolId') AS BIGINT) END
     WHEN json_type(value, '$.document') = 'VARCHAR' THEN
       CASE WHEN json_valid(json_extract_string(value, '$.document')) THEN
         CASE WHEN json_type(json_extract_string(value, '$.document')) = 'OBJECT' THEN
           CASE WHEN json_type(json_extract_string(value, '$.document'), '$.schoolReference.schoolId')
                     IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(json_extract_string(value, '$.document'), '$.schoolReference.schoolId')
                          AS BIGINT) END END END
END"""

LIVE_DOCUMENTS_BY_SCHOOL_SQL = "WITH " + LATEST_CHANGES + """,
s AS (SELECT destination, """ + EMBEDDED_SCHOOL + """ AS school_id FROM latest WHERE NOT is_delete)
SELECT s.school_id, destination, count(*) AS documents, any_value(sc.local_education_agency_id) AS local_education_agency_id
FROM s LEFT JOIN schools sc ON s.school_id = sc.school_id
WHERE s.school_id IS NOT NULL GROUP BY s.school_id, destination"""


def school_reference_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents whose embedded school reference is not a known school."""
    routed = with_embedded_school(routed_changes(_log(spark, tables_dir), keep_payload=True))
    live = latest_state(routed.select("destination", "key", "offset", "is_delete", "school_id"))
    schools = read_table(spark, tables_dir, "schools").select("school_id")
    return (live.filter(F.col("school_id").isNotNull())
            .join(schools, "school_id", "left_anti")
            .select("destination", "key", "school_id"))


SCHOOL_REFERENCE_INTEGRITY_SQL = "WITH " + LATEST_CHANGES + """,
s AS (SELECT destination, key, """ + EMBEDDED_SCHOOL + """ AS school_id FROM latest WHERE NOT is_delete)
SELECT destination, key, school_id FROM s
WHERE school_id IS NOT NULL AND school_id NOT IN (SELECT school_id FROM schools)"""


def destination_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How current each destination's live documents are."""
    routed = routed_changes(_log(spark, tables_dir), keep_payload=True)
    modified = F.try_to_timestamp(string_field(F.col("_payload"), "lastmodifiedat"))
    live = latest_state(routed.select("destination", "key", "offset", "is_delete", "timestamp",
                                      modified.alias("modified")))
    return live.groupBy("destination").agg(
        F.count(F.lit(1)).alias("live_documents"),
        F.max("modified").alias("newest_modified"), F.min("modified").alias("oldest_modified"),
        F.max("timestamp").alias("newest_record_ts"))


DESTINATION_FRESHNESS_SQL = "WITH " + LATEST_CHANGES + """,
m AS (SELECT destination, "timestamp",
        CASE WHEN json_type(value, '$.lastmodifiedat') = 'VARCHAR'
             THEN TRY_CAST(json_extract_string(value, '$.lastmodifiedat') AS TIMESTAMPTZ) END AS modified
      FROM latest WHERE NOT is_delete)
SELECT destination, count(*) AS live_documents, max(modified) AS newest_modified,
       min(modified) AS oldest_modified, max("timestamp") AS newest_record_ts
FROM m GROUP BY destination"""


def approx_distinct_keys_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per destination from mergeable HLL sketches."""
    routed = routed_changes(_log(spark, tables_dir)).select("destination", "key")
    return routed.groupBy("destination").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", 14)).cast("double")
        .alias("distinct_keys_estimate"))


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payload size percentiles per destination (exact count and max)."""
    routed = routed_changes(_log(spark, tables_dir), strict=False, require_key=False)
    size = F.octet_length("value")
    agg = routed.select("destination", size.alias("size")).groupBy("destination").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("size", [0.5, 0.9, 0.99], 10000).alias("_q"),
        F.max("size").alias("max_size"))
    return agg.select("destination", "rows", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"),
                      F.col("max_size").cast("int"))


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least one percent of all keyed rows, found with
    bounded memory (a Misra-Gries summary per task, see ``heavy_hitters``)
    and counted exactly; replays and tombstones count as rows."""
    keyed = _log(spark, tables_dir).select("key")
    return heavy_hitters(keyed, "key", share=0.01).select(
        "key", F.col("rows").alias("rows_estimate"))


APPROX_HEAVY_KEYS_SQL = """
SELECT key, count(*) AS rows_estimate FROM change_log WHERE key IS NOT NULL GROUP BY key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM change_log WHERE key IS NOT NULL)"""


def sample_changes_for_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """A reproducible sample of routed changes: each source position is kept
    with probability ``fraction``, decided by a hash of the position and seed,
    so any split of the log gives the same sample."""
    routed = routed_changes(_log(spark, tables_dir), strict=False, require_key=False)
    u = F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(1 << 53)) \
        / F.lit(float(1 << 53))
    return (routed.filter(u < F.lit(fraction))
            .select("destination", "topic", "partition", "offset", "value").distinct())


def payload_field_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of top-level payload field names per destination."""
    routed = routed_changes(_log(spark, tables_dir), strict=False, require_key=False)
    fields = F.array_sort(F.json_object_keys("value"))
    return (routed.select("destination", fields.alias("fields"), "offset")
            .groupBy("destination", "fields")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


PAYLOAD_FIELD_SETS_SQL = "WITH " + ROUTABLE + """
SELECT destination, list_sort(json_keys(value)) AS fields, count(*) AS rows,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM routable GROUP BY ALL"""


def document_encoding_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the embedded document is carried, per destination."""
    routed = routed_changes(_log(spark, tables_dir), strict=False, require_key=False,
                            keep_payload=True)
    doc = field(F.col("_payload"), "document")
    staged = add_once(routed, _kind=variant_type(doc), _text=string_field(F.col("_payload"), "document"))
    kind, text = F.col("_kind"), F.col("_text")
    encoding = (F.when(kind.isNull(), F.lit("absent"))
                .when(kind == STRING, F.when(parse_json(text).isNotNull(), F.lit("text_json"))
                      .otherwise(F.lit("text_other")))
                .when(kind.isin(OBJECT, ARRAY, NULL), kind)
                .otherwise(F.lit("scalar")))
    return (staged.select("destination", encoding.alias("kind"))
            .groupBy("destination", "kind").agg(F.count(F.lit(1)).alias("rows")))


DOCUMENT_ENCODING_MIX_SQL = "WITH " + ROUTABLE + """,
k AS (SELECT destination, json_type(value, '$.document') AS t,
             json_extract_string(value, '$.document') AS s FROM routable)
SELECT destination,
  CASE WHEN t IS NULL THEN 'absent'
       WHEN t = 'VARCHAR' THEN CASE WHEN json_valid(s) THEN 'text_json' ELSE 'text_other' END
       WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array' WHEN t = 'NULL' THEN 'null'
       ELSE 'scalar' END AS kind, count(*) AS rows
FROM k GROUP BY ALL"""


def largest_payloads_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest payloads in UTF-8 bytes, one per source position."""
    log = _log(spark, tables_dir).filter(F.col("value").isNotNull())
    sized = log.select(*POSITION, "key", F.octet_length("value").alias("size")).distinct()
    order = [F.col("size").desc(), F.col("topic"), F.col("partition"), F.col("offset")]
    top = sized.orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *POSITION, "key", F.col("size").cast("int"))


LARGEST_PAYLOADS_TOP20_SQL = """
WITH s AS (SELECT DISTINCT topic, "partition", "offset", key, CAST(octet_length(encode(value)) AS INTEGER) AS size
           FROM change_log WHERE value IS NOT NULL
           ORDER BY size DESC, topic, "partition", "offset" LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY size DESC, topic, "partition", "offset") AS INTEGER) AS rank,
       topic, "partition", "offset", key, size FROM s"""


def resource_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource versions sent per destination, and whether the catalog knows them."""
    routed = _routable_with_fields(spark, tables_dir)
    catalog = read_table(spark, tables_dir, "resource_catalog").select(
        F.col("project_name").alias("projectname"), F.col("resource_name").alias("resourcename"),
        F.col("resource_version").alias("version"), F.lit(True).alias("_known")).distinct()
    per_source = (routed.groupBy("destination", "projectname", "resourcename", "version")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    tagged = per_source.join(catalog, ["projectname", "resourcename", "version"], "left")
    return tagged.groupBy("destination", "version").agg(
        F.sum("_rows").alias("rows"),
        F.bool_and(F.coalesce(F.col("_known"), F.lit(False))).alias("known"))


def _routable_with_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    insp = inspect_records(_log(spark, tables_dir).select(*POSITION, "value"), keep_payload=True)
    routed = insp.filter(~F.col("is_tombstone") & F.col("route_error").isNull())
    return routed.select(
        "destination", F.col("field_values")[0].alias("projectname"),
        F.col("field_values")[1].alias("resourcename"),
        string_field(F.col("_payload"), "resourceversion").alias("version"))


RESOURCE_VERSION_MIX_SQL = "WITH " + ROUTABLE + """,
v AS (SELECT destination, json_extract_string(value, '$.projectname') AS p,
             json_extract_string(value, '$.resourcename') AS n,
             CASE WHEN json_type(value, '$.resourceversion') = 'VARCHAR'
                  THEN json_extract_string(value, '$.resourceversion') END AS version
      FROM routable)
SELECT destination, version, count(*) AS rows,
       bool_and(EXISTS (SELECT 1 FROM resource_catalog c WHERE c.project_name = v.p
                        AND c.resource_name = v.n AND c.resource_version = v.version)) AS known
FROM v GROUP BY destination, version"""


def latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest routed change per (destination, key), deletes kept as markers."""
    routed = routed_changes(_log(spark, tables_dir)).select(
        "destination", "key", "offset", "is_delete", "value")
    latest = latest_state(routed, keep_deletes=True)
    return latest.select("destination", "key", "offset", F.col("is_delete").alias("is_deleted"),
                         F.when(~F.col("is_delete"), F.col("value")).alias("value"))


LATEST_CHANGE_PER_KEY_SQL = "WITH " + LATEST_CHANGES + """
SELECT destination, key, "offset", is_delete AS is_deleted,
       CASE WHEN is_delete THEN NULL ELSE value END AS value
FROM latest"""


def compact_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed log compaction: each key's last record per topic; a last record
    with a null value removes the key."""
    log = _log(spark, tables_dir).select("topic", "key", "partition", "offset", "value")
    latest = latest_state(log.withColumn("_gone", F.col("value").isNull()),
                          keys=("topic", "key"), deleted_col="_gone")
    return latest.select("topic", "key", "partition", "offset", "value")


COMPACT_CHANGE_LOG_SQL = """
SELECT topic, key, "partition", "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) AS rn
  FROM change_log WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL"""
