"""Jobs for those who use the documents: their history, what each change did,
the fields to map in a search index, and documents with their school embedded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.json import OBJECT, field, integer_field, variant_type
from docfold.operators.checks import PAYLOAD, add_once, with_payload
from docfold.operators.expand import expand_json_fields, parse_text_fields, set_fields
from docfold.operators.history import document_versions, field_changes
from docfold.operators.mappings import field_mappings
from docfold.operators.state import live_documents, routed_changes
from docfold.operators.tables import document_cells, write_document_tables
from docfold.plans.checked_sql import CHECKED_CHANGES
from docfold.session import job_folder
from docfold.sources.tables import read_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table, for jobs that read it more than once."""
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def document_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every document with the time span in which it was valid."""
    changes = saved(routed_changes(read_table(spark, tables_dir, "change_log")), "versions")
    return document_versions(changes).select("destination", "key", "version_number", "offset", "valid_from", "valid_to", "value")


TIMED_CHANGES = CHECKED_CHANGES + """,
once AS (SELECT DISTINCT destination, key, topic, "partition", "offset", "timestamp", value, is_delete
         FROM routed WHERE key IS NOT NULL),
timed AS (
  SELECT *, max("timestamp") OVER w AS valid_from, count(*) FILTER (WHERE NOT is_delete) OVER w AS version_number
  FROM once WINDOW w AS (PARTITION BY destination, key ORDER BY "offset", topic, "partition"))"""

DOCUMENT_VERSION_HISTORY_SQL = "WITH " + TIMED_CHANGES + """,
ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY destination, key ORDER BY "offset", topic, "partition") AS valid_to
  FROM timed)
SELECT destination, key, version_number, "offset", valid_from, valid_to, value FROM ended WHERE NOT is_delete"""


def with_content(changes: DataFrame) -> DataFrame:
    """Routed changes with ``content``: the fields of the payload's ``document``,
    nested or as JSON text, each as JSON text; null if it isn't an object."""
    parsed = parse_text_fields(changes, {"document": "_text"})
    content = F.coalesce("_text", field(F.col(PAYLOAD), "document"))
    fields = F.transform_values(F.try_variant_get(content, "$", "map<string,variant>"), lambda _, value: F.to_json(value))
    return parsed.withColumn("content", F.when(variant_type(content) == OBJECT, fields))


def document_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields of a document each change added, removed or altered, with old and new values."""
    changes = with_content(routed_changes(read_table(spark, tables_dir, "change_log"), keep_payload=True))
    return field_changes(saved(changes.select(
        "destination", "key", "topic", "partition", "offset", "timestamp", "is_delete", "content"), "contents"))


def index_field_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths and value types of the live documents, to set up a search
    index and find fields whose types conflict."""
    return field_mappings(expand_json_fields(live_documents(read_table(spark, tables_dir, "change_log"))))


def documents_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live documents as relational tables, one per destination and one per list
    inside them, for queries in plain SQL; returned as one row per value."""
    folder = job_folder(spark, "tables")
    write_document_tables(expand_json_fields(live_documents(read_table(spark, tables_dir, "change_log"))), folder)
    return document_cells(spark, folder)


def with_school(documents: DataFrame, schools: DataFrame) -> DataFrame:
    """Live documents with the school that their content refers to.

    ``school_id`` is ``schoolReference.schoolId`` of the payload's ``document``.
    ``document`` is the payload to index: its own ``document`` expanded, and the
    whole school row in the field ``school``, null if there is none.
    """
    staged = parse_text_fields(with_payload(documents), {"document": "_text"})
    content = F.coalesce("_text", field(F.col(PAYLOAD), "document"))
    staged = add_once(staged, school_id=F.when(variant_type(content) == OBJECT, integer_field(content, "schoolReference", "schoolId")))
    rows = schools.select("school_id", "name_of_institution", "local_education_agency_id", "city",
                          F.to_variant_object(F.struct(*schools.columns)).alias("_school"))
    school = F.coalesce("_school", F.parse_json(F.lit("null")))
    return staged.join(rows, "school_id", "left").select(
        "destination", "key", "offset", "school_id", "name_of_institution", "local_education_agency_id", "city",
        set_fields(F.col(PAYLOAD), {"document": F.col("_text"), "school": school}).alias("document"))


def search_documents_with_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live documents to index, each with its school embedded, because a
    search index cannot join when it is queried."""
    return with_school(live_documents(read_table(spark, tables_dir, "change_log")), read_table(spark, tables_dir, "schools"))
