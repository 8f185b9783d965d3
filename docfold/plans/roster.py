"""Jobs over the student roster snapshot and the school reference table:
initial load as keyed records, and checks on the snapshot before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.names import destination_name
from docfold.operators.changes import snapshot_to_records
from docfold.operators.loads import DELETED, load_differences
from docfold.plans.documents import saved
from docfold.sinks.records import write_records
from docfold.sources.tables import read_table

# Routing fields written into every roster record, and the source topic.
ROSTER_PROJECT, ROSTER_RESOURCE, ROSTER_TOPIC = "roster", "Student", "student_roster"


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Exact duplicate rows are one row.
    return read_table(spark, tables_dir, "student_roster").distinct()


def initial_load_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster as keyed upsert records for the student collection, in
    parallel ranges of ``student_usi``: one scan, whose ranges also bring exact
    duplicates together."""
    roster = read_table(spark, tables_dir, "student_roster").repartitionByRange("student_usi").distinct()
    records = snapshot_to_records(
        roster, ROSTER_TOPIC, ["student_usi"],
        extra_fields={"projectname": F.lit(ROSTER_PROJECT), "resourcename": F.lit(ROSTER_RESOURCE)})
    return records.select("topic", "key", "offset",
                          destination_name(F.lit(ROSTER_PROJECT), F.lit(ROSTER_RESOURCE))
                          .alias("destination"), "value")


def roster_changes(earlier: DataFrame, later: DataFrame, path: str, offset: int = 0) -> DataFrame:
    """What changed between two loads of the roster, one row per student.

    The changes are also written to ``path`` as keyed records, deletes included,
    for the sync of the student collection. Give each load a higher ``offset``
    than the one before."""
    differences = saved(load_differences(earlier, later, "student_usi"), "roster-changes")
    gone = differences.select(*later.columns, (F.col("op") == DELETED).alias("_gone"))
    write_records(snapshot_to_records(
        gone, ROSTER_TOPIC, ["student_usi"], offset=offset, is_delete="_gone",
        extra_fields={"projectname": F.lit(ROSTER_PROJECT), "resourcename": F.lit(ROSTER_RESOURCE)}), path)
    return differences


def students_per_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled and withdrawn students per school with school attributes."""
    roster = _roster(spark, tables_dir).select(
        "school_id", "student_usi", F.col("exit_withdraw_date").isNull().alias("_enrolled"))
    counts = roster.groupBy("school_id").agg(
        F.count_distinct(F.when(F.col("_enrolled"), F.col("student_usi"))).alias("enrolled"),
        F.count_distinct(F.when(~F.col("_enrolled"), F.col("student_usi"))).alias("withdrawn"))
    schools = read_table(spark, tables_dir, "schools").select(
        "school_id", "name_of_institution", "school_category", "local_education_agency_id")
    return counts.join(schools, "school_id", "left").select(
        "school_id", "name_of_institution", "school_category", "local_education_agency_id",
        "enrolled", "withdrawn")


STUDENTS_PER_SCHOOL_SQL = """
WITH r AS (SELECT DISTINCT * FROM student_roster),
c AS (SELECT school_id, count(DISTINCT CASE WHEN exit_withdraw_date IS NULL THEN student_usi END) AS enrolled,
             count(DISTINCT CASE WHEN exit_withdraw_date IS NOT NULL THEN student_usi END) AS withdrawn
      FROM r GROUP BY school_id)
SELECT c.school_id, s.name_of_institution, s.school_category, s.local_education_agency_id,
       enrolled, withdrawn
FROM c LEFT JOIN schools s ON c.school_id = s.school_id"""


def _enrolled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_roster(spark, tables_dir).filter(F.col("exit_withdraw_date").isNull())
            .select("student_usi", "school_id", "entry_grade_level").distinct())


def students_at_inactive_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled students whose school is closed, has no status or is unknown."""
    schools = read_table(spark, tables_dir, "schools").select(
        "school_id", "operational_status", F.lit(True).alias("_known"))
    joined = _enrolled(spark, tables_dir).join(schools, "school_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("UNKNOWN_SCHOOL"))
              .when(F.col("operational_status").isNull(), F.lit("NO_STATUS"))
              .when(F.col("operational_status") != "Active", F.lit("CLOSED")))
    return (joined.select("student_usi", "school_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


STUDENTS_AT_INACTIVE_SCHOOLS_SQL = """
WITH r AS (SELECT DISTINCT student_usi, school_id FROM student_roster WHERE exit_withdraw_date IS NULL)
SELECT * FROM (
  SELECT r.student_usi, r.school_id,
    CASE WHEN s.school_id IS NULL THEN 'UNKNOWN_SCHOOL' WHEN s.operational_status IS NULL THEN 'NO_STATUS'
         WHEN s.operational_status <> 'Active' THEN 'CLOSED' END AS reason
  FROM r LEFT JOIN schools s ON r.school_id = s.school_id)
WHERE reason IS NOT NULL"""


def dedupe_student_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per student, with flags for names that need cleaning."""
    roster = _roster(spark, tables_dir)
    ws = r"(^\s|\s$)"
    needs_trim = (F.coalesce(F.col("first_name").rlike(ws), F.lit(False))
                  | F.coalesce(F.col("middle_name").rlike(ws), F.lit(False))
                  | F.coalesce(F.col("last_surname").rlike(ws), F.lit(False)))
    s = F.col("last_surname")
    all_caps = F.coalesce((F.upper(s) == s) & (F.lower(s) != s), F.lit(False))
    return roster.select("student_usi", "student_unique_id", "first_name", "last_surname",
                         needs_trim.alias("needs_trim"), all_caps.alias("all_caps_surname"))


DEDUPE_STUDENT_ROSTER_SQL = r"""
SELECT DISTINCT student_usi, student_unique_id, first_name, last_surname,
  coalesce(regexp_matches(first_name, '(^\s|\s$)'), false)
    OR coalesce(regexp_matches(middle_name, '(^\s|\s$)'), false)
    OR coalesce(regexp_matches(last_surname, '(^\s|\s$)'), false) AS needs_trim,
  coalesce(upper(last_surname) = last_surname AND lower(last_surname) <> last_surname, false) AS all_caps_surname
FROM student_roster"""


def roster_grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled students per school category and entry grade."""
    schools = read_table(spark, tables_dir, "schools").select("school_id", "school_category")
    joined = _enrolled(spark, tables_dir).join(schools, "school_id", "left")
    return joined.groupBy("school_category", "entry_grade_level").agg(
        F.count_distinct("student_usi").alias("students"))


ROSTER_GRADE_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT student_usi, school_id, entry_grade_level FROM student_roster
           WHERE exit_withdraw_date IS NULL)
SELECT s.school_category, r.entry_grade_level, count(DISTINCT r.student_usi) AS students
FROM r LEFT JOIN schools s ON r.school_id = s.school_id GROUP BY ALL"""
