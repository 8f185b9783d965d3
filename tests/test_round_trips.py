"""Jobs whose output has no single SQL statement, checked by exact round
trips back to their input or against a brute-force DuckDB version."""

import datetime as dt
import json
from collections import Counter

from docfold.plans import collections, index, roster
from docfold.plans.cdc import JAVA_BLANK_RE
from docfold.plans.checked_sql import CHECKED_CHANGES, LATEST_CHANGES
from tests.compare import duck


def _iso(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def test_initial_load_parses_back_to_distinct_roster_rows(spark, sf001):
    out = roster.initial_load_students(spark, sf001)
    assert out.columns == ["topic", "key", "offset", "destination", "value"]
    rel = duck(sf001).sql("SELECT DISTINCT * FROM student_roster")
    names = rel.columns
    expected = {}
    for row in rel.fetchall():
        rec = {n: _iso(v) for n, v in zip(names, row)}
        rec.update(projectname="roster", resourcename="Student", __deleted="false")
        expected[str(rec["student_usi"])] = rec
    got = {}
    for r in out.collect():
        assert (r.topic, r.offset, r.destination) == ("student_roster", -1, "roster$Student")
        assert r.key not in got
        got[r.key] = json.loads(r.value)
    assert got == expected


def _on_one_line(document):
    """The document as a bulk request carries it: the same JSON without line breaks."""
    if document is None:
        return None
    line = document.replace("\r", " ").replace("\n", " ")
    assert json.loads(line) == json.loads(document)
    return line


def test_bulk_lines_round_trip_to_index_actions(spark, sf001):
    lines = index.load_search_index_cluster(spark, sf001)
    want = Counter((r["action"], r["index"], r["id"], r["version"], _on_one_line(r["document"]))
                   for r in index.bulk_index_actions(spark, sf001).collect())
    got = Counter()
    for r in lines.collect():
        (kind, body), = json.loads(r["meta"]).items()
        assert kind == ("delete" if r["action"] == "delete" else "index")
        assert body["version_type"] == "external_gte"
        assert (body["_index"], body["_id"], body["version"]) == (r["index"], r["id"], r["version"])
        assert (r["source"] is None) == (r["action"] == "delete")
        assert r["source"] is None or not {"\r", "\n"} & set(r["source"])
        got[(r["action"], body["_index"], body["_id"], body["version"], r["source"])] += 1
    assert got == want


def test_broker_records_round_trip_to_routed_log_rows(spark, sf001):
    produced = index.deliver_to_message_broker(spark, sf001).collect()
    rows = duck(sf001).sql("WITH " + CHECKED_CHANGES + """
        SELECT topic, "partition", "offset", key, value, destination, is_delete
        FROM routed WHERE key IS NOT NULL""").fetchall()
    by_position = {f"{t}/{p}/{o}": (k, v, d, dl) for t, p, o, k, v, d, dl in rows}
    assert len(produced) == len(rows)
    for r in produced:
        (h,) = r.headers
        assert h.key == "source-position"
        k, v, dest, is_delete = by_position[bytes(h.value).decode("utf-8")]
        assert (r.topic, r.key) == (dest, k)
        assert r.value == (None if is_delete else v)


TWO_SOURCES_SQL = "WITH " + LATEST_CHANGES + rf""",
log_w AS (
  SELECT destination, key, 'change_log' AS source, "offset" AS position, "timestamp" AS event_time,
         is_delete, 1 AS rnk,
         CASE WHEN json_type(value, '$.document') = 'VARCHAR' THEN json_extract_string(value, '$.document')
              WHEN json_type(value, '$.document') IN ('OBJECT', 'ARRAY') THEN json_extract(value, '$.document')::VARCHAR
         END AS document
  FROM latest),
e AS (
  SELECT DISTINCT lsn, op, source_ts, CASE WHEN op = 'd' THEN before ELSE after END AS im,
         after.document_json AS document_json
  FROM row_changes WHERE op IN ('r', 'c', 'u', 'd')),
v AS (
  SELECT lsn, op, source_ts, im.id AS id, document_json,
    CASE WHEN im.document_partition_key IS NULL THEN '{{"id":' || im.id || '}}'
         ELSE '{{"document_partition_key":' || im.document_partition_key || ',"id":' || im.id || '}}' END AS key,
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
row_w AS (
  SELECT destination, key, 'row_changes' AS source, lsn AS position, source_ts AS event_time,
         op = 'd' AS is_delete, 0 AS rnk, document_json AS document
  FROM (SELECT *, row_number() OVER (PARTITION BY destination, key ORDER BY lsn DESC) AS rn
        FROM d WHERE destination IS NOT NULL) WHERE rn = 1),
both_w AS (SELECT * FROM log_w UNION ALL SELECT * FROM row_w)
SELECT destination, key, source, position, event_time, document FROM (
  SELECT *, row_number() OVER (PARTITION BY destination, key ORDER BY event_time DESC, rnk DESC) AS rn
  FROM both_w) WHERE rn = 1 AND NOT is_delete"""


def _doc(text):
    return None if text is None else json.loads(text)


def test_two_sources_match_brute_force(spark, sf001):
    got = {(r.destination, r.key): (r.source, r.position, r.event_time.replace(tzinfo=None), _doc(r.document))
           for r in collections.merge_two_change_sources(spark, sf001).collect()}
    want = {}
    for dest, key, source, position, event_time, document in duck(sf001).sql(TWO_SOURCES_SQL).fetchall():
        if event_time.tzinfo is not None:
            event_time = event_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
        want[(dest, key)] = (source, position, event_time, _doc(document))
    assert len(got) == len(want)
    assert got == want
