"""Document history, field changes, field types and embedded schools, against
plain Python over small logs. All payloads are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from docfold.operators.history import document_versions, field_changes
from docfold.operators.mappings import field_mappings
from docfold.operators.state import live_documents, routed_changes
from docfold.plans.documents import (
    document_field_changes, index_field_mappings, search_documents_with_schools, with_content, with_school)
from docfold.sources.records import RECORD_SCHEMA

START = dt.datetime(2026, 3, 1)
CONTENTS = [
    {"a": 1, "b": "x"}, '{"b":"x","a":1.0}', '{"a":1e0,"b":"\\u0078"}', {"a": 10 ** 10}, '{"a":1E10}', {"a": None}, {}, {"a": [1, 2]},
    {"a": [2, 1]}, {"a": {"p": 1, "q": [{"r": "1.0"}]}}, '{"a": {"q": [{"r": "1.0"}], "p": 1.00}}', {"a": {"p": 1, "q": [{"r": "1"}]}},
    {"a": "1"}, {"a": "X", "b": "x"}, "no json", "[1]", '{"a":1} 2', None, 7, '{"a":2,"a":1,"b":"x"}', {"a": 1e-7}, '{"a":0.0000001}',
    {"a": 'say "E" 1.0, \\'}, {"a": True}]


def payload(content, deleted="false", **more):
    return json.dumps({"projectname": "p", "resourcename": "r", "__deleted": deleted, "document": content, **more})


def log_of(spark, rows):
    """Records from (topic, partition, offset, key, value, minutes after the start)."""
    return spark.createDataFrame([(t, p, o, k, v, START + dt.timedelta(minutes=m), 0, None) for t, p, o, k, v, m in rows], RECORD_SCHEMA)


@pytest.fixture(scope="module")
def changes(spark):
    """One key with most changes, keys without any order in time, copies, and equal offsets in two topics."""
    rng = random.Random(5)
    rows = [(rng.choice("st"), rng.randint(0, 1), o, rng.choice(["hot", "hot", "hot", "k1", "k2"]),
             payload(rng.choice(CONTENTS), rng.choice(["false"] * 5 + ["true"])), rng.randint(0, 50))
            for o in [*range(150), *range(40, 90)]]
    rows = list({r[:3]: r for r in rows}.values())
    return rows + rng.choices(rows, k=40)


def expected_versions(rows):
    """Per key and in order: offset, value, is_delete, version number, valid from, valid to."""
    by_key = {}
    for topic, partition, offset, key, value, minute in set(rows):
        by_key.setdefault(key, []).append((offset, topic, partition, value, minute))
    for key, own in by_key.items():
        own.sort()
        times = [max(r[4] for r in own[:i + 1]) for i in range(len(own))] + [None]
        number, out = 0, []
        for i, (offset, _, _, value, _) in enumerate(own):
            deleted = json.loads(value)["__deleted"] == "true"
            number += not deleted
            out.append((offset, value, deleted, number, times[i], times[i + 1]))
        yield key, out


def minute(at):
    return None if at is None else int((at - START).total_seconds() // 60)


@pytest.mark.parametrize("block", [3, 1 << 18])
def test_versions(spark, changes, block):
    got = document_versions(routed_changes(log_of(spark, changes)), block_size=block).collect()
    assert sorted((r.key, r.version_number, r.offset, r.value, minute(r.valid_from), minute(r.valid_to) or -1) for r in got) == sorted(
        (key, n, offset, value, start, end or -1) for key, own in expected_versions(changes) for offset, value, deleted, n, start, end in own if not deleted)


def content_of(value):
    content = json.loads(value)["document"]
    if isinstance(content, str):
        try:
            content = json.loads(content)
        except ValueError:
            return None
    return content if isinstance(content, dict) else None


def canonical(value):
    """Text that is equal for equal JSON: true isn't 1, but 1.0 is."""
    return json.dumps(value, sort_keys=True) if isinstance(value, (str, bool)) or value is None else \
        repr(float(value)) if isinstance(value, (int, float)) else \
        "[%s]" % ",".join(map(canonical, value)) if isinstance(value, list) else \
        "{%s}" % ",".join(f"{json.dumps(k)}:{canonical(v)}" for k, v in sorted(value.items()))


@pytest.mark.parametrize("blocks", [(3, 2), (1 << 18, 1 << 14)])
def test_field_changes(spark, changes, blocks):
    expected = []
    for key, own in expected_versions(changes):
        before = None
        for _, value, deleted, number, start, _ in own:
            content = None if deleted else content_of(value)
            if content is not None and before is not None:
                expected += [(key, number, f, "added" if f not in before else "removed" if f not in content else "altered", start,
                              *(canonical(side[f]) if f in side else "" for side in (before, content)))
                             for f in {*content, *before} if f not in before or f not in content or canonical(before[f]) != canonical(content[f])]
            before = None if deleted else content if content is not None else before
    routed = with_content(routed_changes(log_of(spark, changes), keep_payload=True))
    got = field_changes(routed, *blocks).collect()
    as_value = lambda text: "" if text is None else canonical(json.loads(text))
    assert len(expected) > 50
    assert sorted((r.key, r.version_number, r.field, r.change, minute(r.changed_at), as_value(r.old_value), as_value(r.new_value)) for r in got) == sorted(expected)


def test_field_mappings(spark):
    deep = "[" * 150 + '{"x":{"y":[]}}' + "]" * 150
    documents = [
        '{"a":1,"b":null,"c":[],"d":{}}', '{"a":"1","a.b":true,"d":{"e":[1,[2,["3",{"f":null,"g":2.5}]]]}}',
        '{"a":{"b":12345678901234567890},"A":1," a":1}', '{"deep":%s}' % deep, "{}"]
    df = spark.createDataFrame([("i", d) for d in documents] + [("other", documents[0])], "destination string, value string")
    got = {(r.destination, r.path): (r.types, r.documents, r.conflict) for r in field_mappings(df).collect()}
    assert got == {
        ("i", "a"): (["number", "object", "string"], 3, True), ("i", "a.b"): (["boolean", "number"], 2, True),
        ("i", "d"): (["object"], 2, False), ("i", "d.e"): (["number", "object", "string"], 1, True), ("i", "d.e.g"): (["number"], 1, False),
        ("i", "A"): (["number"], 1, False), ("i", " a"): (["number"], 1, False),
        ("i", "deep"): (["object"], 1, False), ("i", "deep.x"): (["object"], 1, False),
        ("other", "a"): (["number"], 1, False), ("other", "d"): (["object"], 1, False)}


def test_embedded_schools(spark):
    contents = [{"schoolReference": {"schoolId": 5}}, '{"schoolReference":{"schoolId":6}}', {"schoolReference": {"schoolId": 77}}, {"schoolReference": {"schoolId": "5"}}, None, "text"]
    rows = [("t", 0, i, f"k{i}", payload(c, school="old", n=1.5), i) for i, c in enumerate(contents)] + [("t", 0, 9, "k0", payload(None, "true"), 9), ("t", 0, 10, "k9", payload(contents[0]), 9)]
    schools = spark.createDataFrame([(5, "Elm", 50, None, ["One"], "Ely"), (6, None, 60, "High", [], "York")],
                                    "school_id long, name_of_institution string, local_education_agency_id long, school_category string, grade_levels array<string>, city string")
    got = {r.key: r for r in with_school(live_documents(log_of(spark, rows)), schools).collect()}
    assert {k: (r.school_id, r.name_of_institution, r.local_education_agency_id, r.city) for k, r in got.items()} == {
        "k1": (6, None, 60, "York"), "k2": (77, None, None, None), "k3": (None,) * 4, "k4": (None,) * 4, "k5": (None,) * 4, "k9": (5, "Elm", 50, "Ely")}
    documents = {k: json.loads(r.document) for k, r in got.items()}
    assert documents["k9"]["school"] == {"school_id": 5, "name_of_institution": "Elm", "local_education_agency_id": 50, "school_category": None, "grade_levels": ["One"], "city": "Ely"}
    assert documents["k1"] == {"projectname": "p", "resourcename": "r", "__deleted": "false", "document": {"schoolReference": {"schoolId": 6}}, "n": 1.5,
                               "school": {"school_id": 6, "name_of_institution": None, "local_education_agency_id": 60, "school_category": "High", "grade_levels": [], "city": "York"}}
    assert all(documents[k]["school"] is None for k in ("k2", "k3", "k4", "k5")) and documents["k5"]["document"] == "text"


def test_jobs_on_odd_tables(spark, odd_dir):
    live = live_documents(spark.read.schema(RECORD_SCHEMA).parquet(f"{odd_dir}/change_log.parquet")).count()
    assert search_documents_with_schools(spark, odd_dir).count() == live > 0
    assert index_field_mappings(spark, odd_dir).where(F.col("path") == "projectname").agg(F.sum("documents")).first()[0] == live
    assert document_field_changes(spark, odd_dir).where("old_value is null and new_value is null").count() == 0
