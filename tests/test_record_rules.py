"""Routing and soft-delete rules on small records built here.

All payloads below are made up for the tests.
"""

import pytest
from pyspark.sql import Row

from docfold.operators.chain import apply_chain, route_and_tombstone
from docfold.operators.deletes import deletes_to_tombstones
from docfold.operators.routing import route_by_fields
from docfold.operators.validation import drop_tombstones, flag_deletes, tag_errors
from docfold.sources.records import RECORD_SCHEMA

DROP = "DROP"

ROUTING_CASES = [
    (None, DROP),
    ("7", "NOT_OBJECT"),
    ('{"id":41,"isdescriptor":false}', "MISSING:projectname"),
    ('{"id":41,"projectname":"north.lake"}', "MISSING:resourcename"),
    ('{"id":41,"resourcename":"Bell Schedule v1.2","projectname":"north.lake"}', "north-lake$Bell Schedule v1-2"),
    ('{"projectname":"a.b.c","resourcename":"d.e"}', "a-b-c$d-e"),
    ('{"projectname":"a-b-c","resourcename":"d-e"}', "a-b-c$d-e"),
    ('{"projectname":"a$b","resourcename":"c"}', "a$b$c"),
    ('{"projectname":"a ","resourcename":" b"}', "a $ b"),
    ('{"projectname":".","resourcename":"b"}', "-$b"),
    ('{"projectname":"","resourcename":"b"}', "MISSING:projectname"),
    ('{"projectname":" \\t\\n","resourcename":"b"}', "MISSING:projectname"),
    ('{"projectname":"\\u2003","resourcename":"b"}', "MISSING:projectname"),
    ('{"projectname":"\\u001f","resourcename":"b"}', "MISSING:projectname"),
    ('{"projectname":"\\u00a0","resourcename":"b"}', " $b"),
    ('{"projectname":"\\u2007","resourcename":"b"}', " $b"),
    ('{"projectname":null,"resourcename":"b"}', "MISSING:projectname"),
    ('{"projectname":7,"resourcename":"b"}', "NOT_STRING:projectname"),
    ('{"projectname":"a","resourcename":["b"]}', "NOT_STRING:resourcename"),
    ('{"projectname":"a","resourcename":{"x":1}}', "NOT_STRING:resourcename"),
    ('{"projectname":true,"resourcename":"b"}', "NOT_STRING:projectname"),
    ('{"resourcename":7}', "MISSING:projectname"),
    ('{"ProjectName":"a","ResourceName":"b"}', "MISSING:projectname"),
    ('[{"projectname":"a","resourcename":"b"}]', "NOT_OBJECT"),
    ("null", DROP),
    ("  null \n", DROP),
    ("{bad", "MALFORMED_JSON"),
    ('{"projectname":"a","resourcename":"b"}{"id":1}', "MALFORMED_JSON"),
    ('{"projectname":"a","resourcename":"b"} junk }', "MALFORMED_JSON"),
    ('{"projectname":"a","resourcename":"b"},{"id":1}', "MALFORMED_JSON"),
    ("null x", "MALFORMED_JSON"),
    ('[{"id":1}],[{"id":2}]', "MALFORMED_JSON"),
    ('{"projectname":"a","resourcename":"b"}]', "MALFORMED_JSON"),
    ("", "MALFORMED_JSON"),
    ('{"projectname":"a","resourcename":"b"} trailing', "MALFORMED_JSON"),
    (' \n{"projectname":"a","resourcename":"b"}\t ', "a$b"),
    ('{"projectname":"a","resourcename":"b","projectname":"c"}', "c$b"),
    ('{"projectname":"a","resourcename":"b","document":{"x":1,"x":2}}', "a$b"),
]

DELETE_CASES = [
    (None, DROP),
    ('{"__deleted":"true"}', "TOMBSTONE"),
    ('{"__deleted":"TrUe"}', "TOMBSTONE"),
    ('{"__deleted":"false"}', "KEEP"),
    ('{"__deleted":" true"}', "KEEP"),
    ('{"__deleted":"yes"}', "KEEP"),
    ('{"__deleted":"1"}', "KEEP"),
    ('{"__deleted":""}', "KEEP"),
    ('{"__deleted":null}', "KEEP"),
    ("{}", "KEEP"),
    ('{"_deleted":"true"}', "KEEP"),
    ('{"__deleted":true}', "NOT_STRING:__deleted"),
    ('{"__deleted":false}', "NOT_STRING:__deleted"),
    ('{"__deleted":1}', "NOT_STRING:__deleted"),
    ('{"__deleted":"false","__deleted":"true"}', "TOMBSTONE"),
    ('"true"', "NOT_OBJECT"),
]


def records(spark, values):
    rows = [Row(topic="topic", partition=0, offset=i, key=f"k{i}", value=v, timestamp=None,
                timestampType=0, headers=None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def by_offset(df):
    return {r.offset: r for r in df.collect()}


def test_routing_cases(spark):
    values = [v for v, _ in ROUTING_CASES]
    out = by_offset(route_by_fields(records(spark, values), on_error="tag"))
    for i, (value, expected) in enumerate(ROUTING_CASES):
        if expected == DROP:
            assert i not in out, value
            continue
        row = out[i]
        assert row.value == value and row.key == f"k{i}" and row.partition == 0
        if "$" in expected:
            assert (row.topic, row.error) == (expected, None), value
        else:
            assert (row.topic, row.error) == ("topic", expected), value


def test_routing_is_idempotent(spark):
    values = [v for v, _ in ROUTING_CASES]
    once = route_by_fields(records(spark, values), on_error="tag").drop("error")
    twice = route_by_fields(once, on_error="tag").drop("error")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_routing_fail_mode_raises_on_bad_row_and_passes_good_rows(spark):
    good = ['{"projectname":"a","resourcename":"b"}', None]
    assert [r.topic for r in route_by_fields(records(spark, good)).collect()] == ["a$b"]
    with pytest.raises(Exception, match="MISSING:projectname"):
        route_by_fields(records(spark, ['{"resourcename":"b"}'])).count()


def test_delete_cases(spark):
    values = [v for v, _ in DELETE_CASES]
    out = by_offset(deletes_to_tombstones(records(spark, values), on_error="tag"))
    for i, (value, expected) in enumerate(DELETE_CASES):
        if expected == DROP:
            assert i not in out
        elif expected == "TOMBSTONE":
            assert (out[i].value, out[i].error, out[i].key) == (None, None, f"k{i}"), value
        elif expected == "KEEP":
            assert (out[i].value, out[i].error) == (value, None), value
        else:
            assert (out[i].value, out[i].error) == (value, expected), value


def test_flag_classification(spark):
    values = [v for v, _ in DELETE_CASES if v is not None and v != '"true"']
    out = {r.value: r for r in flag_deletes(records(spark, values)).collect()}
    for value, expected in DELETE_CASES:
        if value in out:
            r = out[value]
            if expected.startswith("NOT_STRING"):
                assert (r.is_deleted, r.error) == (None, expected)
            else:
                assert (r.is_deleted, r.error) == (expected == "TOMBSTONE", None)


def test_chain_order_keeps_new_tombstones(spark):
    value = '{"projectname":"a","resourcename":"b","__deleted":"true"}'
    df = records(spark, [value])
    right = apply_chain(df, [lambda d: route_by_fields(d, on_error="tag"),
                             lambda d: deletes_to_tombstones(d, on_error="tag")]).collect()
    assert [(r.topic, r.value, r.error) for r in right] == [("a$b", None, None)]
    wrong = apply_chain(df, [lambda d: deletes_to_tombstones(d, on_error="tag"),
                             lambda d: route_by_fields(d, on_error="tag")]).collect()
    assert wrong == []


def test_fused_chain_equals_step_chain(spark):
    values = [v for v, _ in ROUTING_CASES] + [v for v, _ in DELETE_CASES] + [
        '{"projectname":"a","resourcename":"b","__deleted":"TRUE"}',
        '{"projectname":"a","resourcename":"b","__deleted":true}']
    df = records(spark, values)
    steps = apply_chain(df, [lambda d: route_by_fields(d, on_error="tag"),
                             lambda d: deletes_to_tombstones(d, on_error="tag")])
    fused = route_and_tombstone(df)
    assert sorted(map(tuple, steps.collect())) == sorted(map(tuple, fused.collect()))


def test_good_bad_and_dropped_add_up(spark):
    values = [v for v, _ in ROUTING_CASES] + [v for v, _ in DELETE_CASES]
    tagged = tag_errors(records(spark, values)).collect()
    assert len(tagged) == len(values)
    dropped = sum(r.status == "dropped" for r in tagged)
    assert dropped == sum(v is None or v.strip() == "null" for v in values)
    assert len(drop_tombstones(records(spark, values)).collect()) == len(values) - dropped


def test_record_checks_plan_has_no_python_and_no_exchange(spark):
    df = route_and_tombstone(records(spark, ['{"projectname":"a","resourcename":"b"}']))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

