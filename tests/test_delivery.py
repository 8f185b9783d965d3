"""Bulk requests against a stand-in for the cluster's replies, index names, and broker records."""

import json

import pytest

from docfold.operators.checks import split_errors
from docfold.plans.index import shared_index_names
from docfold.sinks.delivery import broker_records, bulk_lines, delivered_once, requests, send_actions
from docfold.sources.records import RECORD_COLUMNS, from_kafka


def test_busy_actions_are_sent_again_and_refusals_reported():
    sent, replies = [], {"a": [200], "b": [429, 503, 200], "c": [409], "d": [400]}

    def post(body):
        names = body.decode().split()
        sent.append(names)
        return {"items": [{"index": {"_id": n, "status": replies[n].pop(0)}} for n in names]}

    with pytest.raises(RuntimeError, match="0 actions kept failing, 1 were refused.*d: 400"):
        send_actions(["a\n", "b\n", "c\n", "d\n"], post, backoff=0)
    assert sent == [["a", "b", "c", "d"], ["b"], ["b"]]
    replies = {"a": [429] * 3}
    with pytest.raises(RuntimeError, match="1 actions kept failing"):
        send_actions(["a\n"], post, retries=2, backoff=0)


def test_requests_are_limited_by_bytes_and_documents_take_one_line(spark):
    rows = [("upsert", "i", str(n), n, '{"a":\r\n "é"}') for n in range(10)] + [("delete", "i", "x", 11, None)]
    lines = bulk_lines(spark.createDataFrame(rows, "action string, index string, id string, version long, document string")).collect()
    parts = list(requests(lines, 250))
    assert len(parts) > 1 and sum(map(len, parts)) == 11
    assert all(len("".join(p).encode()) <= 250 or len(p) == 1 for p in parts)
    text = "".join(action for part in parts for action in part)
    assert len([json.loads(line) for line in text.splitlines()]) == 21


def test_index_names_and_collisions(spark):
    names = ["Ab$C d", "ab$c d", " ab$C d", "+-_", "É.x:y", "ß" * 128, "İ\u3000", None]
    found = {r.destination: (r.index_name, r.collides) for r in shared_index_names(
        spark.createDataFrame([(n,) for n in names + names[:1]], "destination string")).collect()}
    assert found == {"Ab$C d": ("ab_c_d", True), "ab$c d": ("ab_c_d", True), " ab$C d": ("ab_c_d", True), "+-_": (None, False),
                     "É.x:y": ("é.x_y", False), "ß" * 128: (None, False), "İ\u3000": ("i\u0307_", False), None: (None, False)}


def test_broker_rows_become_records_and_split_by_error(spark):
    raw = spark.createDataFrame([(b"k", b'{"a":1}', "t", 0, 5, 0), (None, None, "t", 1, 6, 0)],
                                "key binary, value binary, topic string, partition int, offset long, timestampType int")
    records = from_kafka(raw.selectExpr("*", "timestamp'2024-01-01' AS timestamp"))
    assert sorted(records.columns) == sorted(RECORD_COLUMNS)
    assert [(r.key, r.value) for r in records.orderBy("offset").collect()] == [("k", '{"a":1}'), (None, None)]
    good, bad = split_errors(records.selectExpr("*", "IF(key IS NULL, 'NO_KEY', NULL) AS error"))
    assert [r.offset for r in good.collect()] == [5] and [r.error for r in bad.collect()] == ["NO_KEY"]


def test_repeated_deliveries_are_dropped(spark):
    rows = [("s", 0, 1, "k", "a", False), ("s", 0, 2, "k", "b", True), ("s", 1, 2, "m", "a", False)]
    sent = broker_records(spark.createDataFrame([("d", *r) for r in rows], "destination string, source_topic string, partition int, offset long, key string, value string, is_delete boolean"))
    # A retry sends the first two again; two equal records of another producer have no header.
    sent = [(r.topic, r.key, r.value, r.headers) for r in sent.collect()]
    log = [*sent[:2], *sent, ("d", "k", "x", None), ("d", "k", "x", [])]
    schema = "topic string, partition int, offset long, key string, value string, headers array<struct<key: string, value: binary>>"
    received = spark.createDataFrame([(t, 0, i, k, v, h) for i, (t, k, v, h) in enumerate(log)], schema)
    once = delivered_once(received)
    assert once.columns == received.columns
    assert sorted((r.offset, r.key, r.value) for r in once.collect()) == [(0, "k", "a"), (1, "k", None), (4, "m", "a"), (5, "k", "x"), (6, "k", "x")]
