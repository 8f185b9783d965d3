"""Restores, daily exports, recovered changes and differences between loads,
against plain Python over small logs. All payloads are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from docfold.operators.loads import load_differences
from docfold.operators.merge import STATE_SCHEMA
from docfold.operators.recovery import checked_changes, recovered_changes
from docfold.operators.restore import daily_changes, restore_actions
from docfold.operators.state import latest_state, routed_changes
from docfold.plans import recovery
from docfold.plans.roster import roster_changes
from docfold.sinks.store import CollectionStore
from docfold.sources.records import RECORD_SCHEMA

START = dt.datetime(2026, 3, 1)


def log_of(spark, rows):
    """Records from (topic, partition, offset, key, value, hours after the start)."""
    return spark.createDataFrame([(t, p, o, k, v, START + dt.timedelta(hours=h), 0, None) for t, p, o, k, v, h in rows], RECORD_SCHEMA)


@pytest.fixture(scope="module")
def history(spark):
    """Changes with late timestamps and copies, and stored entries that are older, newer, deleted or never changed."""
    rng = random.Random(11)
    rows = [("t", 0, o, rng.choice(["hot", "hot", "a", "b", "c", "d"]),
             json.dumps({"projectname": "p", "resourcename": "r", "__deleted": rng.choice(["false", "false", "TRUE"]), "n": rng.randint(0, 2)}),
             o + rng.choice([0, 0, -30, 20])) for o in range(120)]
    stored = {"hot": (5, False, "old"), "a": (60, True, None), "b": (500, False, "newest"), "c": (3, False, None), "other": (1, False, "kept")}
    state = spark.createDataFrame([("p$r", k, v, 0, gone, text, START) for k, (v, gone, text) in stored.items()], STATE_SCHEMA)
    return rows, stored, routed_changes(log_of(spark, rows + rows[::7])), state


def live_at(rows, stored, hours):
    """Texts of the documents that are live once all changes up to ``hours`` took effect."""
    state, latest = dict(stored), {}
    for _, _, offset, key, value, hour in rows:
        latest[key] = max(hour, latest.get(key, hour))
        if latest[key] <= hours and offset > state.get(key, (-1,))[0]:
            gone = json.loads(value)["__deleted"] == "TRUE"
            state[key] = (offset, gone, None if gone else value)
    return {key: text for key, (_, gone, text) in state.items() if not gone}, {key: entry[0] for key, entry in state.items()}


@pytest.mark.parametrize("block", [4, 1 << 18])
@pytest.mark.parametrize("hours", [-40, 0, 50, 100, 200])
def test_restore(history, block, hours):
    rows, stored, changes, state = history
    now, versions = live_at(rows, stored, 10 ** 6)
    then, _ = live_at(rows, stored, hours)
    moment = (START + dt.timedelta(hours=hours)).replace(tzinfo=dt.timezone.utc)
    got = {r.doc_key: (r.action, r.newest_version, r.document) for r in restore_actions(state, changes, moment, block).collect()}
    assert got == {k: ("upsert" if k in then else "delete", versions[k], then.get(k)) for k in {*now, *then}
                   if (k in now, now.get(k)) != (k in then, then.get(k))}
    assert got or hours == 200


@pytest.mark.parametrize("block", [4, 1 << 18])
def test_daily_changes(history, block):
    rows, stored, changes, state = history
    expected, before = set(), live_at(rows, stored, -10 ** 6)[0]
    for day in range(-2, 8):
        after, versions = live_at(rows, stored, 24 * (day + 1) - 1)
        for key in {*before, *after}:
            if (key in before, before.get(key)) != (key in after, after.get(key)):
                change = "inserted" if key not in before else "updated" if key in after else "deleted"
                expected.add((START.date() + dt.timedelta(days=day), key, change, versions[key], after.get(key)))
        before = after
    got = [(r.day, r.doc_key, r.change, r.version, r.document) for r in daily_changes(state, changes, block).collect()]
    assert len(got) == len(expected) > 10 and set(got) == expected


def test_daily_changes_pick_the_last_change_without_grouping_texts(history):
    _, _, changes, state = history
    plan = daily_changes(state, changes)._jdf.queryExecution().sparkPlan().toString().splitlines()
    groupings = [line for line in plan if "Aggregate(" in line]
    assert groupings and not [line for line in groupings if "value#" in line]


@pytest.mark.parametrize("block", [2, 1 << 20])
def test_recovered_changes(spark, block):
    def value(project="p", resource="r", **more):
        return json.dumps({k: v for k, v in {"projectname": project, "resourcename": resource, **more}.items() if v is not ...})

    rows = [
        ("t", 0, 1, "k", value(...)),                        # nothing before it
        ("t", 0, 2, "k", value("a.b")),
        ("t", 0, 3, "k", value(...)),
        ("t", 0, 4, "k", value(7, "other", __deleted="True")),  # its own valid field doesn't count
        ("t", 1, 9, "k", value(...)),                        # another partition
        ("t", 0, 5, "k", value("q", __deleted=True)),        # a bad flag, but a valid destination
        ("t", 0, 8, "k", value(resource=" ")),
        ("t", 0, 9, "k", value(..., __deleted=1)),
        ("t", 0, 10, "k", "[]"), ("t", 0, 11, "k", "{"), ("t", 0, 12, "k", None),
        ("t", 0, 13, None, value()), ("t", 0, 14, None, value(...)),
        ("t", 0, 20, "m", value()), ("t", 0, 21, "m", value(None)), ("t", 0, 22, "m", value())]
    log = log_of(spark, [(*r, 0) for r in rows + rows[::2]])
    got = {(r.partition, r.offset): (r.error, r.destination, r.is_delete, r.newest) for r in recovered_changes(checked_changes(log), block).collect()}
    none = (None,) * 3
    assert got == {
        (0, 1): ("MISSING:projectname", *none), (0, 3): ("MISSING:projectname", "a-b$r", False, False),
        (0, 4): ("NOT_STRING:projectname", "a-b$r", True, True), (1, 9): ("MISSING:projectname", *none),
        (0, 8): ("MISSING:resourcename", "q$r", False, True), (0, 9): ("MISSING:projectname", *none),
        (0, 14): ("MISSING:projectname", *none), (0, 21): ("MISSING:projectname", "p$r", False, False)}


def test_recovery_looks_only_into_keys_with_rejected_records(spark, tmp_path, monkeypatch):
    def value(n, project="p", **more):
        return json.dumps({"projectname": project, "resourcename": "r", "n": n, **more})

    fine = [("t", 0, o, "busy", value(o)) for o in range(100, 130)]
    rows = [("t", 0, 1, "k", value(1)), ("t", 0, 2, "k", value(2, None)), ("t", 1, 3, "k", value(3, None)), ("t", 0, 4, "gone", value(4)),
            ("t", 0, 5, "gone", value(5, None, __deleted="true")), ("t", 0, 6, None, value(6, None)), ("t", 0, 7, None, value(7)),
            ("t", 0, 8, "bad", "{"), ("t", 0, 9, "none", None), ("t", 0, 10, "flag", value(10, __deleted=1))]
    log_of(spark, [(*r, 0) for r in fine + rows + rows]).write.parquet(str(tmp_path / "change_log.parquet"))
    tables, save = {}, recovery.saved
    monkeypatch.setattr(recovery, "saved", lambda df, name: tables.setdefault(name, save(df, name)))
    monkeypatch.setattr(recovery, "job_folder", lambda spark, name: str(tmp_path / name))
    got = {(r.partition, r.offset): (r.destination, r.is_delete, r.newest) for r in recovery.recover_unroutable_changes(spark, str(tmp_path)).collect()}
    assert got == {(0, 2): ("p$r", False, True), (1, 3): (None,) * 3, (0, 5): ("p$r", True, True), (0, 6): (None,) * 3}
    assert {r.key for r in tables["checked"].collect()} == {"k", "gone", "bad", "flag", None}

    merged = CollectionStore(spark, str(tmp_path / "recovery" / "collections")).read()
    assert {(r.doc_key, r.version, r.document) for r in merged.collect()} == {("busy", 129, value(129)), ("k", 2, value(2, None)), ("gone", 5, None)}
    quarantined = spark.read.parquet(str(tmp_path / "recovery" / "quarantine"))
    assert sorted((r.offset, r.error) for r in quarantined.collect()) == sorted(2 * [
        (3, "MISSING:projectname"), (6, "MISSING:projectname"), (8, "MALFORMED_JSON"), (10, "NOT_STRING:__deleted")])


def test_load_differences(spark):
    schema = "name string, id long, n int, tags array<string>"
    earlier = [("a", 1, 1, []), ("b", 2, None, None), ("c", 3, 3, ["x"]), ("d", 4, None, ["x"]), ("e", 5, 5, []), ("e", 5, 5, [])]
    later = [("a", 1, 1, []), ("b", 2, None, None), ("C", 3, 3, ["y"]), ("d", 4, 0, ["x"]), (None, 6, None, None), (None, 6, None, None)]
    frames = [spark.createDataFrame(rows, schema) for rows in (earlier, later)]
    assert sorted(map(tuple, load_differences(*frames, "id").collect())) == [
        (3, "u", ["name", "tags"], "C", 3, ["y"]), (4, "u", ["n"], "d", 0, ["x"]), (5, "d", None, "e", 5, []), (6, "c", None, None, None, None)]
    assert load_differences(frames[0], frames[0], "id").count() == 0
    assert load_differences(frames[0].limit(0), frames[1], "id").where("op = 'c'").count() == 5


def test_roster_records_bring_the_collection_up_to_date(spark, tmp_path):
    schema = "student_usi long, first_name string"
    loads = [[], [(1, "Ann"), (2, "Bo"), (3, None)], [(2, "Bob"), (3, None), (4, "Di")]]
    frames = [spark.createDataFrame(rows, schema) for rows in loads]
    for i in (1, 2):
        roster_changes(frames[i - 1], frames[i], str(tmp_path / str(i)), offset=i)
    records = spark.read.parquet(str(tmp_path / "1")).unionByName(spark.read.parquet(str(tmp_path / "2")))
    log = records.withColumns({"partition": F.lit(0), "timestamp": F.lit(START)})
    live = {int(r.key): json.loads(r.value)["first_name"] for r in latest_state(routed_changes(log)).collect()}
    assert live == dict(loads[-1])
