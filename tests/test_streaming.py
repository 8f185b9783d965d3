"""Streaming jobs equal their batch versions under any file order and a restart."""

import os
import random

import pytest
from pyspark.sql import functions as F

from docfold.operators.state import routed_changes
from docfold.plans.index import live_rows, sync_collections
from docfold.sinks.store import CollectionStore
from docfold.sources.records import read_records
from docfold.sources.tables import read_table
from docfold.streaming import jobs
from docfold.streaming.positions import RANGES, add_positions, unseen_records


def _split_log(spark, sf001, root):
    """Cut the change log into three files by offset range, plus a replay file."""
    log = read_table(spark, sf001, "change_log")
    cuts = log.approxQuantile("offset", [1 / 3, 2 / 3], 0.0)
    parts = [F.col("offset") <= cuts[0], (F.col("offset") > cuts[0]) & (F.col("offset") <= cuts[1]),
             F.col("offset") > cuts[1]]
    files = []
    for i, cond in enumerate(parts):
        path = os.path.join(root, f"part{i}")
        log.filter(cond).coalesce(1).write.parquet(path)
        files.append(path)
    replay = os.path.join(root, "replay")
    log.filter(parts[1]).coalesce(1).write.parquet(replay)
    return files, replay


def _feed(spark, files, inbox):
    """Copy prepared parquet files into the watched folder."""
    os.makedirs(inbox, exist_ok=True)
    for path in files:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(inbox)


@pytest.fixture(scope="module")
def split(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("split"))
    return _split_log(spark, sf001, root)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sync_stream_equals_batch_in_reverse_order_with_restart(spark, sf001, split, tmp_path):
    files, replay = split
    inbox, folder = str(tmp_path / "inbox"), str(tmp_path / "state")
    checkpoint = f"{folder}/checkpoint"
    _feed(spark, [files[2]], inbox)
    jobs.sync_stream(read_records(spark, inbox, streaming=True, maxFilesPerTrigger=1), folder, checkpoint)
    # Stop and restart on the same checkpoint with more, older and replayed input.
    _feed(spark, [files[1], replay, files[0]], inbox)
    store = jobs.sync_stream(read_records(spark, inbox, streaming=True, maxFilesPerTrigger=1),
                             folder, checkpoint)
    batch_root = str(tmp_path / "batch")
    batch = CollectionStore(spark, f"{batch_root}/collections")
    sync_collections(spark, read_table(spark, sf001, "change_log"), batch, f"{batch_root}/quarantine")
    assert _rows(live_rows(store.read())) == _rows(live_rows(batch.read()))
    quarantined = spark.read.parquet(f"{folder}/quarantine").count()
    assert quarantined > 0


def test_store_merge_is_idempotent(spark, sf001, tmp_path):
    store = CollectionStore(spark, str(tmp_path / "store"), buckets=2)
    log = read_table(spark, sf001, "change_log")
    sync_collections(spark, log, store, str(tmp_path / "q1"))
    first = _rows(store.read())
    version = store.version()
    sync_collections(spark, log, store, str(tmp_path / "q2"))
    assert store.version() == version + 1
    assert _rows(store.read()) == first


def test_index_actions_stream_is_exactly_once_across_restart(spark, split, tmp_path):
    files, replay = split
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(spark, [files[0]], inbox)
    jobs.stream_index_actions(read_records(spark, inbox, streaming=True), out, ck)
    _feed(spark, [files[1], files[2]], inbox)
    jobs.stream_index_actions(read_records(spark, inbox, streaming=True), out, ck)
    streamed = spark.read.json(out).count()
    from docfold.operators.actions import index_actions
    from docfold.operators.state import routed_changes
    whole = spark.read.parquet(*files)
    assert streamed == index_actions(routed_changes(whole)).count()


def test_dedupe_stream_passes_each_position_once(spark, split, tmp_path):
    files, replay = split
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(spark, [files[0], files[1]], inbox)
    jobs.stream_distinct_records(read_records(spark, inbox, streaming=True, maxFilesPerTrigger=1), out, ck)
    _feed(spark, [replay, files[2]], inbox)
    jobs.stream_distinct_records(read_records(spark, inbox, streaming=True, maxFilesPerTrigger=1), out, ck)
    got = spark.read.parquet(out)
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    whole = spark.read.parquet(*files).select("topic", "partition", "offset").distinct().count()
    assert got.count() == whole


def test_positions_equal_brute_force(spark):
    rng = random.Random(8)
    ranges, seen = spark.createDataFrame([], RANGES), set()
    for _ in range(4):
        batch = [(t, p, o) for t, p, o in zip(rng.choices("ab", k=60), rng.choices([0, 1], k=60), rng.choices(range(40), k=60))]
        records = spark.createDataFrame(batch, "topic string, partition int, offset long")
        assert _rows(unseen_records(records, ranges, block=7)) == sorted(set(batch) - seen)
        seen |= set(batch)
        rows = add_positions(ranges, records, block=7).collect()
        assert sorted((r.topic, r.partition, o) for r in rows for o in range(r.first, r.last + 1)) == sorted(seen)
        assert len(rows) == sum((t, p, o - 1) not in seen for t, p, o in seen)
        ranges = spark.createDataFrame(rows, RANGES)


def test_state_does_not_grow_when_a_log_comes_again(spark, split, tmp_path):
    files, _ = split
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    sizes = []
    for _ in range(2):
        _feed(spark, files, inbox)
        jobs.stream_hourly_changes(read_records(spark, inbox, streaming=True), out, ck)
        sizes.append((jobs.read_batches(spark, out, jobs.HOURLY_SCHEMA).count(), spark.read.parquet(f"{ck}/positions/epoch={len(sizes)}").count()))
    assert sizes[0] == sizes[1]


def test_batch_write_replaces_an_unfinished_attempt(spark, tmp_path):
    path = str(tmp_path / "epoch=3")
    # An earlier attempt that died while it committed left data but no marker.
    spark.range(5).withColumnRenamed("id", "n").write.parquet(f"{path}/attempt=0")
    os.remove(f"{path}/attempt=0/_SUCCESS")
    df = spark.range(5).withColumnRenamed("id", "n")
    jobs.write_batch_once(df, path)
    jobs.write_batch_once(df, path)
    assert sorted(r.n for r in jobs.read_batches(spark, str(tmp_path), df.schema).collect()) == list(range(5))
    assert jobs.read_batches(spark, str(tmp_path / "none"), df.schema).count() == 0


@pytest.mark.parametrize("order", ["time", "reverse", "partition"])
def test_hourly_changes_lose_no_row_in_any_file_order(spark, sf001, tmp_path, order):
    log = read_table(spark, sf001, "change_log")
    cuts = log.approxQuantile("offset", [0.25, 0.5, 0.75], 0.0)
    by_offset = sum((F.col("offset") > c).cast("int") for c in cuts)
    part = F.pmod(F.col("partition"), F.lit(4)) if order == "partition" else by_offset
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for i in (range(3, -1, -1) if order == "reverse" else range(4)):
        log.where(part == i).coalesce(1).write.mode("append").parquet(inbox)
        jobs.stream_hourly_changes(read_records(spark, inbox, streaming=True), out, str(tmp_path / "ck"))
    routed = routed_changes(log, require_key=False)
    expected = routed.select("topic", "partition", "offset").distinct().count()
    assert jobs.hourly_changes(spark, out).agg(F.sum(F.col("upserts") + F.col("deletes"))).first()[0] == expected
