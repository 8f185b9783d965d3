"""The collection store: merges in parts equal one merge of the whole log,
and a reopened store keeps the bucket count it was written with."""

from pyspark.sql import functions as F

from docfold.operators.state import live_documents, routed_changes
from docfold.plans.index import live_rows
from docfold.sinks.store import CollectionStore, merge_collections
from docfold.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merges_in_parts_keep_bucket_count_and_equal_whole(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "change_log")
    path = str(tmp_path / "store")
    newer = log.filter(F.col("offset") % 2 == 1)
    older = log.filter(F.col("offset") % 2 == 0)
    first = merge_collections(routed_changes(newer), path, buckets=3)
    assert first.buckets == 3
    # Reopened with another count, the store keeps its own.
    second = merge_collections(routed_changes(older), path, buckets=7)
    assert second.buckets == 3
    assert CollectionStore(spark, path).buckets == 3
    got = live_rows(second.read()).select("destination", "key", "offset", "partition", "value")
    assert _rows(got) == _rows(live_documents(log))
    # Merging a part again changes nothing.
    again = merge_collections(routed_changes(newer), path)
    assert _rows(again.read()) == _rows(second.read())


def test_resume_applies_only_records_after_stored_positions(spark, sf001, tmp_path):
    from docfold.operators.merge import changes_as_state
    from collections import Counter

    from docfold.plans.index import partition_lag, resume_from_positions

    log = read_table(spark, sf001, "change_log")
    store = CollectionStore(spark, str(tmp_path / "store"), buckets=2)
    # A first run that stopped at the median offset of every source partition.
    stops = log.groupBy("topic", "partition").agg(F.percentile_approx("offset", 0.5).alias("_stop"))
    first = log.join(stops, ["topic", "partition"]).filter(F.col("offset") <= F.col("_stop")) \
        .select(*log.columns)
    store.merge(changes_as_state(routed_changes(first)),
                positions=first.groupBy("topic", "partition").agg(F.max("offset").alias("offset")))
    lag = {(r.topic, r.partition): r for r in partition_lag(store, log).collect()}
    stop = {(r.topic, r.partition): r._stop for r in stops.collect()}
    behind = Counter((r.topic, r.partition) for r in log.select("topic", "partition", "offset").collect()
                     if r.offset > stop[(r.topic, r.partition)])
    assert {k: (v.applied_offset, v.pending_records) for k, v in lag.items()} == \
        {k: (s, behind.get(k, 0)) for k, s in stop.items()}
    resume_from_positions(store, log)
    assert all(r.pending_records == 0 for r in partition_lag(store, log).collect())
    got = live_rows(store.read()).select("destination", "key", "offset", "partition", "value")
    assert _rows(got) == _rows(live_documents(log))
    applied = {(r.topic, r.partition): r.offset for r in store.positions().collect()}
    newest = {(r.topic, r.partition): r.o for r in log.groupBy("topic", "partition")
              .agg(F.max("offset").alias("o")).collect()}
    assert applied == newest


def test_large_collections_get_more_buckets(spark, sf001, tmp_path, monkeypatch):
    import docfold.sinks.store as store_module

    monkeypatch.setattr(store_module, "TARGET_BUCKET_BYTES", 50_000)
    log = read_table(spark, sf001, "change_log")
    path = str(tmp_path / "store")
    older = log.filter(F.col("offset") % 2 == 0)
    newer = log.filter(F.col("offset") % 2 == 1)
    store = merge_collections(routed_changes(older), path, buckets=1)
    counts = {r.destination: r.n for r in routed_changes(older).groupBy("destination")
              .agg(F.count_distinct("key").alias("n")).collect()}
    biggest, smallest = max(counts, key=counts.get), min(counts, key=counts.get)
    assert store.collection_buckets(biggest) > store.collection_buckets(smallest) >= 1
    fixed = {d: store.collection_buckets(d) for d in counts}
    # Reopened and merged again, every collection keeps its count.
    again = merge_collections(routed_changes(newer), path)
    assert {d: again.collection_buckets(d) for d in counts} == fixed
    got = live_rows(again.read()).select("destination", "key", "offset", "partition", "value")
    assert _rows(got) == _rows(live_documents(log))
    written = {(r["index_name"], r["bucket"]) for r in again.manifest()}
    assert len({b for n, b in written if n == biggest}) > 1
    assert all(b < again.collection_buckets(n) for n, b in written)


def test_a_growing_collection_gets_more_buckets(spark, tmp_path, monkeypatch):
    import docfold.sinks.store as store_module

    monkeypatch.setattr(store_module, "TARGET_BUCKET_BYTES", 20_000)
    path = str(tmp_path / "store")

    def batch(first, last):  # made-up documents of two collections, the second of one document
        rows = spark.range(first, last).select(
            F.lit("large").alias("index_name"), F.col("id").cast("string").alias("doc_key"), F.col("id").alias("version"),
            F.sha2(F.col("id").cast("string"), 512).alias("document"))
        small = rows.limit(1).withColumn("index_name", F.lit("small"))
        both = rows.unionByName(small).withColumn("is_deleted", F.lit(False))
        missing = [f for f in store_module.STATE_SCHEMA.fields if f.name not in both.columns]
        return both.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])

    counts = []
    for first, last in [(0, 50), (50, 400), (400, 600), (600, 1500)]:
        store = CollectionStore(spark, path)
        store.merge(batch(first, last))
        counts.append(store.collection_buckets("large"))
    assert counts[0] == 1 and counts == sorted(counts) and counts[-1] > counts[1] > 1
    assert store.collection_buckets("small") == 1
    got = CollectionStore(spark, path).read().filter("index_name = 'large'").select("doc_key", "document")
    assert _rows(got) == _rows(batch(0, 1500).filter("index_name = 'large'").select("doc_key", "document"))
    assert len({e["bucket"] for e in store.manifest() if e["index_name"] == "large"}) == counts[-1]
    # A merge that fails leaves the counts that the stored files follow.
    monkeypatch.setattr(store, "_write", lambda *_: 1 / 0)
    try:
        store.merge(batch(1500, 9000))
    except ZeroDivisionError:
        pass
    assert store.collection_buckets("large") == counts[-1]


def test_move_deletes_leave_each_key_in_one_destination(spark, sf001):
    from docfold.plans.index import move_cleanup_deletes

    log = read_table(spark, sf001, "change_log")
    deletes = move_cleanup_deletes(spark, sf001)
    assert deletes.count() > 0
    live = live_documents(log).select("destination", "key")
    kept = live.join(deletes.select(F.col("index").alias("destination"), F.col("id").alias("key")),
                     ["destination", "key"], "left_anti")
    assert kept.groupBy("key").count().filter(F.col("count") > 1).count() == 0
    removed = live.count() - kept.count()
    assert removed == deletes.count()


def test_earlier_versions_stay_readable(spark, sf001, tmp_path):
    import pytest

    log = read_table(spark, sf001, "change_log")
    path = str(tmp_path / "store")
    older = log.filter(F.col("offset") % 2 == 0)
    first = merge_collections(routed_changes(older), path, buckets=2)
    v1, state1 = first.version(), _rows(first.read())
    second = merge_collections(routed_changes(log), path)
    assert second.version() == v1 + 1
    assert _rows(second.read(version=v1)) == state1
    assert _rows(live_rows(second.read(version=v1)).select(
        "destination", "key", "offset", "partition", "value")) == _rows(live_documents(older))
    with pytest.raises(ValueError):
        second.read(version=v1 + 5)
