"""A versioned store of document collections on plain Parquet.

Layout below the store root::

    data/<N>-<run>/coll=<id>/bucket=<b>/part-*.parquet   rows written by version N
    manifest/v=<N>/        (coll, bucket) -> data folder holding its current rows
    positions/v=<N>/       last applied offset per source partition

A merge reads only the buckets its changes touch, writes their new contents
to a fresh data folder (never over files it reads), then writes manifest
``v=<N>``; the manifest's ``_SUCCESS`` marker publishes the version. Readers
take the highest complete manifest. Untouched buckets keep pointing at older
data folders, so a merge rewrites only touched collections and buckets.
A collection that outgrows its buckets gets more of them and is rewritten whole,
at most once each time its size doubles.
Nothing is overwritten: a failed attempt leaves an unpublished folder and
the next attempt takes a higher version number. One writer per store is
assumed.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.operators.merge import STATE_COLUMNS, STATE_KEYS, STATE_SCHEMA, reduce_changes

# Target size of one bucket file.
TARGET_BUCKET_BYTES = 256 << 20

MANIFEST_SCHEMA = T.StructType([
    T.StructField("coll", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("data_dir", T.StringType()),
])
POSITION_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])


def collection_id(name: str) -> str:
    """Folder-safe id of a collection name (names may hold any character)."""
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:16]


def collection_id_col(name: Column) -> Column:
    return F.substring(F.sha1(F.encode(name, "UTF-8")), 1, 16)


class CollectionStore:
    """Keyed document state per collection, bucketed by a hash of the key."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        jvm = spark.sparkContext._jvm
        self._jpath = jvm.org.apache.hadoop.fs.Path
        self._fs = self._jpath(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())
        # A published store keeps the bucket counts it was written with: a
        # key's bucket must not change between merges.
        published = self._manifest_file(self.version())
        if published.get("buckets"):
            self.buckets = int(published["buckets"])
        # Bucket count per collection; collections not listed use ``buckets``.
        self._coll_buckets: dict[str, int] = {
            k: int(v) for k, v in published.get("collection_buckets", {}).items()}

    @classmethod
    def sized_for(cls, spark: SparkSession, root: str, *input_paths: str,
                  collections: int = 32) -> "CollectionStore":
        """A store whose bucket count keeps bucket files near
        ``TARGET_BUCKET_BYTES`` for inputs of the given total size."""
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        total = 0
        for path in input_paths:
            jp = jvm.org.apache.hadoop.fs.Path(path)
            total += jp.getFileSystem(conf).getContentSummary(jp).getLength()
        buckets = -(-total // (TARGET_BUCKET_BYTES * max(1, collections)))
        return cls(spark, root, buckets=int(max(1, buckets)))

    # ---- versions -------------------------------------------------------
    def _listed(self, kind: str, complete: bool) -> list[int]:
        base = self._jpath(f"{self.root}/{kind}")
        if not self._fs.exists(base):
            return []
        out = []
        for st in self._fs.listStatus(base):
            m = re.fullmatch(r"(?:v=)?(\d+)(?:-\w+)?", st.getPath().getName())
            if m and (not complete or self._fs.exists(self._jpath(st.getPath(), "_SUCCESS"))):
                out.append(int(m.group(1)))
        return sorted(out)

    def version(self) -> int:
        """The published version (0 for an empty store)."""
        v = self._listed("manifest", complete=True)
        return v[-1] if v else 0

    def _next_version(self) -> int:
        used = [0] + [v for k in ("manifest", "positions", "data") for v in self._listed(k, False)]
        return max(used) + 1

    def manifest(self, version: int | None = None) -> list[dict]:
        """Entries (coll, index_name, bucket, data_dir) of a published version.

        The manifest is small metadata (one entry per collection bucket), so
        it is read and written as one JSON file, without a Spark job.
        """
        v = self.version() if version is None else version
        return self._manifest_file(v).get("entries", [])

    def _manifest_file(self, version: int) -> dict:
        if version == 0:
            return {}
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(self._jpath(f"{self.root}/manifest/v={version}/manifest.json"))
        try:
            data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        return json.loads(data.decode("utf-8"))

    def _write_file(self, path: str, data: bytes) -> None:
        out = self._fs.create(self._jpath(path), False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def positions(self, version: int | None = None) -> DataFrame:
        """Last applied offset per (topic, partition) as of a version."""
        v = self.version() if version is None else version
        path = f"{self.root}/positions/v={v}"
        if v == 0 or not self._fs.exists(self._jpath(path, "_SUCCESS")):
            return self.spark.createDataFrame([], POSITION_SCHEMA)
        return self.spark.read.schema(POSITION_SCHEMA).json(path)

    # ---- reads ----------------------------------------------------------
    def _read_entries(self, entries) -> DataFrame:
        paths = [f"{self.root}/data/{r['data_dir']}/coll={r['coll']}/bucket={r['bucket']}"
                 for r in entries]
        if not paths:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(*paths)

    def read(self, live_only: bool = False, version: int | None = None) -> DataFrame:
        """The published state, or the state as of an earlier published
        ``version`` (data folders are never overwritten, so every published
        version stays readable); with ``live_only`` delete markers are hidden."""
        if version is not None and version not in self._listed("manifest", complete=True):
            raise ValueError(f"version {version} was never published")
        state = self._read_entries(self.manifest(version))
        return state.filter(~F.col("is_deleted")) if live_only else state

    # ---- writes ---------------------------------------------------------
    def collection_buckets(self, name: str) -> int:
        """The bucket count of a collection."""
        return self._coll_buckets.get(name, self.buckets)

    def _size_collections(self, reduced: DataFrame, manifest: list[dict]) -> set[str]:
        """Set the bucket counts of the collections in this batch and return the
        ids of stored ones whose count changed.

        A new collection gets at least ``buckets``, and enough for bucket files
        near ``TARGET_BUCKET_BYTES``. A stored one gets more once its files, or
        its rows in this batch, need twice the buckets it has."""
        stored: dict[str, int] = {}
        for entry in manifest:
            stored[entry["index_name"]] = stored.get(entry["index_name"], 0) + entry.get("bytes", 0)
        grown = set()
        sizes = (reduced.groupBy("index_name")
                 .agg(F.sum(F.coalesce(F.octet_length("document"), F.lit(0))
                            + F.octet_length("doc_key") + F.lit(64)).alias("bytes"))
                 .collect())
        for r in sizes:
            name = r["index_name"]
            need = -(-max(int(r["bytes"]), stored.get(name, 0)) // TARGET_BUCKET_BYTES)
            if name not in stored:
                self._coll_buckets[name] = max(self.buckets, need)
            elif need >= 2 * self.collection_buckets(name):
                self._coll_buckets[name] = need
                grown.add(collection_id(name))
        return grown

    def _bucketed(self, state: DataFrame) -> DataFrame:
        count = F.lit(self.buckets)
        if self._coll_buckets:
            counts = F.create_map(*[F.lit(x) for kv in sorted(self._coll_buckets.items()) for x in kv])
            count = F.coalesce(F.try_element_at(counts, F.col("index_name")), count)
        bucket = F.pmod(F.xxhash64("doc_key"), count).cast("int")
        return state.withColumn("coll", collection_id_col(F.col("index_name"))).withColumn(
            "bucket", bucket)

    def _write(self, state: DataFrame, data_dir: str) -> dict[tuple[str, int], int]:
        """Write the rows and return the size of each bucket written."""
        path = f"{self.root}/data/{data_dir}"
        (state.repartition("coll", "bucket")
         .select(*STATE_COLUMNS, "coll", "bucket")
         .sortWithinPartitions("coll", "bucket")
         .write.partitionBy("coll", "bucket").parquet(path))
        written: dict[tuple[str, int], int] = {}
        for st in self._fs.globStatus(self._jpath(f"{path}/coll=*/bucket=*/part-*")) or []:
            folder = st.getPath().getParent()
            b = int(folder.getName().split("=", 1)[1])
            c = folder.getParent().getName().split("=", 1)[1]
            written[(c, b)] = written.get((c, b), 0) + st.getLen()
        return written

    def _publish(self, version: int, manifest_rows: list[dict], positions: DataFrame | None):
        if positions is not None:
            positions.coalesce(1).write.json(f"{self.root}/positions/v={version}")
        rows = sorted(manifest_rows, key=lambda r: (r["coll"], r["bucket"]))
        folder = f"{self.root}/manifest/v={version}"
        body = {"buckets": self.buckets, "collection_buckets": self._coll_buckets, "entries": rows}
        self._write_file(f"{folder}/manifest.json", json.dumps(body).encode("utf-8"))
        self._write_file(f"{folder}/_SUCCESS", b"")

    def _replace(self, new_rows: DataFrame, touched: dict, kept: list[dict],
                 positions: DataFrame | None) -> int:
        """Write ``new_rows``, the rows of the touched buckets, and publish a
        version of them and the ``kept`` manifest entries."""
        version = self._next_version()
        data_dir = f"{version}-{uuid.uuid4().hex[:8]}"
        written = self._write(new_rows, data_dir) if touched else {}
        names = {c: name for (c, _), name in touched.items()}
        rows = kept + [{"coll": c, "index_name": names[c], "bucket": b, "data_dir": data_dir, "bytes": size}
                       for (c, b), size in written.items()]
        self._publish(version, rows, positions)
        return version

    def _touched(self, bucketed: DataFrame) -> dict:
        return {(r["coll"], r["bucket"]): r["index_name"]
                for r in bucketed.select("coll", "bucket", "index_name").distinct().collect()}

    def load(self, state: DataFrame) -> int:
        """Publish ``state`` (one row per key wins) as the whole content."""
        reduced = reduce_changes(state.select(*STATE_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
        published = dict(self._coll_buckets)
        try:
            self._size_collections(reduced, [])
            rows = self._bucketed(reduced)
            return self._replace(rows, self._touched(rows), [], None)
        except BaseException:
            self._coll_buckets = published  # the stored files still follow these
            raise
        finally:
            reduced.unpersist()

    def merge(self, changes: DataFrame, positions: DataFrame | None = None) -> int:
        """Merge candidate state rows (see ``merge_state``) as a new version.

        ``positions`` (topic, partition, offset) records how far each source
        partition has been applied; it is merged with the stored positions by
        taking the greater offset.
        """
        # The reduced batch (one row per key) is used twice: to find the
        # touched buckets and to merge. Keep it rather than recompute it.
        reduced = reduce_changes(changes.select(*STATE_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
        published = dict(self._coll_buckets)
        try:
            grown = self._size_collections(reduced, self.manifest())
            return self._merge_reduced(self._bucketed(reduced), grown, positions)
        except BaseException:
            self._coll_buckets = published  # the stored files still follow these
            raise
        finally:
            reduced.unpersist()

    def _merge_reduced(self, batch: DataFrame, grown: set[str], positions: DataFrame | None) -> int:
        touched = self._touched(batch)
        hit, kept = [], []
        for entry in self.manifest():
            rewritten = entry["coll"] in grown or (entry["coll"], entry["bucket"]) in touched
            (hit if rewritten else kept).append(entry)
        if positions is not None:
            positions = (self.positions().unionByName(positions.select("topic", "partition", "offset"))
                         .groupBy("topic", "partition").agg(F.max("offset").alias("offset")))
        elif self.version() > 0:
            positions = self.positions()
        stored = self._bucketed(self._read_entries(hit))
        return self._replace(self._merged(stored, batch), touched, kept, positions)

    @staticmethod
    def _merged(stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Per key, the stored entry or the batch entry with the higher version
        (stored wins ties). One shuffle, on (coll, bucket): the aggregation
        and the bucketed write both use that partitioning."""
        rest = [c for c in STATE_COLUMNS if c not in STATE_KEYS and c != "version"]
        cand = (stored.withColumn("_stored", F.lit(True))
                .unionByName(batch.withColumn("_stored", F.lit(False))))
        return (cand.repartition("coll", "bucket")
                .groupBy("coll", "bucket", *STATE_KEYS)
                .agg(F.max(F.struct("version", "_stored", *rest)).alias("_w"))
                .select("coll", "bucket", *STATE_KEYS, "_w.version", *[f"_w.{c}" for c in rest]))

    def rewrite(self, keep: Column) -> int:
        """Drop rows for which ``keep`` is false; only buckets losing rows are
        rewritten."""
        old_manifest = self.manifest()
        state = self._bucketed(self._read_entries(old_manifest))
        touched = self._touched(state.filter(~keep))
        hit = [r for r in old_manifest if (r["coll"], r["bucket"]) in touched]
        others = [r for r in old_manifest if (r["coll"], r["bucket"]) not in touched]
        # A condition that is null removes nothing, in any bucket.
        left = self._bucketed(self._read_entries(hit)).filter(F.coalesce(keep, F.lit(True)))
        positions = self.positions() if self.version() > 0 else None
        return self._replace(left, touched, others, positions)


def merge_collections(routed: DataFrame, path: str, positions: DataFrame | None = None,
                      buckets: int = 1) -> CollectionStore:
    """Merge routed changes (destination, key, offset, partition, value,
    is_delete, timestamp) into the collection store at ``path`` and publish
    a new version. Per key the highest offset wins and deletes stay as
    markers, so merging the same changes again changes nothing. A new store
    gives each collection at least ``buckets`` buckets, and more as it grows;
    an existing one keeps its own least count."""
    from docfold.operators.merge import changes_as_state

    spark = routed.sparkSession
    store = CollectionStore(spark, path, buckets=buckets)
    store.merge(changes_as_state(routed), positions=positions)
    return store
