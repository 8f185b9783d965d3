"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint holds, bit by bit, the majority vote of the 64-bit
hashes of its word shingles. Two documents are linked when their fingerprints
differ in at most ``radius`` bits, and linked documents form groups.

To find every such pair without comparing all of them, each bit position gets a
fixed vector of ``radius + 1`` bits. For each non-zero vector ``v`` there is one
table, keyed by the fingerprint bits whose vector has an odd overlap with ``v``.
At most ``radius`` differing bits span less than the whole space, so some ``v``
has an even overlap with all of them: the pair has equal keys in that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.text import LOWER, each_utf8
from docfold.session import checkpoint_root, job_folder
from docfold.sources.tables import table_path

SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> bytes:
    """The eight fingerprint bytes of one UTF-8 text; zero without words."""
    words = text.translate(LOWER).split()
    shingles = max(1, len(words) - shingle + 1)
    if not words:
        return bytes(8)
    votes = np.zeros(64, np.int64)
    for first in range(0, shingles, 1 << 16):
        part = words[first:first + (1 << 16) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(SEED)))
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return np.packbits(2 * votes > shingles).tobytes()


def fingerprint_column(text, shingle: int = 4):
    """The fingerprint of a text column as a signed 64-bit integer."""
    def batch(texts: pa.Array) -> pa.Array:
        prints = b"".join(fingerprint(t, shingle) for t in each_utf8(texts))
        return pa.array(np.frombuffer(prints, ">i8").astype(np.int64))

    return F.arrow_udf(batch, "long")(text)


def covering_masks(radius: int) -> list[int]:
    """One mask of fingerprint bits for each table, as signed 64-bit integers."""
    vectors = 2 ** (radius + 1) - 1
    masks = (sum(1 << bit for bit in range(64) if ((1 + bit % vectors) & v).bit_count() % 2)
             for v in range(1, vectors + 1))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(members: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same groups as all pairs within ``radius`` would.

    A found member leaves the set that later ones are compared with, so a group
    of close fingerprints costs little more than one pass over it.
    """
    left = members
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            centre = reached.pop()
            near = np.bitwise_count(left ^ centre) <= radius
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(found.size, centre), found
                reached.extend(found)


def bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets, from rows (table, key, fingerprint) sorted by bucket."""
    rest = np.zeros((0, 3), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(rows)]
        sizes, prints = ends - starts, rows[:, 2].copy().view(np.uint64)
        pairs = starts[sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count(a ^ b) <= radius
        found = [(a[near], b[near])]
        for i in np.flatnonzero(sizes > 2):
            found += spanning_links(prints[starts[i]:ends[i]], radius)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])

    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], 1)])
        same = (rows[:, :2] == rows[-1, :2]).all(1)
        done = len(rows) - (len(rows) if same.all() else int(np.argmin(same[::-1])))
        rest = rows[done:]
        if done:
            yield links(rows[:done])
    if len(rest):
        yield links(rest)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fingerprint``) that
    connect everything within ``radius`` bits."""
    tables = F.array(*(F.struct(F.lit(i).cast("long").alias("t"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("k"))
                       for i, mask in enumerate(covering_masks(radius))))
    return (prints.select(F.explode(tables).alias("bucket"), "fingerprint").select("bucket.*", "fingerprint")
            .repartition("t", "k").sortWithinPartitions("t", "k")
            .mapInArrow(lambda batches: bucket_links(batches, radius), "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) but the roots: (node, root), the root
    being the smallest node it is connected with.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Both
    reduce with a map-side minimum, and each result is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = smaller.unionByName(least.withColumnRenamed("least", "root")).where("node != root").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return edges
        state = now


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint`` (signed
    64-bit), ``component_id``, the smallest id in its group, and ``root``, the
    group's smallest fingerprint.

    Words are split at ASCII white space after lower-casing A-Z. A text of
    fewer words than a shingle is one shingle. Null and wordless texts share
    fingerprint zero and so form one group with whatever is near zero. A row
    without an id keeps a null ``doc_id`` and belongs to its group; repeated
    rows stay repeated. Copies meet only in a map-side minimum: the search runs
    over distinct fingerprints.
    """
    store = job_folder(docs.sparkSession, "fingerprints")
    docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"),
                fingerprint_column(F.col(text_column), shingle).alias("fingerprint")).write.parquet(store)
    prints = docs.sparkSession.read.parquet(store)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes.select("fingerprint"), radius))
    placed = (nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.select("fingerprint", "root").join(groups, "root"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "root")


def one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` (doc_id, text) with one row of each group of near-duplicates: the
    one with the smallest id, or any one if none has an id. All columns stay."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    known_id = lambda column: F.coalesce(column, F.lit(-(1 << 63))).alias("id")
    kept = (near_duplicates(docs, shingle, radius).groupBy("root").agg(first)
            .select(known_id(F.col("first.doc_id")), F.col("first.text_hash").alias("text_hash")))
    rows = docs.select(F.struct("*").alias("doc"), known_id(F.col("doc_id").cast("long")), F.xxhash64("text").alias("text_hash"))
    return rows.join(kept, ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"]).select("doc.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
