"""Web pages as WARC archives: sharded, deterministic and safe to retry.

Pages are range-sorted by id into shards of about equal size, whatever number of
tasks writes them. A writer rolls to a new file by compressed size and gives
files temporary names. Only the files of successful tasks, listed in a manifest,
get their final names, and readers open only what the published manifest lists.
Of pages with equal payloads the one with the smallest id is stored in full; the
others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.session import job_folder
from docfold.sources.tables import table_path

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, written string, records long, bytes long"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
CELLS_PER_SHARD = 8


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, local or an object store."""
    path = path.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri("file:///" + path[5:].lstrip("/") if path.startswith("file:") else path)


def record_id(page_id: int | None, digest: str, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{copy}')}>"


def make_record(page: dict, copy: int, date: str) -> bytes:
    """One compressed record with fresh headers and digests."""
    payload = page["payload"]
    digest = base64.b32encode(page["digest"]).decode()
    revisit = page["is_revisit"]
    block = HTTP % len(payload) + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page["page_id"], digest, copy), "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="".join(map(chr, range(0x21, 0x7F)))) if page["url"] is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "WARC-Profile": REVISIT if revisit else None, "WARC-Refers-To": record_id(page["refers_to"], digest, 0) if revisit else None,
        "X-Page-ID": page["page_id"], "X-Refers-To-Page-ID": page["refers_to"] if revisit else None, "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_shards(batches: Iterator[pa.RecordBatch], folder: str, roll_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    """Write rows sorted by shard and page; yield a manifest row for each file.

    A revisit's note comes before its page, so no page waits for a join."""
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    attempt, out, files = uuid.uuid4().hex, None, []
    shard = number = copy = 0
    noted = last = None
    for batch in batches:
        for page in batch.to_pylist():
            key = page["page_id"], page["digest"]
            if page["payload"] is None:
                noted = key, page["refers_to"]
                continue
            page["is_revisit"], page["refers_to"] = noted is not None and noted[0] == key, noted[1] if noted else None
            copy, last = (copy + 1 if key == last else 0), key
            if out is None or page["shard"] != shard or files[-1][3] >= roll_bytes:
                if out is not None:
                    out.close()
                number = number + 1 if out is not None and page["shard"] == shard else 0
                shard = page["shard"]
                name = f"{shard:06d}-{number:04d}.warc.gz"
                files.append([name, f"{attempt}-{name}", 0, 0])
                out = store.open_output_stream(f"{root}/{files[-1][1]}", compression=None)
            record = make_record(page, copy, date)
            out.write(record)
            files[-1][2] += 1
            files[-1][3] += len(record)
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], ["file", "written", "records", "bytes"])


def give_final_names(batches: Iterator[pa.RecordBatch], written: str, final: str) -> Iterator[pa.RecordBatch]:
    """Move the listed files; a second attempt finds them moved and goes on."""
    store, source = open_store(written)
    target = open_store(final)[1]
    store.create_dir(target, recursive=True)
    for batch in batches:
        for file in batch.to_pylist():
            if store.get_file_info(f"{source}/{file['written']}").type != fs.FileType.NotFound:
                store.move(f"{source}/{file['written']}", f"{target}/{file['file']}")
        yield batch


def sharded(pages: DataFrame, facts: DataFrame, shard_bytes: int) -> DataFrame:
    """``pages`` with their ``shard``, dealt out by it: cells of the id range, cut by the bytes
    before them. A cell larger than a shard is split by digest, so that an id
    with very many pages is too."""
    low, high, total = facts.agg(F.min("page_id"), F.max("page_id"), F.sum("bytes")).first()
    cells = CELLS_PER_SHARD * (int(total or 0) // shard_bytes + 1)
    width = max(1, ((high or 0) - (low or 0)) // cells + 1)
    cell = F.coalesce(F.floor((F.col("page_id") - (low or 0)) / width), F.lit(-1)).cast("long").alias("cell")
    sizes = facts.groupBy(cell).agg(F.sum("bytes").alias("size"))
    before = F.sum("size").over(Window.orderBy("cell")) - F.col("size")  # at most about 8 rows for each shard
    sizes = sizes.select("cell", "size", before.alias("before"))
    part = F.when(F.col("size") > shard_bytes, F.conv(F.substring(F.hex("digest"), 1, 4), 16, 10).cast("double") / 65536).otherwise(0.0)
    shard = F.floor((F.col("before") + part * F.col("size")) / shard_bytes).cast("long")
    rows = pages.withColumn("cell", cell).join(F.broadcast(sizes), "cell").withColumn("shard", shard).drop("cell", "size", "before")
    return rows.repartition(int(total or 0) // shard_bytes + 1, "shard")  # a number, so that small tasks aren't joined


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 128 << 20, roll_bytes: int = 64 << 20, least_revisit: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``, which must be new;
    returns the manifest.

    The payload is the html in UTF-8, nothing if null. Pages whose payload is
    shorter than ``least_revisit`` bytes are all stored. Repeated rows are all
    written; rows that share the id of the stored page are stored too. A page
    without an id refers to the smallest id with its payload, or is stored if
    there is none.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    facts = pages.select("page_id", "digest", F.octet_length("payload").cast("long").alias("bytes"))
    stored = facts.where(F.col("bytes") >= least_revisit).groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    notes = facts.select("page_id", "digest").join(stored, "digest").where("not page_id <=> refers_to").distinct()
    rows = sharded(pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes, allowMissingColumns=True), facts, shard_bytes)
    written = f"{folder}/attempts"
    (rows.sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull(), "url")
     .mapInArrow(lambda b: write_shards(b, written, roll_bytes, date), MANIFEST).write.parquet(f"{folder}/written"))
    (spark.read.schema(MANIFEST).parquet(f"{folder}/written").mapInArrow(lambda b: give_final_names(b, written, f"{folder}/archives"), MANIFEST)
     .write.parquet(f"{folder}/manifest"))
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_file(stream: io.BufferedIOBase, payloads: bool) -> Iterator[dict]:
    """The records of one archive; a payload that doesn't match its digest is an error."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while archive.readline():
            headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(archive.readline, b"\r\n"))
            block = archive.read(int(headers["Content-Length"]))
            archive.read(4)
            payload = block[block.index(b"\r\n\r\n") + 4:]
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            stored = headers["WARC-Type"] == "response"
            if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            number = lambda name: int(headers[name]) if name in headers else None
            yield {"page_id": number("X-Page-ID"), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"], "payload_digest": digest,
                   "payload_bytes": len(payload) if stored else number("X-Payload-Length"), "refers_to": number("X-Refers-To-Page-ID"),
                   "payload": payload if stored and payloads else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all published archives below ``folder``, one row each;
    ``payload`` is null for revisits and without ``payloads``."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(f"{folder}/archives")
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for row in read_file(stream, payloads):
                        rows.append(row)
                        size += len(row["payload"] or b"") + 200
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, RECORD)  # a task for each archive


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and report their records as read back."""
    folder = job_folder(spark, "warc")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
