"""Round trips through WARC archives."""

import base64
import glob
import hashlib

from pyspark.sql import functions as F

from docfold.llm.warc import read_archives, write_archives

PAGES = [(i, f"http://site/{i}", f"<p>{i % 7 if i % 3 else i}" * 50) for i in range(60)] + [
    (100, None, None), (101, "http://a b/\r\nX: é", ""), (102, "u", "é🙂"), (5, "again", "other"), (6, "http://site/6", "<p>6" * 50), (None, "v", "é🙂"), (None, "w", "alone")]


def expected(pages, least):
    payloads = [(i, (html or "").encode()) for i, _, html in pages]
    rows = []
    for i, payload in payloads:
        first = min((j for j, other in payloads if other == payload and j is not None), default=None)
        revisit = len(payload) >= least and first is not None and i != first
        rows.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(rows, key=repr)


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, digest string")
    contents = []
    for run, (parts, least) in enumerate([(1, 0), (5, 0), (3, 100)]):
        folder = str(tmp_path / str(run))
        manifest = write_archives(pages.repartition(parts), folder, shard_bytes=2000, roll_bytes=300, least_revisit=least)
        assert manifest.count() > 5
        assert read_archives(spark, folder).select(F.spark_partition_id()).distinct().count() > 5  # archives are read side by side
        rows = read_archives(spark, folder).collect()
        assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr) == expected(PAGES, least)
        kept = {(i, (html or "").encode()) for i, _, html in PAGES}
        assert all((r.page_id, bytes(r.payload)) in kept for r in rows if r.record_type == "response")
        contents.append({f.rsplit("/", 1)[1]: open(f, "rb").read() for f in glob.glob(f"{folder}/archives/*.gz")})
    assert contents[0] == contents[1]  # the same files, however the input is split


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
