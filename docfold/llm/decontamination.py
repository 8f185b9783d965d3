"""Find passages of test questions and answers in training documents.

All word windows of the test items go into one Aho-Corasick automaton, and each
document is scanned once. A match is mapped back to word numbers and to
character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.text import WORDS, each_utf8
from docfold.sources.tables import table_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCAN_TYPE = "n_words long, matches array<struct<item_id:long, first_word:int, last_word:int, start:int, end:int>>"
MATCHES = pa.list_(pa.struct([("item_id", pa.int64())] + [(n, pa.int32()) for n in ("first_word", "last_word", "start", "end")]))


def normalised(text: bytes) -> str:
    """Lower-cased words, each between two single spaces, one character per UTF-8 byte."""
    return f" {b' '.join(text.translate(WORDS).split()).decode('latin-1')} "


def item_windows(items: Iterator, window: int) -> dict[str, set[int]]:
    """Each window of ``window`` words (an item's whole text if shorter) and its items."""
    found: dict[str, set[int]] = {}
    for item_id, text in items:
        # At single spaces: str.split() would also cut at bytes A0 and 85 inside letters.
        words = [w for w in normalised((text or "").encode()).split(" ") if w]
        for first in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(f" {' '.join(words[first:first + window])} ", set()).add(item_id)
    return found


@lru_cache(maxsize=1)
def automaton(windows: tuple[tuple[str, tuple[int, ...]], ...]) -> ahocorasick.Automaton:
    """Built once in each worker process."""
    built = ahocorasick.Automaton()
    for text, items in windows:
        built.add_word(text, (len(text), text.count(" ") - 1, items))
    built.make_automaton()
    return built


def document_matches(found: list, line: str, text: bytes) -> list[dict]:
    """Matches of one document, overlapping windows of an item joined into one span."""
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
    firsts = np.searchsorted(spaces, [end - size + 1 for end, (size, _, _) in found])
    spans: dict[int, list[list[int]]] = {}
    for first, (_, (_, count, items)) in sorted(zip(firsts.tolist(), found), key=lambda x: x[0]):
        for item in items:
            own = spans.setdefault(item, [[first, first + count - 1]])
            if first <= own[-1][1] + 1:
                own[-1][1] = max(own[-1][1], first + count - 1)
            else:
                own.append([first, first + count - 1])
    places = [m.span() for m in WORD.finditer(text.decode())]
    return [{"item_id": item, "first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]}
            for item, own in sorted(spans.items()) for a, b in own]


def scan_column(text, windows):
    """Count of words and matches of a text column against broadcast ``windows``."""
    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = automaton(windows.value)
        for batch in texts:
            counts, matches = [], []
            for document in each_utf8(batch):
                line = normalised(document)
                found = list(search.iter(line)) if len(search) else []
                counts.append(line.count(" ") - 1 if len(line) > 2 else 0)
                matches.append(document_matches(found, line, document) if found else [])
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(matches, MATCHES)], ["n_words", "matches"])

    return F.arrow_udf(batches, SCAN_TYPE).asNondeterministic()(text)


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list]:
    """Test items in blocks of bounded text; one block, unless they are very many."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row[1]) > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def find_test_items(docs: DataFrame, items: DataFrame, window: int = 13, block_chars: int = 4_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``item_ids`` (sorted as strings), ``contaminated`` (at least one
    word in twenty is hit) and ``matches`` (item, word and character ranges).

    Columns of these names in ``docs`` are replaced. Null and wordless texts
    have no words and are clean; test items without an id or words are ignored,
    repeated ones count once. Items go to the workers in automata of at most
    about ``block_chars`` characters of item text; every further block adds a
    scan, so no item is left out.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    scans = []
    for i, block in enumerate(item_blocks(items, block_chars)):
        windows = spark.sparkContext.broadcast(tuple((text, tuple(sorted(ids))) for text, ids in sorted(item_windows(block, window).items())))
        scans.append(scan_column(F.col("text"), windows).alias(f"scan{i}"))
    scanned = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), *scans)
    names = [f"scan{i}" for i in range(len(scans))]
    matches = F.concat(*(F.col(f"{n}.matches") for n in names))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["first_word"].alias("first"), m["last_word"].alias("last"))))
    start = F.struct(F.lit(-1).alias("upto"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(spans, start, lambda s, m: F.struct(
        F.greatest(s["upto"], m["last"]).alias("upto"),
        (s["n"] + F.greatest(F.lit(0), m["last"] - F.greatest(m["first"] - 1, s["upto"]))).alias("n")))["n"]
    out = {
        "n_words": F.col("scan0.n_words"), "n_hit": covered,
        "item_ids": F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"].cast("string")))),
        "contaminated": (covered > 0) & (20 * covered >= F.col("scan0.n_words")), "matches": matches,
    }
    return scanned.select(*(F.col(f"doc.`{c}`") for c in docs.columns if c not in out), *(v.alias(k) for k, v in out.items()))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how much of it comes from the benchmark, and from which items."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_test_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
