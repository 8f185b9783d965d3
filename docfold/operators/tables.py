"""JSON documents as relational tables: one per destination, and one per list in it.

An object's fields are columns of the row around it. Each list, at any depth, is a
child table with a row per element. Tables are named after where they stand:
'document' for the documents themselves, '/items/~' for the elements of ``items``
and '/items/~/codes/~' for those of ``codes`` in each item. Fields and rows are
named by JSON Pointers (RFC 6901), where a ``~`` never stands alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.json import BOOLEAN, NUMBER, STRING

DOCUMENTS = "document"
#: Types of columns, the narrowest first; a value's ``fits`` has bit i if type i holds it exactly.
COLUMN_TYPES = ["boolean", "bigint", "double", "string"]
ROWS = ("destination string, list string, key string, row_path string, "
        "cells array<struct<field: string, type: string, text: string, number: double, fits: int>>")
#: Values that are turned into Arrow at once.
BATCH_CELLS = 1 << 16


class Number(str):
    """A JSON number as it was written."""


def _valid(text: str) -> str:
    """``text`` with ``?`` for halves of surrogate pairs, which UTF-8 can't hold."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def document_rows(document: object) -> dict[tuple[str, str], list[tuple[str, object]]]:
    """Fields and values of a parsed document by the list and the path of their row.

    Nulls, empty objects and empty lists are no values.
    """
    rows: dict[tuple[str, str], list[tuple[str, object]]] = {}
    left = [("", "", "", document)]
    while left:
        table, row, field, value = left.pop()
        if isinstance(value, dict):
            left += [(table, row, f"{field}/{name.replace('~', '~0').replace('/', '~1')}", own) for name, own in value.items()]
        elif isinstance(value, list):
            left += [(f"{table}{field}/~", f"{row}{field}/{i}", "", element) for i, element in enumerate(value)]
        elif value is not None:
            rows.setdefault((table, row), []).append((field, value))
    return rows


def cell(field: str, value: str | bool) -> tuple[str, str, str, float | None, int]:
    """A value with its type, its text, its nearest double and the columns it fits."""
    if isinstance(value, bool):
        return _valid(field), BOOLEAN, str(value).lower(), None, 0b1001
    if not isinstance(value, Number):
        return _valid(field), STRING, _valid(value), None, 0b1000
    number = float(value)
    is_long = len(value) < 21 and value.lstrip("-").isdigit() and -2 ** 63 <= int(value) < 2 ** 63
    is_double = Decimal(repr(number)) == Decimal(value)
    return _valid(field), NUMBER, str(value), number, 0b1000 | is_double << 2 | is_long << 1


def _to_arrow(rows: list[tuple], cells: list[tuple], ends: list[int]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 4
    fields = list(zip(*cells)) if cells else [()] * 5
    struct = pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(fields, (pa.string(), pa.string(), pa.string(), pa.float64(), pa.int32()))],
        ["field", "type", "text", "number", "fits"])
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.string()) for c in columns), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), struct)],
        ["destination", "list", "key", "row_path", "cells"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, cells, ends = [], [], [0]
    for batch in batches:
        for destination, key, text in zip(*(batch.column(i) for i in range(3))):
            document = json.loads(text.as_py(), parse_int=Number, parse_float=Number)
            for (table, row), values in document_rows(document).items():
                rows.append((destination.as_py(), _valid(table) or DOCUMENTS, key.as_py(), _valid(row)))
                cells += [cell(field, value) for field, value in values]
                ends.append(len(cells))
                if len(cells) >= BATCH_CELLS:
                    yield _to_arrow(rows, cells, ends)
                    rows, cells, ends = [], [], [0]
    yield _to_arrow(rows, cells, ends)


def _folder_name(destination: Column, table: Column) -> Column:
    return F.sha1(F.encode(F.concat_ws("\n", table, destination), "UTF-8"))


def write_document_tables(documents: DataFrame, folder: str) -> None:
    """Write the rows of all tables of ``documents`` (destination, key, and value as
    the JSON text of an object), a folder for each table, in one pass. Folders are
    called by a hash, as names of deep lists can be longer than a file system allows.

    A row names its document (``key``) and its place there (``row_path``).
    ``document_cells`` and ``document_table`` read them.
    """
    rows = documents.select("destination", "key", "value").mapInArrow(_walk, ROWS)
    rows.withColumn("table", _folder_name(F.col("destination"), F.col("list"))).hint("rebalance", "table").write.partitionBy("table").parquet(folder)


def document_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of all tables: its ``field``, ``type``, and ``text`` or ``number``."""
    cells = spark.read.schema(ROWS).parquet(folder).select("destination", "key", "row_path", F.inline("cells"))
    is_number = F.col("type") == NUMBER
    return cells.select("destination", "key", "row_path", "field", "type", F.when(~is_number, F.col("text")).alias("text"), "number")


def document_table(spark: SparkSession, folder: str, destination: str, table: str = DOCUMENTS) -> DataFrame:
    """One table, with ``key``, ``row_path`` and a column for each field.

    A column has the narrowest type that holds all its values exactly; text, if they
    are of several kinds. It is called as its field, or ``value`` for elements that
    aren't objects. Names that differ in case alone need ``spark.sql.caseSensitive``.
    """
    rows = spark.read.schema(f"{ROWS}, table string").parquet(folder).where(F.col("table") == _folder_name(F.lit(destination), F.lit(table)))
    fits = rows.select(F.inline("cells")).groupBy("field").agg(F.bit_and("fits").alias("fits")).orderBy("field").collect()
    texts = F.map_from_arrays(F.col("cells.field"), F.col("cells.text"))
    types = {r.field: next(t for i, t in enumerate(COLUMN_TYPES) if r.fits >> i & 1) for r in fits}
    return rows.select("key", "row_path", texts.alias("_texts")).select(
        "key", "row_path", *(F.try_element_at("_texts", F.lit(f)).cast(t).alias(f or "value") for f, t in types.items()))
