"""Field paths of JSON documents and the types of their values."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import BOOLEAN, NUMBER, OBJECT, STRING

#: In alphabetical order; a set of types is the sum of their bits 1, 2, 4 and 8.
VALUE_TYPES = [BOOLEAN, NUMBER, OBJECT, STRING]
TYPE_BITS = {bool: 1, float: 2, dict: 4, str: 8}


def path_types(document: dict) -> dict[str, int]:
    """Each path in a parsed document, at any depth, with the bits of its types.

    Elements of a list count at the list's own path. Nulls and empty lists are
    no values; an empty object is one.
    """
    found: dict[str, int] = {}
    left: list[tuple[str | None, object]] = [(None, document)]
    while left:
        path, value = left.pop()
        if isinstance(value, list):
            left += [(path, element) for element in value]
        elif value is not None:
            if path is not None:
                found[path] = found.get(path, 0) | TYPE_BITS[type(value)]
            if isinstance(value, dict):
                left += [(name if path is None else f"{path}.{name}", own) for name, own in value.items()]
    return found


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of one batch, so that few rows are shuffled."""
    for batch in batches:
        types: dict[tuple[str, str], int] = {}
        documents: dict[tuple[str, str], int] = {}
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for path, bits in path_types(json.loads(text.as_py(), parse_int=float)).items():
                types[group, path] = types.get((group, path), 0) | bits
                documents[group, path] = documents.get((group, path), 0) + 1
        groups, paths = zip(*types) if types else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups, pa.string()), pa.array(paths, pa.string()), pa.array(types.values(), pa.int32()),
             pa.array(documents.values(), pa.int64())], ["destination", "path", "bits", "documents"])


def field_mappings(documents: DataFrame) -> DataFrame:
    """Every field path per ``destination`` of documents whose ``value`` is the
    JSON text of an object: the ``types`` found there, in alphabetical order, the
    number of documents with a value there, and whether the types conflict.

    Paths are names joined by dots. A name that holds a dot is joined unchanged,
    and so may share its path with a nested field.
    """
    counted = documents.select("destination", "value").mapInArrow(
        _count_paths, "destination string, path string, bits int, documents long")
    summed = counted.groupBy("destination", "path").agg(F.bit_or("bits").alias("bits"), F.sum("documents").alias("documents"))
    types = F.array_compact(F.array(*(F.when(F.col("bits").bitwiseAND(1 << i) > 0, name) for i, name in enumerate(VALUE_TYPES))))
    return summed.select("destination", "path", types.alias("types"), "documents", (F.size(types) > 1).alias("conflict"))
