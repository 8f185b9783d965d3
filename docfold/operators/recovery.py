"""Destinations for changes that don't name their own.

A producer that drops a routing field from an update or a delete makes it
unroutable, though earlier changes to the same document say where it lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.checks import MALFORMED_JSON, NOT_OBJECT, inspect_records
from docfold.operators.ordered import DEFAULT_BLOCK, last_known_before

SOURCE_POSITION = ["topic", "partition", "offset"]


def related_records(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """The part of ``records`` that says where the ``rejected`` ones among them belong:
    all records that have a key of a rejected one, and the rejected ones without a key.

    Few keys have rejected records, so most of a log needs no further look.
    """
    keyed = records.join(rejected.select("key").distinct(), "key", "left_semi")
    return keyed.unionByName(rejected.where(F.col("key").isNull()).select(*records.columns))


def checked_changes(records: DataFrame) -> DataFrame:
    """Each source position once, with the outcome of the record checks.

    ``unroutable`` marks payloads that lack usable routing fields, and only these
    keep their ``value``. ``flag_valid`` is false if the delete flag isn't a string.
    Tombstones are left out. ``recovered_changes`` reads the result several times,
    so write it to a table first.
    """
    checked = inspect_records(records).where(~F.col("is_tombstone"))
    unroutable = F.coalesce(~F.col("route_error").isin(MALFORMED_JSON, NOT_OBJECT), F.lit(False))
    return checked.select(
        *SOURCE_POSITION, "key", "timestamp", "destination", "error", unroutable.alias("unroutable"), F.col("flag_error").isNull().alias("flag_valid"),
        F.coalesce("is_delete", F.lit(False)).alias("is_delete"), F.when(unroutable, F.col("value")).alias("value")).distinct()


def recovered_changes(checked: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The unroutable changes with the ``destination`` of their document's latest
    routable change before them, in the same source partition.

    It is null without such a change, without a key or with an invalid delete flag.
    ``newest`` says whether no other change to the document has a higher offset,
    recovered ones included, and is null without a destination.
    """
    known = last_known_before(checked, ["topic", "partition", "key"], "offset", "destination", "_known", block_size)
    usable = F.col("key").isNotNull() & F.col("flag_valid")
    found = known.where("unroutable").withColumn("destination", F.when(usable, F.col("_known"))).drop("_known")
    document = ["destination", "key"]
    applied = checked.where(F.col("error").isNull()).select(*document, "offset").unionByName(found.select(*document, "offset"))
    newest = applied.groupBy(*document).agg(F.max("offset").alias("_newest"))
    has_destination = F.col("destination").isNotNull()
    return found.join(newest, document, "left").select(
        *SOURCE_POSITION, "key", "timestamp", "value", "error", "destination", F.when(has_destination, F.col("is_delete")).alias("is_delete"),
        F.when(has_destination, F.col("offset") >= F.col("_newest")).alias("newest"))
