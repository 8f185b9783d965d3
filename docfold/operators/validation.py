"""Record filters and predicates: tombstones, object payloads, string fields,
delete flags, and the full error tag of the routing and delete chain."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import JSON_WHITESPACE, OBJECT
from docfold.operators.checks import (
    DELETE_FLAG, ROUTING_FIELDS, error_mode, inspect_records,
)


def is_incoming_tombstone(value_col: str = "value"):
    """SQL null, or the JSON text null with optional JSON white space around it."""
    v = F.col(value_col)
    return v.isNull() | (F.btrim(v, F.lit(JSON_WHITESPACE)) == "null")


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Remove records without a value (SQL null or JSON null); all else is kept.

    This needs no JSON parse: only text that trims to ``null`` is JSON null.
    """
    return df.filter(~is_incoming_tombstone())


def require_objects(df: DataFrame, on_error: str = "tag") -> DataFrame:
    """Drop tombstones and tag payloads that are not JSON objects.

    Adds ``error``: MALFORMED_JSON, NOT_OBJECT or null.
    """
    cols = df.columns
    out = (inspect_records(df, fields=())
           .filter(~F.col("is_tombstone"))
           .select(*cols, F.col("route_error").alias("error")))
    return error_mode(out, on_error)


def require_string_fields(df: DataFrame, fields: Sequence[str] = ROUTING_FIELDS,
                          on_error: str = "tag") -> DataFrame:
    """Keep object payloads and extract required, non-blank string fields.

    Adds one column per field holding its exact, untrimmed text when every
    field passed, and ``error`` naming the first field that failed
    (``NOT_STRING:<f>`` or ``MISSING:<f>``).
    """
    cols = df.columns
    insp = inspect_records(df, fields=fields).filter(F.col("payload_type") == OBJECT)
    out = insp.select(
        *cols,
        *[F.col("field_values")[i].alias(f) for i, f in enumerate(fields)],
        F.col("route_error").alias("error"),
    )
    return error_mode(out, on_error)


def flag_deletes(df: DataFrame, flag: str = DELETE_FLAG, out: str = "is_deleted",
                 on_error: str = "tag") -> DataFrame:
    """Keep object payloads and classify each as a delete by its string flag.

    ``out`` is true only for the flag text 'true' in any letter case; false for
    other strings, JSON null or an absent flag; null with error
    ``NOT_STRING:<flag>`` for any other JSON type.
    """
    cols = df.columns
    insp = inspect_records(df, fields=(), flag=flag).filter(F.col("payload_type") == OBJECT)
    res = insp.select(*cols, F.col("is_delete").alias(out), F.col("flag_error").alias("error"))
    return error_mode(res, on_error)


def tag_errors(df: DataFrame, fields: Sequence[str] = ROUTING_FIELDS,
               flag: str = DELETE_FLAG) -> DataFrame:
    """Tag every record with the outcome of the routing and delete chain.

    Adds ``status`` ('dropped', 'error' or 'ok') and ``error`` (the first
    failed check, null unless status is 'error'). No row is removed.
    """
    cols = df.columns
    return inspect_records(df, fields=fields, flag=flag).select(*cols, "status", "error")
