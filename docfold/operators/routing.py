"""Content-based routing: a record's topic becomes a destination named after
payload fields."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.names import DESTINATION_SEPARATOR, destination_name
from docfold.operators.checks import ROUTING_FIELDS, error_mode, inspect_records


def route_by_fields(df: DataFrame, fields: Sequence[str] = ROUTING_FIELDS,
                    sep: str = DESTINATION_SEPARATOR, on_error: str = "fail") -> DataFrame:
    """Set ``topic`` to ``<field1>$<field2>``, dots rewritten as dashes.

    Incoming tombstones are dropped. Each field must be a present, non-blank
    JSON string; the first failure is the row's ``error`` (tag mode) or raises
    (fail mode). Only the topic changes; routing twice gives the same result.
    With ``on_error='tag'`` a failed row keeps its topic. A row that arrives
    with an ``error`` already set passes through untouched.
    """
    cols = df.columns
    prior = "error" in cols
    src = df.withColumnRenamed("error", "_prior_error") if prior else df
    insp = inspect_records(src, fields=fields, sep=sep).filter(~F.col("is_tombstone"))
    if prior:
        err = F.coalesce(F.col("_prior_error"), F.col("route_error"))
        topic = F.when(F.col("_prior_error").isNull() & F.col("destination").isNotNull(),
                       F.col("destination")).otherwise(F.col("topic"))
    else:
        err = F.col("route_error")
        topic = F.coalesce(F.col("destination"), F.col("topic"))
    out = insp.select(*[topic.alias(c) if c == "topic" else F.col(c) for c in cols if c != "error"],
                      err.alias("error"))
    return error_mode(out, on_error)


def with_destination(df: DataFrame, cols: Sequence[str], sep: str = DESTINATION_SEPARATOR,
                     out: str = "topic") -> DataFrame:
    """Add a destination name built from ordinary columns of any table."""
    return df.withColumn(out, destination_name(*cols, sep=sep))
