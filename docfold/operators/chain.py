"""Ordered chains of record transforms."""

from __future__ import annotations

from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.checks import DELETE_FLAG, ROUTING_FIELDS, error_mode, inspect_records

Step = Callable[[DataFrame], DataFrame]


def apply_chain(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply each ``DataFrame -> DataFrame`` step in order."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def route_and_tombstone(df: DataFrame, fields=ROUTING_FIELDS, flag: str = DELETE_FLAG,
                        on_error: str = "tag") -> DataFrame:
    """Routing followed by soft-delete tombstoning, fused into one parse.

    Equal to ``apply_chain(df, [route_by_fields, deletes_to_tombstones])``:
    tombstones made by the delete step are kept; incoming ones are dropped.
    Adds ``error`` (first failed check of the whole chain).
    """
    cols = df.columns
    insp = inspect_records(df, fields=fields, flag=flag).filter(~F.col("is_tombstone"))
    ok = F.col("error").isNull()
    topic = F.coalesce(F.col("destination"), F.col("topic"))
    value = F.when(ok & F.col("is_delete"), F.lit(None).cast("string")).otherwise(F.col("value"))
    out = insp.select(
        *[topic.alias(c) if c == "topic" else value.alias(c) if c == "value" else F.col(c)
          for c in cols],
        "error",
    )
    return error_mode(out, on_error)
