"""Reducing a change log to the current state of every key."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.checks import OK, inspect_records

# Columns of a routed change, the common input of the collection jobs.
ROUTED_COLUMNS = ["destination", "key", "topic", "partition", "offset", "timestamp",
                  "value", "is_delete"]


def routed_changes(records: DataFrame, require_key: bool = True, strict: bool = True,
                   keep_payload: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Records that route, with their destination and delete flag.

    Incoming tombstones and rows failing a check are left out, and so are
    null keys unless ``require_key`` is false. With ``strict`` every check of
    the routing and delete chain must pass; otherwise only the routing checks
    count, a non-string delete flag is kept, and such a row is not a delete.
    """
    insp = inspect_records(records, keep_payload=keep_payload)
    if strict:
        insp = insp.filter(F.col("status") == OK)
    else:
        insp = (insp.filter(~F.col("is_tombstone") & F.col("route_error").isNull())
                .withColumn("is_delete", F.coalesce(F.col("is_delete"), F.lit(False))))
    if require_key:
        insp = insp.filter(F.col("key").isNotNull())
    cols = ROUTED_COLUMNS + list(extra) + (["_payload", "payload_type"] if keep_payload else [])
    return insp.select(*cols)


def latest_state(df: DataFrame, keys: Sequence[str] = ("destination", "key"),
                 order_by: str = "offset", deleted_col: str | None = "is_delete",
                 keep_deletes: bool = False) -> DataFrame:
    """Last write per key wins; a delete removes the key unless ``keep_deletes``.

    Implemented as ``max(struct(order, ...))`` per key: an aggregation with a
    map-side partial step, so a key holding a large share of all rows is
    reduced before the shuffle instead of landing whole in one task. Null
    keys are rejected. Rows with equal order values must be identical
    (replays); the struct comparison then picks one deterministically.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    winners = (df.filter(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False))
               .groupBy(*keys)
               .agg(F.max(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_w"))
               .select(*keys, "_w.*"))
    if deleted_col and not keep_deletes:
        winners = winners.filter(~F.col(deleted_col))
    return winners


def live_documents(records: DataFrame) -> DataFrame:
    """Every live (destination, key) after routing, soft deletes and the
    latest change per key: the winning row's offset, partition and value."""
    routed = routed_changes(records).select("destination", "key", "offset", "partition",
                                            "value", "is_delete")
    return latest_state(routed).drop("is_delete")
