"""Search-index loader actions from routed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPSERT, DELETE = "upsert", "delete"


def index_actions(routed: DataFrame) -> DataFrame:
    """One loader action per routed record: 'delete' (no document) for soft
    deletes, else 'upsert' with the original payload text. ``index`` is the
    destination, ``id`` the record key, ``version`` the offset, so a loader
    with external versioning ignores stale actions."""
    return routed.select(
        F.when(F.col("is_delete"), F.lit(DELETE)).otherwise(F.lit(UPSERT)).alias("action"),
        F.col("destination").alias("index"),
        F.col("key").alias("id"),
        F.col("offset").alias("version"),
        F.col("partition"),
        F.when(~F.col("is_delete"), F.col("value")).alias("document"),
    )
