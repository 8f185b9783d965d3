"""Changes between two full loads of a table that has no change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CREATED, UPDATED, DELETED = "c", "u", "d"


def load_differences(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """The rows that differ between two loads with the same columns.

    ``op`` is 'c' for a row that only ``later`` has, 'd' for one that only
    ``earlier`` has, and 'u' with ``changed_columns``, in table order, for one that
    has other values. The columns hold the later row, or the earlier one of a 'd'.
    Nulls are equal to each other. ``key`` names a row; exact copies of a row count
    once. Maps can't be compared, so turn them into arrays first.
    """
    others = [c for c in later.columns if c != key]

    def side(load: DataFrame, name: str) -> DataFrame:
        return load.select(key, F.struct(*others).alias(name))

    rows = side(earlier, "_before").unionByName(side(later, "_after"), allowMissingColumns=True)
    pairs = rows.groupBy(key).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    before, after = F.col("_before"), F.col("_after")
    op = F.when(before.isNull(), CREATED).when(after.isNull(), DELETED).otherwise(UPDATED)
    changed = F.array_compact(F.array(*(F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in others)))
    return (pairs.where(~before.eqNullSafe(after))
            .select(key, op.alias("op"), F.when(op == UPDATED, changed).alias("changed_columns"), F.coalesce(after, before).alias("_row"))
            .select(key, "op", "changed_columns", "_row.*"))
