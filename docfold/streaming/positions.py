"""Which source positions a stream has seen, kept as ranges of offsets.

A log delivers its offsets nearly without gaps, so a few ranges per source
partition say what was read, however long the log is. State grows with gaps, not
with records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOURCE = ["topic", "partition"]
RANGES = "topic string, partition int, first long, last long"
#: Offsets that meet in one task.
BLOCK = 1 << 20


def _joined(ranges: DataFrame, group: list[str]) -> DataFrame:
    """Ranges of each group, those that touch or overlap made one."""
    order = Window.partitionBy(*group).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("_apart", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    numbered = apart.withColumn("_range", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*group, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def add_positions(seen: DataFrame, records: DataFrame, block: int = BLOCK) -> DataFrame:
    """The ranges ``seen``, with the positions of ``records``."""
    single = records.select(*SOURCE, F.floor(F.col("offset") / block).alias("_block"), F.col("offset").alias("first"), F.col("offset").alias("last"))
    return _joined(_joined(single, [*SOURCE, "_block"]).drop("_block").unionByName(seen), SOURCE)


def unseen_records(records: DataFrame, seen: DataFrame, block: int = BLOCK) -> DataFrame:
    """One record of each position that no range of ``seen`` holds."""
    cut = F.floor(F.col("offset") / block)
    own = records.withColumn("_block", cut).withColumn("_last", F.lit(None).cast("long"))
    blocks = F.sequence(F.floor(F.col("first") / block), F.floor(F.col("last") / block))
    ranges = (seen.select(*SOURCE, "first", F.col("last").alias("_last"), F.explode(blocks).alias("_block"))
              .join(own.select(*SOURCE, "_block").distinct(), [*SOURCE, "_block"], "left_semi")
              .withColumn("offset", F.greatest(F.col("first"), F.col("_block") * block)).drop("first"))
    order = Window.partitionBy(*SOURCE, "_block").orderBy("offset", F.col("_last").desc_nulls_last())
    reached = F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (own.unionByName(ranges, allowMissingColumns=True)
            .withColumn("_reached", reached).withColumn("_before", F.lag("offset").over(order))
            .where(F.col("_last").isNull() & F.coalesce(F.col("_reached") < F.col("offset"), F.lit(True)) & ~F.col("_before").eqNullSafe(F.col("offset")))
            .select(*records.columns))
