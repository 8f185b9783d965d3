"""Order-dependent operations over very large groups, split into blocks.

A window partitioned by a source partition or a record key puts the whole
group into one task; one hot key or log partition can hold a large share of
all rows. These operators cut each group into blocks of the ordering column
(``floor(order / block_size)``), work inside each block with a window, and
carry what a block needs from earlier blocks through a small per-block
table. Every task then holds at most one block.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def _blocked(df: DataFrame, order_col: str, block_size: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))


def previous_in_order(df: DataFrame, group_cols: Sequence[str], order_col: str,
                      carry_cols: Sequence[str], prefix: str = "prev_",
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``<prefix><order_col>`` and ``<prefix><c>`` for each carried column:
    the values of the row just before this one in its group, ordered by
    ``order_col`` (null for the first row). Order values must be unique
    within a group."""
    group = list(group_cols)
    packed = F.struct(F.col(order_col).alias("o"), *[F.col(c).alias(c) for c in carry_cols])
    blocked = _blocked(df, order_col, block_size).withColumn("_row", packed)
    within = Window.partitionBy(*group, "_blk").orderBy(order_col)
    rows = blocked.withColumn("_prev_in", F.lag("_row").over(within))
    last_of_block = blocked.groupBy(*group, "_blk").agg(F.max("_row").alias("_last"))
    across = Window.partitionBy(*group).orderBy("_blk")
    carried = last_of_block.select(*group, "_blk", F.lag("_last").over(across).alias("_prev_blk"))
    joined = rows.join(carried, group + ["_blk"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_blk"))
    return joined.select(
        *df.columns, prev["o"].alias(prefix + order_col),
        *[prev[c].alias(prefix + c) for c in carry_cols],
    )


def running_max_before(df: DataFrame, group_cols: Sequence[str], order_col: str,
                       value_col: str, out: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows of the same group
    with a lower ``order_col`` (null when there is none)."""
    group = list(group_cols)
    blocked = _blocked(df, order_col, block_size)
    within = (Window.partitionBy(*group, "_blk").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = blocked.withColumn("_max_in", F.max(value_col).over(within))
    block_max = blocked.groupBy(*group, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = (Window.partitionBy(*group).orderBy("_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = block_max.select(*group, "_blk", F.max("_bmax").over(earlier).alias("_max_before"))
    joined = rows.join(carried, group + ["_blk"], "left")
    return joined.select(*df.columns, F.greatest("_max_in", "_max_before").alias(out))


def last_known_before(df: DataFrame, group_cols: Sequence[str], order_col: str,
                      value_col: str, out: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: ``value_col`` of the latest row of the same group with a
    lower ``order_col`` among rows where it is not null (an as-of lookup)."""
    group = list(group_cols)
    blocked = _blocked(df, order_col, block_size)
    within = (Window.partitionBy(*group, "_blk").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = blocked.withColumn("_in", F.last(value_col, ignorenulls=True).over(within))
    # Blocks without a value stay: their rows look back to earlier blocks too.
    known = F.when(F.col(value_col).isNotNull(),
                   F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))
    block_last = blocked.groupBy(*group, "_blk").agg(F.max(known).alias("_last"))
    earlier = (Window.partitionBy(*group).orderBy("_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = block_last.select(*group, "_blk",
                                F.last("_last", ignorenulls=True).over(earlier)["v"].alias("_before"))
    joined = rows.join(carried, group + ["_blk"], "left")
    return joined.select(*df.columns, F.coalesce("_in", "_before").alias(out))
