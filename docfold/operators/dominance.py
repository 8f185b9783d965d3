"""Exact dominance counts: for each row, how many rows come later in one
order and are strictly smaller in a value.

Counting such pairs directly would emit up to n^2 pairs. Instead the rows
are cut two ways, into ranges of the value (``q``) and blocks of the order
(``b``), each about ``group_rows`` rows, and the count of row i splits into
three disjoint parts that together cover every later, smaller row j:

* A: same value range, counted inside each range;
* B: same order block, smaller value range, counted inside each block;
* C: later block and smaller value range, counted on the table of occupied
  (block, range) cells with their row counts. Cells are counted the same way:
  neighbouring ranges and blocks are joined, level by level, until the cells
  that are left fit one group.

Each part uses the same vectorized merge count on one group of bounded
size (``applyInPandas``); no pair of rows is ever materialized.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.session import checkpoint_root


def later_smaller(rank: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """For rows in order, the (weighted) number of later rows whose rank is
    strictly smaller. Bottom-up merge counting, O(m log^2 m), vectorized
    per level: at each level every row of a left run counts the rows of the
    paired right run with a smaller rank."""
    m = len(rank)
    out = np.zeros(m, dtype=np.int64)
    if m < 2:
        return out
    rank = rank.astype(np.int64)
    w = np.ones(m, dtype=np.int64) if weights is None else weights.astype(np.int64)
    pos = np.arange(m, dtype=np.int64)
    span = np.int64(rank.max() + 1)
    s = 1
    while s < m:
        pair = pos // (2 * s)
        right = ((pos // s) & 1).astype(bool)
        left = ~right
        key_r = pair[right] * span + rank[right]
        order = np.argsort(key_r, kind="stable")
        key_sorted = key_r[order]
        cum = np.concatenate(([0], np.cumsum(w[right][order])))
        pl = pair[left]
        hi = np.searchsorted(key_sorted, pl * span + rank[left], side="left")
        lo = np.searchsorted(key_sorted, pl * span, side="left")
        out[left] += cum[hi] - cum[lo]
        s *= 2
    return out


def _dense_rank(values: pd.Series) -> np.ndarray:
    return np.unique(values.to_numpy(), return_inverse=True)[1]


def _count_in_group(order_col: str, value_col: str, out: str):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col, kind="stable")
        counts = later_smaller(_dense_rank(pdf[value_col]))
        return pd.DataFrame({order_col: pdf[order_col].to_numpy(), out: counts})
    return fn


def _count_cells(range_col: str):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_b", "_q"], kind="stable")
        counts = later_smaller(pdf[range_col].to_numpy(), pdf["_w"].to_numpy())
        return pd.DataFrame({"_b": pdf["_b"].to_numpy(), "_q": pdf["_q"].to_numpy(), "_c": counts})
    return fn


def _cell_counts(cells: DataFrame, ranges: int, group_rows: int) -> DataFrame:
    """For each cell (``_b``, ``_q``), the rows ``_w`` in cells of a later block
    and a smaller range; both numbers are below ``ranges``. No group holds more
    than ``group_rows`` cells, or twice ``ranges`` if that is more."""
    result = "_b int, _q int, _c long"
    if ranges * ranges <= group_rows:
        return cells.groupBy(F.lit(0).alias("_all")).applyInPandas(_count_cells("_q"), result)
    joined = max(2, group_rows // ranges)
    cells = cells.withColumn("_bb", F.floor(F.col("_b") / joined).cast("int")) \
        .withColumn("_qq", F.floor(F.col("_q") / joined).cast("int"))
    near = cells.groupBy("_qq").applyInPandas(_count_cells("_q"), result)
    beside = cells.groupBy("_bb").applyInPandas(_count_cells("_qq"), result)
    wider = _cell_counts(cells.groupBy(F.col("_bb").alias("_b"), F.col("_qq").alias("_q")).agg(F.sum("_w").alias("_w")),
                         -(-ranges // joined), group_rows)
    far = cells.select("_b", "_q", "_bb", "_qq").join(
        wider.select(F.col("_b").alias("_bb"), F.col("_q").alias("_qq"), "_c"), ["_bb", "_qq"]).select("_b", "_q", "_c")
    return near.unionByName(beside).unionByName(far).groupBy("_b", "_q").agg(F.sum("_c").alias("_c"))


def _ranges(df: DataFrame, col: str, out: str, groups: int) -> tuple[DataFrame, list[int]]:
    """Bucket a numeric column into about ``groups`` ranges of equal row
    count. Every cut value also gets a range of its own, so a value held by
    a large share of all rows (which the quantiles always hit) never shares
    a range with other values. Returns the bucketed rows and the indices of
    those single-value ranges."""
    as_double = df.withColumn("_x", F.col(col).cast("double"))
    if groups <= 1:
        return as_double.withColumn(out, F.lit(0.0)).drop("_x"), []
    cuts = set(as_double.approxQuantile("_x", [i / groups for i in range(1, groups)], 0.5 / groups))
    ends = {math.nextafter(c, math.inf) for c in cuts}
    splits = [float("-inf")] + sorted(cuts | ends) + [float("inf")]
    single = [i for i in range(1, len(splits) - 1)
              if splits[i] in cuts and splits[i + 1] == math.nextafter(splits[i], math.inf)]
    bucketed = Bucketizer(splits=splits, inputCol="_x", outputCol=out).transform(as_double).drop("_x")
    return bucketed, single


def dominance_counts(df: DataFrame, order_col: str, value_col: str, out: str,
                     group_rows: int = 1 << 20) -> DataFrame:
    """Add ``out``: the number of rows with a greater ``order_col`` and a
    strictly smaller ``value_col``. ``order_col`` must be unique and both
    columns non-null and numeric (or timestamps, compared as microseconds)."""
    vtype = df.schema[value_col].dataType
    val = F.unix_micros(F.col(value_col)) if isinstance(vtype, T.TimestampType) else F.col(value_col)
    # The two columns are read by a count, two quantile passes and three
    # grouped passes: save them once below the shared checkpoint folder,
    # which also cuts the lineage a lost executor would have to replay.
    checkpoint_root(df.sparkSession)
    base = df.select(F.col(order_col).alias("_o"), val.alias("_v")).checkpoint()
    n = base.count()
    groups = max(1, -(-n // group_rows))
    by_value, single = _ranges(base, "_v", "_q", groups)
    cut, _ = _ranges(by_value, "_o", "_b", groups)
    cut = cut.select("_o", "_v", F.col("_q").cast("int").alias("_q"), F.col("_b").cast("int").alias("_b"))

    # Rows of a single-value range are never strictly smaller than each
    # other: part A is zero there, and such a range is never sent to a task
    # as one group, however many rows hold the value.
    part_a = cut.filter(~F.col("_q").isin(single)).groupBy("_q").applyInPandas(
        _count_in_group("_o", "_v", "_a"), "_o long, _a long")
    part_b = cut.groupBy("_b").applyInPandas(
        _count_in_group("_o", "_q", "_bc"), "_o long, _bc long")
    cells = cut.groupBy("_b", "_q").agg(F.count(F.lit(1)).alias("_w"))
    # Every cut value has a range of its own beside those between the cuts.
    part_c = _cell_counts(cells, 2 * groups, group_rows)

    counted = (cut.join(part_a, "_o", "left").join(part_b, "_o").join(part_c, ["_b", "_q"])
               .select("_o", (F.coalesce(F.col("_a"), F.lit(0)) + F.col("_bc") + F.col("_c")).alias(out)))
    return df.join(counted.withColumnRenamed("_o", order_col), order_col)
