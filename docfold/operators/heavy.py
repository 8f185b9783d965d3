"""Heavy hitters with bounded memory: the values holding at least a given
share of all rows, with exact counts.

Each task keeps a Misra-Gries summary of at most ``k`` counters, fed one
Arrow batch at a time: the batch's value counts are added, then the
(k+1)-th largest counter is subtracted from all and non-positive ones are
dropped. A counter then undercounts its value by at most
``rows / (k + 1)``, and the summaries of all tasks add up to a summary of
the whole column with the same bound. Every value holding at least
``share`` of ``n`` rows therefore has a merged estimate of at least
``(share - error_share) * n``; as the estimates add up to at most ``n``,
no more than ``1 / (share - error_share)`` values pass that test. Those
candidates, a set of proven size, are broadcast and counted exactly over
all rows.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "value string, estimate long, rows long"


def _summarize(col: str, k: int):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            merged = counters.add(batch[col].value_counts(), fill_value=0)
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            counters = merged.astype("int64")
        out = pd.DataFrame({"value": counters.index.astype(object), "estimate": counters.to_numpy(),
                            "rows": 0})
        # One row per task carries its row count; its value is null.
        total = pd.DataFrame({"value": [None], "estimate": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)
    return fn


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01,
                  error_share: float | None = None) -> DataFrame:
    """Values of string column ``col`` (nulls ignored) holding at least
    ``share`` of its non-null rows, with their exact row counts ``rows``
    and the non-null total ``total_rows``."""
    error_share = share / 4 if error_share is None else error_share
    if not 0 < error_share < share:
        raise ValueError("error_share must lie between 0 and share")
    k = math.ceil(1 / error_share)
    values = df.select(F.col(col).cast("string").alias(col)).filter(F.col(col).isNotNull())
    summaries = values.mapInPandas(_summarize(col, k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("value").agg(F.sum("estimate").alias("estimate"),
                                            F.sum("rows").alias("rows"))
    merged = merged.persist()
    try:
        n = merged.filter(F.col("value").isNull()).select("rows").first()
        n = int(n[0]) if n and n[0] is not None else 0
        candidates = merged.filter(F.col("value").isNotNull()
                                   & (F.col("estimate") >= (share - error_share) * n)).select(
            F.col("value").alias(col)).collect()
    finally:
        merged.unpersist()
    # At most 1 / (share - error_share) candidates, so the list is small.
    keys = [r[0] for r in candidates]
    counted = (values.filter(F.col(col).isin(keys)).groupBy(col)
               .agg(F.count(F.lit(1)).alias("rows")))
    return counted.filter(F.col("rows") >= F.lit(share * n)).withColumn("total_rows", F.lit(n))
