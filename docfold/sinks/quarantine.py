"""Quarantine: rejected records kept with their error code for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(bad: DataFrame, path: str, mode: str = "append") -> None:
    """Append rejected records, partitioned by error code, as Parquet."""
    bad.write.mode(mode).partitionBy("error").parquet(path)
