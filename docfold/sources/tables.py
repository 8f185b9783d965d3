"""Loading named tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.sources.records import RECORD_SCHEMA, spread_rows


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; record logs get the fixed record schema."""
    reader = spark.read
    if name == "change_log":
        reader = reader.schema(RECORD_SCHEMA)
    return spread_rows(reader.parquet(table_path(tables_dir, name)))
