"""Soft deletes: a flagged record becomes a tombstone (same key, null value)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.checks import DELETE_FLAG, error_mode, inspect_records


def deletes_to_tombstones(df: DataFrame, flag: str = DELETE_FLAG,
                          on_error: str = "fail") -> DataFrame:
    """Null the value of records whose flag is the string 'true' (any case).

    Incoming tombstones are dropped, so this must run after routing: run
    before it, routing would drop the tombstones made here. Non-delete rows
    pass unchanged, flag included. A non-object payload or a non-string flag
    is an ``error``; a row that already carries an error passes untouched.
    """
    cols = df.columns
    prior = "error" in cols
    src = df.withColumnRenamed("error", "_prior_error") if prior else df
    insp = inspect_records(src, fields=(), flag=flag).filter(~F.col("is_tombstone"))
    err = F.coalesce(F.col("_prior_error"), F.col("flag_error")) if prior else F.col("flag_error")
    untouched = F.col("_prior_error").isNotNull() if prior else F.lit(False)
    value = F.when(~untouched & F.coalesce(F.col("is_delete"), F.lit(False)),
                   F.lit(None).cast("string")).otherwise(F.col("value"))
    out = insp.select(*[value.alias(c) if c == "value" else F.col(c) for c in cols if c != "error"],
                      err.alias("error"))
    return error_mode(out, on_error)
