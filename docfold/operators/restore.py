"""The documents of stored collections at other times than now.

Stored entries and changes meet as in a merge: a change counts if its offset is
above the stored version. A change takes effect at the latest timestamp up to
it (see ``number_changes``). Below, a live document is a struct of its text, and
null stands for a document that is deleted or was never there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.functions.time import utc_date
from docfold.operators.history import KEYS, POSITION, number_changes


def _stored_documents(stored: DataFrame) -> DataFrame:
    return stored.select(
        F.col("index_name").alias("destination"), F.col("doc_key").alias("key"), F.col("version").alias("_version"),
        F.when(~F.col("is_deleted"), F.struct(F.col("document").alias("text"))).alias("_stored"))


def _change() -> Column:
    return F.struct(*POSITION, "is_delete", "value")


def _counts(change: Column) -> Column:
    """Whether a change is newer than the stored entry of its key."""
    return change.isNotNull() & (F.col("_version").isNull() | (change["offset"] > F.col("_version")))


def _document(change: Column) -> Column:
    return F.when(~change["is_delete"], F.struct(change["value"].alias("text")))


def restore_actions(stored: DataFrame, changes: DataFrame, moment: dt.datetime, block_size: int = 1 << 18) -> DataFrame:
    """What to do to the collections now so that they hold the documents that were
    live at ``moment`` again.

    ``stored`` has one entry per key from before the changes, and ``changes`` are
    routed changes as ``number_changes`` takes them. An action is 'upsert' with the
    text from then, or 'delete'; ``newest_version`` is what it has to replace.
    Documents that are the same then and now get none.
    """
    early = F.when(F.col("valid_from") <= F.lit(moment), _change())
    ends = number_changes(changes, {}, block_size).groupBy(*KEYS).agg(F.max(_change()).alias("_last"), F.max(early).alias("_early"))
    joined = ends.where(~F.col("_last").eqNullSafe(F.col("_early"))).join(_stored_documents(stored), KEYS, "left")
    last, before = F.col("_last"), F.col("_early")
    both = joined.where(_counts(last)).select(
        *KEYS, last["offset"].alias("newest_version"), _document(last).alias("_now"),
        F.when(_counts(before), _document(before)).otherwise(F.col("_stored")).alias("_then"))
    return both.where(~F.col("_now").eqNullSafe(F.col("_then"))).select(
        F.col("destination").alias("index_name"), F.col("key").alias("doc_key"),
        F.when(F.col("_then").isNull(), "delete").otherwise("upsert").alias("action"), "newest_version", F.col("_then.text").alias("document"))


def daily_changes(stored: DataFrame, changes: DataFrame, block_size: int = 1 << 18) -> DataFrame:
    """What the changes of each UTC day amount to: documents 'inserted', 'updated'
    or 'deleted' between the ends of the day before and of this day.

    Inputs are those of ``restore_actions``. Changes that a later one of the same
    day undoes give no row. Each key has one row per day at most before days are
    compared, so a key with very many changes is never whole in one task.
    """
    numbered = number_changes(changes, {}, block_size).withColumn("day", utc_date(F.col("valid_from")))
    # The last change of a day is the one that the next change replaces on another day, or never.
    ends = numbered.where(F.coalesce(utc_date(F.col("valid_to")) != F.col("day"), F.lit(True)))
    last = _change()
    newer = ends.join(_stored_documents(stored), KEYS, "left").where(_counts(last)).select(
        "day", *KEYS, last["offset"].alias("version"), _document(last).alias("_after"), "_stored")
    previous = F.lag(F.struct("_after")).over(Window.partitionBy(*KEYS).orderBy("day"))
    compared = newer.withColumn("_previous", previous).withColumn(
        "_before", F.when(F.col("_previous").isNull(), F.col("_stored")).otherwise(F.col("_previous._after")))
    change = F.when(F.col("_before").isNull(), "inserted").when(F.col("_after").isNull(), "deleted").otherwise("updated")
    return compared.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(
        "day", F.col("destination").alias("index_name"), F.col("key").alias("doc_key"), change.alias("change"), "version",
        F.col("_after.text").alias("document"))
