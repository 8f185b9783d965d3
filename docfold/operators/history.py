"""The history of each document: its versions, and what each one changed.

A document that holds a third of all changes is never in one task. Its changes
are cut into blocks of offsets; what a block needs to know of others (how many
versions came before, the latest time so far, the next change) is worked out on
one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.functions.json import same_json

KEYS = ["destination", "key"]
POSITION = ["offset", "topic", "partition"]


def number_changes(changes: DataFrame, counts: dict[str, Column], block_size: int = 1 << 18) -> DataFrame:
    """Order the changes of each (destination, key) and say when each was in force.

    ``changes`` has the columns of routed changes; keys aren't null, and copies
    of a position count once. Added are, for each of ``counts``, how many
    changes up to and including this one fulfil it; ``valid_from``, the latest
    timestamp up to this change, so that a late timestamp never turns time back;
    and ``valid_to``, the ``valid_from`` of the next change, null if none follows.

    ``changes`` is read twice, so it should come from a table. A task holds the
    changes to one key within ``block_size`` offsets.
    """
    block = KEYS + ["_block"]
    within = Window.partitionBy(*block).orderBy(*POSITION)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.struct(*POSITION)
    change = F.struct(*POSITION, F.col("timestamp").alias("at"))

    def first_copies(df: DataFrame) -> DataFrame:
        cut = df.withColumn("_block", F.floor(F.col("offset") / block_size))
        return cut.withColumn("_copy_of", F.lag(position).over(within)).where(~F.col("_copy_of").eqNullSafe(position)).drop("_copy_of")

    flags = {f"_is_{name}": condition.cast("long") for name, condition in counts.items()}
    slim = changes.select(*KEYS, *POSITION, "timestamp", *(c.alias(n) for n, c in flags.items()))
    blocks = first_copies(slim).groupBy(*block).agg(
        *(F.sum(n).alias(n) for n in flags), F.max("timestamp").alias("_latest"), F.min(change).alias("_first"))
    across = Window.partitionBy(*KEYS).orderBy("_block")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        *block, *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in flags),
        F.max("_latest").over(earlier).alias("_latest_before"), F.lead("_first").over(across).alias("_next_block"))

    rows = first_copies(changes).select(
        "*", *(F.sum(c).over(so_far).alias(n) for n, c in flags.items()),
        F.max("timestamp").over(so_far).alias("_latest"), F.lead(change).over(within).alias("_next"))
    valid_from, following = F.greatest("_latest", "_latest_before"), F.coalesce("_next", "_next_block")
    return rows.join(carried, block).select(
        *changes.columns, *((F.col(f"_is_{n}") + F.col(f"_is_{n}_before")).alias(n) for n in counts),
        valid_from.alias("valid_from"),
        F.when(following.isNotNull(), F.greatest(valid_from, following["at"])).alias("valid_to"))


def document_versions(changes: DataFrame, block_size: int = 1 << 18) -> DataFrame:
    """Every version of every document: its ``version_number`` from 1, which goes
    on after a delete, and the time span in which it was valid, the end excluded.

    A delete gives no row; it ends the version before it. See ``number_changes``
    for what ``changes`` must be.
    """
    return number_changes(changes, {"version_number": ~F.col("is_delete")}, block_size).where(~F.col("is_delete"))


def with_previous(df: DataFrame, number: str, columns: list[str], block_rows: int = 1 << 14) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` of the row one before by ``number``
    in the same (destination, key); null for the first. ``number`` counts the rows
    of a key from 1 without gaps.

    Keys are cut into blocks of ``block_rows`` rows. The last row of a full block
    is also sent to the next block, so one shuffle does.
    """
    own = F.floor((F.col(number) - 1) / block_rows)
    blocks = F.when(F.col(number) % block_rows == 0, F.array(own, own + 1)).otherwise(F.array(own))
    within = Window.partitionBy(*KEYS, "_block").orderBy(number)
    return (df.withColumn("_block", F.explode(blocks))
            .withColumn("previous", F.lag(F.struct(*columns)).over(within))
            .where(F.col("_block") == own).drop("_block"))


def field_changes(changes: DataFrame, block_size: int = 1 << 18, block_rows: int = 1 << 14) -> DataFrame:
    """The fields that each version of a document added, removed or altered.

    ``changes`` are routed changes with ``content``, a map from field name to the
    value as JSON text; null if a change has no content. Each content is compared
    with the latest one before it, unless the document was deleted in between.
    Values that are the same JSON don't differ, however they are written.
    """
    is_content = ~F.col("is_delete") & F.col("content").isNotNull()
    numbered = number_changes(changes, {
        "version_number": ~F.col("is_delete"), "_deletes": F.col("is_delete"), "_contents": is_content}, block_size)
    contents = numbered.where(is_content).select(*KEYS, "version_number", "valid_from", "content", "_deletes", "_contents")
    pairs = with_previous(contents, "_contents", ["_deletes", "content"], block_rows).where(
        F.col("previous._deletes") == F.col("_deletes"))
    names = F.array_union(F.map_keys("content"), F.map_keys("previous.content"))
    values = F.transform(names, lambda name: F.struct(
        name.alias("field"), F.try_element_at("previous.content", name).alias("old_value"), F.try_element_at("content", name).alias("new_value")))
    differing = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    fields = pairs.select(*KEYS, "version_number", F.col("valid_from").alias("changed_at"), F.inline(differing))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("altered")
    return (fields.where(F.coalesce(~same_json(F.col("old_value"), F.col("new_value")), F.lit(True)))
            .select(*KEYS, "version_number", "field", change.alias("change"), "changed_at", "old_value", "new_value"))
