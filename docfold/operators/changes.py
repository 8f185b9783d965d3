"""Turning typed tables and relational change events into keyed records."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import is_java_blank
from docfold.functions.names import destination_name
from docfold.operators.checks import DELETE_FLAG
from docfold.operators.ordered import last_known_before

# Operations of relational change events: snapshot read, insert, update use
# the after image; delete uses the before image. Anything else is an error.
UPSERT_OPS = ("r", "c", "u")
DELETE_OP = "d"
VALID_OPS = (*UPSERT_OPS, DELETE_OP)
BAD_OP, NO_IMAGE, NO_ID, MISSING_ROUTING = "BAD_OP", "NO_IMAGE", "NO_ID", "MISSING_ROUTING"

# Offset given to snapshot records so that any later change wins.
SNAPSHOT_OFFSET = -1


def chosen_image(op: Column, before: Column, after: Column) -> Column:
    """The row image a change event applies: after for r/c/u, before for d."""
    return F.when(op.isin(*UPSERT_OPS), after).when(op == DELETE_OP, before)


def flatten_changes(df: DataFrame, op_col: str = "op", before_col: str = "before",
                    after_col: str = "after", flag: str = DELETE_FLAG,
                    image_fields: Sequence[str] | None = None) -> DataFrame:
    """Flatten (op, before, after) events into the applied row image plus a
    string delete flag ('true' for d, 'false' for r/c/u) and an ``error``:
    BAD_OP for any other op (case-sensitive), NO_IMAGE when the chosen image
    is null. Image columns are null on error; other columns pass through."""
    op, before, after = F.col(op_col), F.col(before_col), F.col(after_col)
    image = chosen_image(op, before, after)
    error = F.when(~op.isin(*UPSERT_OPS, DELETE_OP) | op.isNull(), F.lit(BAD_OP)).when(
        image.isNull(), F.lit(NO_IMAGE))
    names = image_fields or [f.name for f in df.schema[after_col].dataType.fields]
    passthrough = [c for c in df.columns if c not in (before_col, after_col)]
    staged = df.select(*passthrough, image.alias("_image"), error.alias("error"))
    ok = F.col("error").isNull()
    return staged.select(
        *passthrough,
        *[F.when(ok, F.col("_image")[n]).alias(n) for n in names],
        F.when(ok, F.when(op == DELETE_OP, F.lit("true")).otherwise(F.lit("false"))).alias(flag),
        "error",
    )


def snapshot_to_records(df: DataFrame, topic: str, key_cols: Sequence[str],
                        extra_fields: dict[str, Column] | None = None,
                        flag: str = DELETE_FLAG, offset: int = SNAPSHOT_OFFSET,
                        is_delete: str | None = None) -> DataFrame:
    """An initial load: one upsert record per row of a table.

    ``key`` is the key column as text (or a JSON object of several key
    columns), ``offset`` is -1 so any later change wins, and ``value`` is a
    JSON object of every column, nulls kept, plus ``extra_fields`` and the
    delete flag 'false'. Dates are written YYYY-MM-DD and timestamps as UTC
    ISO-8601 text with microseconds and a trailing Z.

    For a later load give its ``offset`` and, in ``is_delete``, the name of a boolean
    column that marks rows which are gone; it isn't written.
    """
    fields = []
    for f in df.schema.fields:
        if f.name == is_delete:
            continue
        c = F.col(f.name)
        t = f.dataType.typeName()
        if t == "timestamp":
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        elif t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.alias(f.name))
    for name, c in (extra_fields or {}).items():
        fields.append(c.alias(name))
    deleted = F.col(is_delete) if is_delete else F.lit(False)
    fields.append(deleted.cast("string").alias(flag))
    if len(key_cols) == 1:
        key = F.col(key_cols[0]).cast("string")
    else:
        key = F.to_json(F.struct(*[F.col(k) for k in key_cols]))
    return df.select(
        F.lit(topic).alias("topic"),
        key.alias("key"),
        F.lit(offset).cast("bigint").alias("offset"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"),
    )


def routable_image(image: Column) -> Column:
    """Both routing fields of a row image are present and not Java blank."""
    p, r = image["project_name"], image["resource_name"]
    return p.isNotNull() & r.isNotNull() & ~is_java_blank(p) & ~is_java_blank(r)


def invalid_reason(op: Column, before: Column, after: Column) -> Column:
    """Why a change event cannot be applied, or null: BAD_OP, NO_IMAGE, NO_ID,
    MISSING_ROUTING (a delete may take its routing from earlier events)."""
    image = chosen_image(op, before, after)
    return (F.when(op.isNull() | ~op.isin(*VALID_OPS), F.lit(BAD_OP))
            .when(image.isNull(), F.lit(NO_IMAGE))
            .when(image["id"].isNull(), F.lit(NO_ID))
            .when((op != DELETE_OP) & ~routable_image(image), F.lit(MISSING_ROUTING)))


def routed_row_events(events: DataFrame) -> DataFrame:
    """Applicable change events keyed by image id with their destination.

    A delete whose image lacks routing fields takes the destination of the
    same id's latest earlier routable insert, update or read. Columns: id,
    lsn, destination, is_delete, document_json, reason (null when routable).
    """
    op = F.col("op")
    image = chosen_image(op, F.col("before"), F.col("after"))
    reason = invalid_reason(op, F.col("before"), F.col("after"))
    staged = events.select("lsn", "op", image.alias("_img"), reason.alias("reason"),
                           F.col("after.document_json").alias("document_json"), "source_ts")
    own = F.when(F.col("reason").isNull() & routable_image(F.col("_img")),
                 destination_name(F.col("_img.project_name"), F.col("_img.resource_name")))
    keyed = staged.select(
        F.col("_img.id").alias("id"), "lsn", (op == DELETE_OP).alias("is_delete"), "reason",
        own.alias("_own"), F.when(op != DELETE_OP, own).alias("_upsert_dest"), "document_json",
        "source_ts",
        F.to_json(F.struct(F.col("_img.document_partition_key").alias("document_partition_key"),
                           F.col("_img.id").alias("id"))).alias("key"))
    valid = keyed.filter(F.col("reason").isNull()).distinct()
    needs = valid.filter(F.col("is_delete") & F.col("_own").isNull())
    inherited = last_known_before(valid.select("id", "lsn", "_upsert_dest"),
                                  ["id"], "lsn", "_upsert_dest", "_inherited")
    resolved = (valid.join(inherited.select("id", "lsn", "_inherited")
                           .join(needs.select("id", "lsn"), ["id", "lsn"], "left_semi"),
                           ["id", "lsn"], "left")
                .withColumn("destination", F.coalesce("_own", "_inherited"))
                .withColumn("reason", F.when(F.col("destination").isNull(), F.lit(MISSING_ROUTING))))
    return resolved.select("id", "lsn", "destination", "is_delete", "document_json", "reason",
                           "key", "source_ts")
