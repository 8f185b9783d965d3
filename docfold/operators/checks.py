"""One-parse inspection of record payloads: the checks every operator shares.

Each payload is parsed once into a hidden variant column. A generator
(``explode`` of a one-element array) holds the parse, so Catalyst cannot copy
the parse into every predicate that is pushed below the projection.

The checks, in the order they are applied, and the error codes they give:

* MALFORMED_JSON       value is not null but is not one JSON value
* NOT_OBJECT           the payload is valid JSON but not an object
* NOT_STRING:<field>   a required field is present, not null, not a string
* MISSING:<field>      a required field is absent, null, empty or Java blank
* NOT_STRING:<flag>    the delete flag is present, not null, not a string

Values that are SQL null or the JSON text ``null`` are incoming tombstones.
They are not errors; the routing and delete operators drop them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import (
    ARRAY, BOOLEAN, NULL, NUMBER, OBJECT, STRING, field, first_char, is_java_blank, json_path,
    kind_of_schema, parse_marked, whole_value,
)
from docfold.functions.names import destination_name

# Payload fields that name a record's destination, in the order they are
# checked, and the payload field that marks a soft delete.
ROUTING_FIELDS = ("projectname", "resourcename")
DELETE_FLAG = "__deleted"
# The only flag text that means delete, compared ignoring letter case.
DELETE_FLAG_TRUE = "true"

MALFORMED_JSON = "MALFORMED_JSON"
NOT_OBJECT = "NOT_OBJECT"


def not_string(name: str) -> str:
    return f"NOT_STRING:{name}"


def missing(name: str) -> str:
    return f"MISSING:{name}"


# Status of a record after the whole routing and delete chain.
DROPPED, ERROR, OK = "dropped", "error", "ok"

PAYLOAD = "_payload"


def add_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Append columns computed once per row.

    The columns are produced by a generator over a one-element array, which
    Catalyst treats as a barrier: predicates on them are not pushed below it,
    so expensive expressions (parsing, variant lookups) are never copied into
    filters and evaluated twice.
    """
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))


def with_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed payload (hidden variant column ``_payload``) and its
    JSON type (``payload_type``), parsing each value once.

    An object that repeats a field is valid JSON and its last value counts.
    Spark rejects it unless the session allows repeated fields, so that is set
    on the session of ``df``.
    """
    if PAYLOAD in df.columns:
        return df
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(value_col)
    # Two steps, since a generator computes a repeated expression each time.
    parsed = df.select("*", F.explode(F.array(parse_marked(text))).alias(PAYLOAD))
    parsed = parsed.withColumn(PAYLOAD, F.explode(F.array(whole_value(F.col(PAYLOAD)))))
    first = first_char(text)
    kind = (
        F.when(text.isNull(), F.lit(None))
        .when(F.col(PAYLOAD).isNull(), F.lit("malformed"))
        .when(first == "{", F.lit(OBJECT))
        .when(first == "[", F.lit(ARRAY))
        .when(first == '"', F.lit(STRING))
        .when(first == "n", F.lit(NULL))
        .when(first.isin("t", "f"), F.lit(BOOLEAN))
        .otherwise(F.lit(NUMBER))
    )
    return parsed.withColumn("payload_type", kind)


def with_fields(df: DataFrame, names: Sequence[str], prefix: str) -> DataFrame:
    """Add ``<prefix><i>_t`` (JSON type, null when absent) and ``<prefix><i>_s``
    (text when a JSON string) for each top-level payload field, one variant
    lookup per field."""
    p = F.col(PAYLOAD)
    staged = add_once(df, **{
        f"{prefix}{i}_{part}": expr
        for i, n in enumerate(names)
        for part, expr in (("schema", F.schema_of_variant(field(p, n))),
                           ("text", F.try_variant_get(p, json_path(n), "string")))
    })
    out = staged
    for i in range(len(names)):
        schema = F.col(f"{prefix}{i}_schema")
        out = out.withColumn(f"{prefix}{i}_t", kind_of_schema(schema)).withColumn(
            f"{prefix}{i}_s", F.when(schema == "STRING", F.col(f"{prefix}{i}_text")))
    return out.drop(*[f"{prefix}{i}_{part}" for i in range(len(names)) for part in ("schema", "text")])


def inspect_records(df: DataFrame, fields: Sequence[str] = ROUTING_FIELDS,
                    flag: str = DELETE_FLAG, sep: str = "$",
                    keep_payload: bool = False) -> DataFrame:
    """Add the outcome of every check to each record.

    Added columns:

    * ``payload_type``: JSON type of the payload, 'malformed', or null for SQL null
    * ``is_tombstone``: value is SQL null or JSON null
    * ``route_error``: first failed routing check (structure, then fields in order)
    * ``flag_error``: first failed delete-flag check (structure, then flag type)
    * ``error``: first failed check of routing followed by the delete flag
    * ``status``: 'dropped' for incoming tombstones, 'error', or 'ok'
    * ``destination``: the routed name when routing succeeded, else null
    * ``field_values``: the checked string of each routing field (null on error)
    * ``is_delete``: whether the flag means delete; null when the flag is invalid

    With ``keep_payload`` the parsed variant stays in column ``_payload`` so
    callers can read more fields without parsing again.
    """
    names = list(fields)
    staged = with_fields(with_payload(df), names + [flag], "_f")
    ftypes = [F.col(f"_f{i}_t") for i in range(len(names))]
    fstrs = [F.col(f"_f{i}_s") for i in range(len(names))]
    flag_t, flag_s = F.col(f"_f{len(names)}_t"), F.col(f"_f{len(names)}_s")

    k = F.col("payload_type")
    tomb = F.col("value").isNull() | (k == NULL)
    structural = F.when(k == "malformed", F.lit(MALFORMED_JSON)).when(k != OBJECT, F.lit(NOT_OBJECT))
    route = structural
    for n, t, s in zip(names, ftypes, fstrs):
        route = route.when(t.isNotNull() & ~t.isin(STRING, NULL), F.lit(not_string(n)))
        route = route.when(t.isNull() | (t == NULL) | is_java_blank(s), F.lit(missing(n)))
    flag_err = structural.when(flag_t.isNotNull() & ~flag_t.isin(STRING, NULL),
                               F.lit(not_string(flag)))

    out = (staged
           .withColumn("is_tombstone", tomb)
           .withColumn("route_error", F.when(~tomb, route))
           .withColumn("flag_error", F.when(~tomb, flag_err)))
    ok_route = F.col("route_error").isNull() & ~F.col("is_tombstone")
    ok_flag = F.col("flag_error").isNull() & ~F.col("is_tombstone")
    out = (out
           .withColumn("error", F.coalesce(F.col("route_error"), F.col("flag_error")))
           .withColumn("destination", F.when(ok_route, destination_name(*fstrs, sep=sep)))
           .withColumn("field_values", F.when(ok_route, F.array(*fstrs)))
           .withColumn("is_delete", F.when(ok_flag, is_delete_text(flag_s)))
           .withColumn("status", F.when(F.col("is_tombstone"), F.lit(DROPPED))
                       .when(F.col("error").isNotNull(), F.lit(ERROR))
                       .otherwise(F.lit(OK))))
    internal = [f"_f{i}_{part}" for i in range(len(names) + 1) for part in ("t", "s")]
    if not keep_payload:
        internal.append(PAYLOAD)
    return out.drop(*internal)


def fail_on_error(df: DataFrame, error_col: str = "error") -> DataFrame:
    """Raise at the first row whose error column is set, naming its position.

    The check sits in a filter, not a projection, so it cannot be pruned
    away when the error column is not used downstream.
    """
    message = F.concat(
        F.lit("record "), F.coalesce(F.col("topic"), F.lit("?")), F.lit("/"),
        F.coalesce(F.col("partition").cast("string"), F.lit("?")), F.lit("@"),
        F.coalesce(F.col("offset").cast("string"), F.lit("?")), F.lit(" rejected: "),
        F.col(error_col),
    )
    keep = F.when(F.col(error_col).isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return df.filter(keep.cast("boolean")).drop(error_col)


def split_errors(df: DataFrame, error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """Split tagged records into (good, bad); bad rows keep their error code."""
    good = df.filter(F.col(error_col).isNull()).drop(error_col)
    bad = df.filter(F.col(error_col).isNotNull())
    return good, bad


def error_mode(df: DataFrame, on_error: str, error_col: str = "error") -> DataFrame:
    if on_error == "tag":
        return df
    if on_error == "fail":
        return fail_on_error(df, error_col)
    raise ValueError(f"on_error must be 'tag' or 'fail', not {on_error!r}")


def is_delete_text(text: Column) -> Column:
    """True when flag text means delete: 'true' in any letter case, untrimmed."""
    return F.coalesce(F.lower(text) == DELETE_FLAG_TRUE, F.lit(False))
