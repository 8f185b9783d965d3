"""Putting parsed values into the JSON text of a payload."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import OBJECT, parse_marked, string_field, whole_value
from docfold.operators.checks import PAYLOAD, add_once, with_payload


def parse_text_fields(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse top-level payload fields that hold JSON text, each text once.

    ``fields`` maps a field's name to the column for its parsed value, which is
    null unless the field is a string that is one JSON value. ``df`` comes from
    ``with_payload``.
    """
    marked = add_once(df, **{out: parse_marked(string_field(F.col(PAYLOAD), name)) for name, out in fields.items()})
    kept = [F.col(f"`{c}`") for c in marked.columns if c not in fields.values()]
    return add_once(marked.select(*kept, *(F.col(out).alias(f"{out}_marked") for out in fields.values())),
                    **{out: whole_value(F.col(f"{out}_marked")) for out in fields.values()}).drop(*(f"{out}_marked" for out in fields.values()))


def set_fields(payload: Column, values: dict[str, Column]) -> Column:
    """The JSON text of an object payload with the given top-level fields set;
    a field whose new value is SQL null stays as it was. Other fields keep their
    values; the text is written anew, so compare it as parsed JSON."""
    entries = F.try_variant_get(payload, "$", "map<string,variant>")
    replaced = F.array_compact(F.array(*(F.when(v.isNotNull(), F.lit(name)) for name, v in values.items())))
    kept = F.map_filter(entries, lambda name, _: ~F.array_contains(replaced, name))
    new = F.filter(F.array(*(F.struct(F.lit(name).alias("key"), v.alias("value")) for name, v in values.items())),
                   lambda e: e["value"].isNotNull())
    return F.to_json(F.map_concat(kept, F.map_from_entries(new)))


def expand_json_fields(df: DataFrame, fields: Sequence[str] = ("document",),
                       value_col: str = "value") -> DataFrame:
    """Replace top-level payload fields holding JSON text with the parsed value.

    Only object payloads with at least one such field are rewritten; their
    other fields keep their values (the text is re-serialized, so compare as
    parsed JSON). Tombstones stay null; malformed and non-object payloads and
    fields that are absent, null, nested already or not parsable pass
    unchanged, so a later object check still rejects them.
    """
    cols = df.columns
    had_payload = PAYLOAD in cols
    inner = {name: f"_inner{i}" for i, name in enumerate(fields)}
    staged = parse_text_fields(with_payload(df, value_col), inner)
    any_text = reduce(Column.__or__, (F.col(c).isNotNull() for c in inner.values()))
    rewritten = set_fields(F.col(PAYLOAD), {name: F.col(c) for name, c in inner.items()})
    new_value = F.when((F.col("payload_type") == OBJECT) & any_text, rewritten).otherwise(F.col(value_col))
    out = staged.select(*[new_value.alias(c) if c == value_col else F.col(c) for c in cols])
    return out if not had_payload else with_payload(out.drop(PAYLOAD), value_col)
