"""Column expressions for strict, type-aware reads of JSON payload text.

Payloads stay JSON text in the ``value`` column. They are parsed once into a
Spark variant and inspected with variant paths. Spark's JSON getters coerce
numbers and booleans to strings, so every field read first checks the field's
JSON type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Java's Character.isWhitespace: tab, LF, VT, FF, CR, 0x1C-0x1F, space,
# U+1680, U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F, U+3000.
# No-break spaces (U+00A0, U+2007, U+202F) are not white space.
JAVA_BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"

# JSON type names used throughout the library.
STRING, NUMBER, BOOLEAN, NULL, OBJECT, ARRAY = (
    "string", "number", "boolean", "null", "object", "array")

# Follows a text that is parsed, to show where it ends; drawn anew in each process.
END_MARK = uuid.uuid4().hex


def parse_marked(text: Column) -> Column:
    """The text parsed as the first of two array elements, for ``whole_value``.

    Spark's variant parser stops after the first value and ignores what
    follows. The second element is a mark that no text can foresee, so it comes
    second only if the text is exactly one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def whole_value(marked: Column) -> Column:
    """The value that ``parse_marked`` found; null when the text is not one JSON value."""
    return F.when(F.try_variant_get(marked, "$[1]", "string") == END_MARK, F.try_variant_get(marked, "$[0]", "variant"))


def parse_json(text: Column) -> Column:
    """Parse JSON text to a variant; null when the text is not one JSON value."""
    return whole_value(parse_marked(text))


def _is_json_space(c: Column) -> Column:
    return c.isin(*JSON_WHITESPACE)


def first_char(text: Column) -> Column:
    """First character that is not JSON white space; trims (a copy) only
    when the text starts with white space."""
    head = F.substring(text, 1, 1)
    return F.when(_is_json_space(head), F.substring(F.ltrim(text, F.lit(JSON_WHITESPACE)), 1, 1)) \
        .otherwise(head)


def root_type(text: Column, parsed: Column) -> Column:
    """JSON type of a whole payload, read from its first non-blank character.

    Null for SQL null text; 'malformed' when the text does not parse.
    """
    first = first_char(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(first == "{", F.lit(OBJECT))
        .when(first == "[", F.lit(ARRAY))
        .when(first == '"', F.lit(STRING))
        .when(first == "n", F.lit(NULL))
        .when(first.isin("t", "f"), F.lit(BOOLEAN))
        .otherwise(F.lit(NUMBER))
    )


def json_path(*names: str) -> str:
    """A variant path for nested object fields, quoting every name."""
    parts = []
    for name in names:
        parts.append("['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def field(parsed: Column, *names: str) -> Column:
    """The variant value of a (nested) object field; SQL null when absent."""
    return F.try_variant_get(parsed, json_path(*names), "variant")


# JSON type names keyed by the head of a variant schema string.
_SCHEMA_KINDS = {"STRING": STRING, "VOID": NULL, "BOOLEAN": BOOLEAN, "OBJECT": OBJECT,
                 "ARRAY": ARRAY}


def kind_of_schema(schema: Column) -> Column:
    """JSON type from a variant schema string (null stays null): one lookup,
    so the schema is computed once however the result is used."""
    kinds = F.create_map(*[F.lit(x) for kv in _SCHEMA_KINDS.items() for x in kv])
    return F.coalesce(F.element_at(kinds, F.substring_index(schema, "<", 1)),
                      F.when(schema.isNotNull(), F.lit(NUMBER)))


def variant_type(value: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, null, object,
    array; SQL null when the value itself is SQL null (an absent field)."""
    return kind_of_schema(F.schema_of_variant(value))


def field_type(parsed: Column, *names: str) -> Column:
    """JSON type of an object field, or SQL null when it is absent."""
    return variant_type(field(parsed, *names))


def string_field(parsed: Column, *names: str) -> Column:
    """The field's text when it is a JSON string, else SQL null."""
    v = field(parsed, *names)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def integer_field(parsed: Column, *names: str) -> Column:
    """The field as a bigint when it is a JSON integer, else SQL null."""
    v = field(parsed, *names)
    schema = F.schema_of_variant(v)
    return F.when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                  F.try_variant_get(v, "$", "bigint"))


# A JSON text's strings, its other values, and its signs.
JSON_TOKEN = r'"(?:[^"\\]|\\.)*+"|[^",:\[\]{}]++|[,:\[\]{}]'
# How Spark writes a number that was spelled with an exponent or with over 38 digits.
AS_DOUBLE = r"^-?\d+(\.\d+E-?\d+|\.0)$"


def same_json(a: Column, b: Column) -> Column:
    """Whether two JSON texts that Spark wrote from variants have the same value.

    Such texts have sorted fields, no white space and plain numbers, and so
    differ only if their values do; except for numbers once spelled with an
    exponent, which are compared as numbers here.
    """
    def same_token(x: Column, y: Column) -> Column:
        as_numbers = (x.rlike(AS_DOUBLE) | y.rlike(AS_DOUBLE)) & (x.try_cast("double") == y.try_cast("double"))
        return (x == y) | F.coalesce(as_numbers, F.lit(False))

    tokens_a, tokens_b = (F.regexp_extract_all(c, F.lit(JSON_TOKEN), F.lit(0)) for c in (a, b))
    by_token = (F.size(tokens_a) == F.size(tokens_b)) & F.forall(F.zip_with(tokens_a, tokens_b, same_token), lambda same: same)
    has_double = F.concat(a, F.lit(" "), b).rlike(r"\dE|\.0(?!\d)")
    return F.when(a == b, True).when(has_double, by_token).otherwise(F.when(a.isNotNull() & b.isNotNull(), False))


def is_java_blank(text: Column) -> Column:
    """True when the text is empty or only Java white space."""
    return text.rlike(JAVA_BLANK_PATTERN)


def utf8_length(text: Column) -> Column:
    """Byte length of text encoded as UTF-8."""
    return F.octet_length(text)
