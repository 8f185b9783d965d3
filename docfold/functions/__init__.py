"""Column-level building blocks: strict JSON reads, blank tests, names."""

from docfold.functions.json import (
    ARRAY, BOOLEAN, NULL, NUMBER, OBJECT, STRING, field, field_type, integer_field,
    is_java_blank, json_path, parse_json, root_type, string_field, utf8_length, variant_type,
)
from docfold.functions.names import destination_name, name_fragment

__all__ = [
    "ARRAY", "BOOLEAN", "NULL", "NUMBER", "OBJECT", "STRING", "destination_name", "field",
    "field_type", "integer_field", "is_java_blank", "json_path", "name_fragment", "parse_json",
    "root_type", "string_field", "utf8_length", "variant_type",
]
