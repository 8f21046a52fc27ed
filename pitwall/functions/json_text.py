"""Parse raw JSON as VARIANT, preserving each value's type without failing the job on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    schema_of_variant,
    size,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pitwall.functions.parsing import parse_float, parse_integer


def parse_json_document(text: Column) -> Column:
    """Parse ``text`` as one JSON value, returning null if it is invalid or has trailing content.

    Spark's parser stops after the first value and ignores the rest. To force a full parse, the
    text is wrapped in a two-element array that ends with the text's hash as a sentinel.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap(items: Column) -> Column:
        is_valid = (size(items) == 2) & (get(items, 1).try_cast("bigint") == sentinel)
        return when(is_valid, get(items, 0))

    # Bind the result to a lambda variable via a one-element array so the text is parsed only once.
    return get(transform(array(wrapped.try_cast("array<variant>")), unwrap), 0)


def member(value: Column, path: str) -> Column:
    """Return the member at a case-sensitive dotted path, or null if it is absent."""
    return try_variant_get(value, f"$.{path}", "variant")


def members(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other JSON type."""
    return value.try_cast("map<string, variant>")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other JSON type."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, object, array or null."""
    type_prefix = substring(schema_of_variant(value), 1, 4)
    return (
        when(type_prefix == "STRI", "string")
        .when(type_prefix == "BOOL", "boolean")
        .when(type_prefix == "OBJE", "object")
        .when(type_prefix == "ARRA", "array")
        .when(type_prefix == "VOID", "null")
        .when(type_prefix.isNotNull(), "number")
    )


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object. Never returns null."""
    return members(value).isNotNull()


def is_missing(value: Column) -> Column:
    """Check whether the value is absent, null or the provider's null marker. Never returns null."""
    return coalesce(value.try_cast("string") == "\\N", lit(True))


def extract_json_string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def cast_json_value(value: Column, sql_type: str) -> Column:
    """Cast the value to ``sql_type``, returning null on failure. Quoted numbers are accepted."""
    text = value.try_cast("string")
    if sql_type == "string":
        return text
    if sql_type in ("float", "double"):
        return parse_float(text, sql_type)
    # 7.0 casts to the string "7", so only the variant type distinguishes it from an integer.
    is_integer_or_string = schema_of_variant(value).isin("BIGINT", "STRING")
    return when(is_integer_or_string, parse_integer(text, sql_type))
