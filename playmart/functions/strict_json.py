"""Strict JSON decoding with Spark's built-in parser."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# RFC 8259 number grammar: integers only, then with an optional fraction and exponent.
_INTEGER = r"\A-?(?:0|[1-9][0-9]*)\z"
_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'

_SENTINEL = "__seal__"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_blank(body: Column) -> Column:
    """Return whether ``body`` is null, empty or only whitespace."""
    return body.isNull() | ~body.rlike(r"(?U)\S")


def extract_values(body: Column, keys: Sequence[str]) -> Column:
    """Extract the values of distinct top-level ``keys`` as a struct with fields ``v0``, ``v1``, ...

    Strings are decoded, other values are serialised as JSON, and a missing key or JSON null yields
    null. Keys are case-sensitive. The struct is null unless ``body`` is exactly one JSON object.
    """
    named_schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL)]
    )
    positional_schema = StructType(
        [StructField(f"v{i}", StringType()) for i in range(len(named_schema))]
    )
    return _parse_single_object(body, named_schema).cast(positional_schema)


def may_contain_number(value: Column) -> Column:
    """Return whether an :func:`extract_values` field may hold a number reformatted by parsing."""
    return value.rlike(r'\A[-0-9"\[{]')


def extract_raw_values(body: Column, keys: Sequence[str]) -> Column:
    """Extract the values of ``keys`` as an array, preserving the original number formatting.

    Unlike :func:`extract_values`, this requires a valid ``body``. Each number is quoted and wrapped
    in markers that are stripped after parsing. The markers contain a hash of the body to avoid
    collisions with its content.
    """
    marker = concat(lit("<"), xxhash64(body).cast("string"), lit(">"))
    prefix = concat(lit('"'), marker)
    suffix = concat(marker, lit('"'))
    replacement = concat(lit("$1"), prefix, lit("$2"), suffix)
    entries = from_json(
        regexp_replace(body, _NEXT_NUMBER, replacement), "map<string, string>"
    )
    values = transform(
        array(entries), lambda parsed: array(*(parsed[key] for key in keys))
    )[0]
    return transform(
        values, lambda text: reduce(replace, (prefix, suffix, marker), text)
    )


def parse_tagged_entries(body: Column) -> Column:
    """Parse an object's top-level entries into a map for :func:`decode_key_and_type`.

    The map is null unless ``body`` is exactly one JSON object.
    """
    # Parsing drops the quotes that distinguish "1" from 1, so first prefix every string with "s".
    tagged = regexp_replace(body, _STRING_LITERAL, '"s$1"')
    return _parse_single_object(tagged, MapType(StringType(), StringType()))


def decode_key_and_type(key: Column, value: Column) -> tuple[Column, Column]:
    """Return the decoded key and JSON value type of a :func:`parse_tagged_entries` entry."""
    json_type = (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    return substr(key, lit(2)), json_type


def try_cast_value(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; numeric casts yield null unless it is a JSON number in range."""
    if data_type == "string":
        return text
    number = text.try_cast(data_type)
    if data_type == "double":
        return when(text.rlike(_NUMBER) & (F.abs(number) <= sys.float_info.max), number)
    return when(text.rlike(_INTEGER), number)


def _parse_single_object(body: Column, object_type: DataType) -> Column:
    """Parse ``body``, returning null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the body in
    an array between two sentinels forces it to consume the whole input. The sentinels contain a
    hash of the body to avoid collisions with its content.
    """
    checksum = xxhash64(body).cast("string")
    sentinel = concat(lit(f'{{"{_SENTINEL}":"'), checksum, lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    schema = (
        StructType().add("items", ArrayType(object_type)).add("corrupt", StringType())
    )

    def unwrap(envelope: Column) -> Column:
        items = envelope["items"]
        sentinels_match = (get(items, 0)[_SENTINEL] == checksum) & (
            get(items, 2)[_SENTINEL] == checksum
        )
        return when(envelope["corrupt"].isNull() & sentinels_match, get(items, 1))

    # Bind the envelope to a lambda variable so it is parsed once rather than once per reference.
    return transform(array(from_json(wrapped, schema, _JSON_OPTIONS)), unwrap)[0]
