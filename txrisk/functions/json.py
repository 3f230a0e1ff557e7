"""Helpers for parsing numbers from untrusted JSON and writing standards-compliant JSON."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from txrisk.functions.arrays import let

NUMBER_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
# Spark also parses these tokens as infinity, but only Infinity and -Infinity are accepted here.
INFINITY_ALIAS_PATTERN = r"INF|\+Infinity"


def _unquoted_token_pattern(token_pattern: str) -> str:
    """Build a regex for the next unquoted ``token_pattern``; group 1 is the preceding text."""
    return rf'\G((?:{STRING_PATTERN}|(?!{token_pattern})[^"])*+)(?:{token_pattern})'


def extract_object_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the given top-level fields as an array of strings, with null for missing fields.

    Return null unless ``text`` is exactly one well-formed JSON object. Spark's parser ignores
    trailing content, so the text is wrapped in a JSON array with a random sentinel that must parse
    as the second element. Spark also returns the same string for true and "true", so boolean
    literals are replaced with 1 and 0 before parsing.
    """
    sentinel_key = secrets.token_hex(16)
    normalized_json = text
    for token, number in {"true": 1, "false": 0}.items():
        normalized_json = F.regexp_replace(
            normalized_json, _unquoted_token_pattern(token), f"$1 {number} "
        )
    wrapped_json = F.concat(
        F.lit("["), normalized_json, F.lit(f',{{"{sentinel_key}":1}}]')
    )
    fields_ddl = ", ".join(f"`{name}` string" for name in [*field_names, sentinel_key])

    def select_fields(parsed: Column) -> Column:
        payload = F.get(parsed, 0)
        sentinel = F.get(parsed, 1)[sentinel_key]
        is_object = (F.size(parsed) == 2) & payload.isNotNull() & sentinel.isNotNull()
        return F.when(is_object, F.array(*(payload[name] for name in field_names)))

    field_values = let(
        F.from_json(wrapped_json, f"array<struct<{fields_ddl}>>", STRICT_JSON_OPTIONS),
        select_fields,
    )
    return F.when(
        ~text.rlike(_unquoted_token_pattern(INFINITY_ALIAS_PATTERN)), field_values
    )


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid or not finite."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def nullify_nested_non_finite(value: Column, data_type: DataType) -> Column:
    """Apply :func:`finite_or_null` recursively to ``value``, preserving array positions."""
    match data_type:
        case DoubleType() | FloatType():
            return finite_or_null(value)
        case ArrayType(elementType=inner_type):
            return F.transform(
                value, lambda element: nullify_nested_non_finite(element, inner_type)
            )
        case MapType(valueType=inner_type):
            return F.transform_values(
                value,
                lambda _, map_value: nullify_nested_non_finite(map_value, inner_type),
            )
        case StructType(fields=fields):
            field_cols = [
                nullify_nested_non_finite(value[f.name], f.dataType).alias(f.name)
                for f in fields
            ]
            return F.when(value.isNotNull(), F.struct(*field_cols))
        case _:
            return value
