"""Helpers for handling semi-structured JSON as Spark variants.

In a variant column, SQL null represents a missing field or malformed JSON, while JSON ``null`` is a
value of type ``null``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    expr,
    is_variant_null,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from formlake.functions.columns import evaluate_once

# Maps the prefix of a schema_of_variant result to its JSON type.
_JSON_TYPE_MAP_SQL = """map(
    'OBJ', 'object', 'ARR', 'list', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null',
    'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"""


def parse_sql(json_expr: str, data_type: str = "variant") -> str:
    """Build SQL that parses untrusted JSON as ``data_type``; null unless the input is exactly one JSON value."""
    return f"get(transform(array({_parse_with_checksum_sql(json_expr)}), pair -> {_extract_verified_sql('pair', json_expr, data_type)}), 0)"


def with_parsed(
    df: DataFrame, name: str, json_expr: str, data_type: str = "variant"
) -> DataFrame:
    """Add a parsed JSON column. Equivalent to :func:`parse_sql`, but faster because it supports codegen."""
    checksummed_df = df.withColumn(
        name, evaluate_once(expr(_parse_with_checksum_sql(json_expr)))
    )
    return checksummed_df.withColumn(
        name, evaluate_once(expr(_extract_verified_sql(name, json_expr, data_type)))
    )


def _parse_with_checksum_sql(json_expr: str) -> str:
    """Build SQL that parses ``[json, hash]`` to detect trailing content, which Spark would otherwise ignore."""
    return f"try_parse_json('[' || {json_expr} || ',' || xxhash64({json_expr}) || ']')"


def _extract_verified_sql(pair_expr: str, json_expr: str, data_type: str) -> str:
    return f"""if(try_variant_get({pair_expr}, '$[1]', 'bigint') = xxhash64({json_expr}),
        try_variant_get({pair_expr}, '$[0]', '{data_type}'), NULL)"""


def kind(value: Column) -> Column:
    """Return the JSON type of a variant: object, list, string, number, boolean or null."""
    return try_element_at(
        expr(_JSON_TYPE_MAP_SQL), substring(schema_of_variant(value), 1, 3)
    )


def get_field(value: Column, name: str) -> Column:
    """Extract an object field by its case-sensitive name."""
    return try_variant_get(value, f"$.{name}", "variant")


def array_elements(value: Column) -> Column:
    """Convert a JSON list to an array of variants; null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def string(value: Column) -> Column:
    """Decode a JSON string; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def string_elements(value: Column) -> Column:
    """Return the strings in a JSON list, preserving order and duplicates; null for any other type."""
    return array_compact(transform(array_elements(value), string))


def json_text(value: Column) -> Column:
    """Serialize a variant to compact JSON; JSON null becomes SQL null."""
    return when(~is_variant_null(value), to_json(value))
