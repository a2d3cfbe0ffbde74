"""Parse message payloads strictly, at close to the speed of a plain ``from_json``.

``from_json`` alone ignores text after the first object, can return partial results for malformed
JSON, keeps duplicate keys, and escapes emoji inside nested values. Nearly all payloads are
unaffected and are parsed once. The rest are detected and fall back to a second parse as a variant.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, when

from formlake.functions import variants
from formlake.functions.columns import evaluate_once
from formlake.schemas import STRING_MAP, to_ddl

# The message value cast to a string.
PAYLOAD_EXPR = "string(message_value)"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Trimming scans the whole string, so skip it when there is nothing to trim.
_TRIM_EXPR = r"if(endswith(text, '}'), text, trim(TRAILING ' \t\r\n' FROM text))"

# Append the payload's hash as a sentinel field. The parser only reaches it if there is no trailing content.
_APPEND_SENTINEL_EXPR = """if(endswith(text, '}'),
    string(substr(binary(text), 1, octet_length(text) - 1)) || ',"seal":' || xxhash64(message_value) || '}',
    NULL)"""

# A token of compact JSON is an optional key followed by a bracket or a complete scalar.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN_PATTERN = rf"""({_JSON_STRING_PATTERN}:)?({_JSON_STRING_PATTERN}|[\[\]{{}}]|[^\[\]{{}},"]++)"""


def with_event(messages: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add the parsed payload as an ``event`` struct, or null if it is not a JSON object.

    Supported column types are string, int, map of strings and variant.
    """
    schema = f"{to_ddl(column_types)}, seal bigint, damaged string"
    parsed_event = expr(
        "struct({})".format(", ".join(f"parsed.{name}" for name in column_types))
    )
    return (
        messages.withColumn("text", expr(PAYLOAD_EXPR))
        .withColumn("text", expr(_TRIM_EXPR))
        .withColumn("text", evaluate_once(expr(_APPEND_SENTINEL_EXPR)))
        .withColumn("parsed", from_json("text", schema, _STRICT_JSON_OPTIONS))
        .withColumn(
            "event",
            when(_is_parsed_correctly(column_types), parsed_event).otherwise(
                _resolve_event_with_variant(column_types)
            ),
        )
        .drop("text", "parsed")
    )


def _is_parsed_correctly(column_types: Mapping[str, str]) -> Column:
    """Check whether the ``from_json`` result can be stored as is, without the variant fallback."""
    string_fields = [
        f"parsed.{name}"
        for name, data_type in column_types.items()
        if data_type == "string"
    ]
    map_fields = [
        f"parsed.{name}"
        for name, data_type in column_types.items()
        if data_type == STRING_MAP
    ]
    concat_args = ", ".join(
        ["''", *string_fields, *(f"map_values({column})" for column in map_fields)]
    )
    conditions = [
        "parsed.damaged IS NULL AND parsed.seal = xxhash64(message_value)",
        rf"NOT contains(concat_ws({concat_args}), r'\uD')",
        f"""NOT contains(concat_ws({concat_args}), '{{"')""",
        *(
            f"(size({m}) < 2 OR size(array_distinct(map_keys({m}))) <=> size({m}))"
            for m in map_fields
        ),
    ]
    return expr(" AND ".join(conditions))


def _resolve_event_with_variant(column_types: Mapping[str, str]) -> Column:
    """Build the event using the variant parser to validate it and resolve types and duplicate keys."""
    string_fields = [
        name for name, data_type in column_types.items() if data_type == "string"
    ]

    def build_field_expr(name: str, data_type: str) -> str:
        value = f"members['{name}']"
        if data_type == "variant":
            return value
        if data_type == "int":
            return f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS int), NULL)"
        if data_type == "string":
            return f"texts[{string_fields.index(name)}]"
        last_parsed_value = f"try_element_at(filter(map_entries(parsed.{name}), each -> each.key = entry_key), -1).value"
        return f"""transform_values(
            try_cast({value} AS map<string, variant>), (entry_key, entry) -> {_to_text("entry", last_parsed_value)})"""

    event_expr = "struct({})".format(
        ", ".join(
            f"{build_field_expr(*column)} AS {column[0]}"
            for column in column_types.items()
        )
    )
    if string_fields:
        names = ", ".join(map(repr, string_fields))
        parsed_values = ", ".join(f"parsed.{name}" for name in string_fields)
        resolved_strings = f"zip_with(array({names}), array({parsed_values}), (name, read) -> {_to_text('members[name]', 'read')})"
        event_expr = _let("texts", resolved_strings, event_expr)
    return expr(
        _let(
            "members",
            variants.parse_sql(PAYLOAD_EXPR, "map<string, variant>"),
            f"nvl2(members, {event_expr}, NULL)",
        )
    )


def _let(name: str, value: str, body: str) -> str:
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _to_text(value: str, parsed_text: str) -> str:
    """Build SQL that converts a variant to text, leaving strings unchanged.

    Other values use the ``from_json`` text, which preserves key order. That text is deduplicated
    only if it has more tokens than the variant, which has no duplicate keys. To restore emoji, it is
    quoted as a JSON string in which only their surrogate escapes get decoded.
    """
    has_duplicate_keys = f"regexp_count({parsed_text}, r'{_JSON_TOKEN_PATTERN}') > regexp_count(to_json({value}), r'{_JSON_TOKEN_PATTERN}')"
    deduplicated = f"if({has_duplicate_keys}, {_deduplicate_json_keys(parsed_text)}, {parsed_text})"
    quoted = rf"""'"' || regexp_replace({deduplicated}, r'(\\)\\|"|\\(?!uD)', r'\\$0$1') || '"'"""
    return f"string(if(schema_of_variant({value}) = 'STRING', {value}, try_parse_json({quoted})))"


def _deduplicate_json_keys(text: str) -> str:
    """Build SQL that deduplicates keys in compact JSON, keeping each key's first position and last value.

    Tokens are pushed onto a stack. A closing bracket collapses all tokens back to the matching
    opening bracket into a single value.
    """
    inner_tokens = "reverse(slice(stack, 1, depth - 1))"
    last_value = "element_at(stack.spelling, int(array_position(stack.label, label)))"
    unique_members = f"transform(array_distinct({inner_tokens}.label), label -> label || {last_value})"
    content = f"array_join(if(step.spelling = ']', {inner_tokens}.spelling, {unique_members}), ',')"
    collapsed_token = f"struct(stack[depth - 1].label, stack[depth - 1].spelling || {content} || step.spelling AS spelling)"
    depth = "int(array_position(stack.spelling, if(step.spelling = ']', '[', '{')))"
    reduced_stack = _let(
        "depth",
        depth,
        f"array({collapsed_token}) || slice(stack, depth + 1, size(stack))",
    )
    return f"""aggregate(
        zip_with(regexp_extract_all({text}, r'{_JSON_TOKEN_PATTERN}', 1), regexp_extract_all({text}, r'{_JSON_TOKEN_PATTERN}', 2),
            (label, spelling) -> struct(label, spelling)),
        cast(array() AS array<struct<label string, spelling string>>),
        (stack, step) -> if(step.spelling IN (']', '}}'), {reduced_stack}, array(step) || stack),
        stack -> stack[0].spelling)"""
