"""Column expressions for interpreting response answers and question options."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    regexp_like,
    to_json,
    transform,
    try_parse_json,
    when,
)

from formlake.functions import variants
from formlake.functions.columns import let

MIN_RATING = 1
MAX_RATING = 5


def is_valid_rating() -> Column:
    """Check whether ``answer_numeric`` is within the rating scale. A cleared rating arrives as 0."""
    return expr(f"answer_numeric BETWEEN {MIN_RATING} AND {MAX_RATING}")


def has_content(text: Column | str) -> Column:
    """Check whether a string contains anything other than ASCII whitespace; false for null."""
    return coalesce(regexp_like(text, lit(r"\S")), lit(False))


def json_member(json_column: str, name: str) -> Column:
    """Extract a field from a JSON string column as a variant."""
    return variants.get_field(try_parse_json(json_column), name)


def json_answer() -> Column:
    """Extract the boolean or list wrapped in a stored ``answer_json`` as a variant."""
    return json_member("answer_json", "value")


def selected_options() -> Column:
    """Return the distinct strings in a stored multi-select answer, or null if it is not a list."""
    return array_distinct(variants.string_elements(json_answer()))


def _has_scalar_answer() -> Column:
    return isnotnull("answer_numeric") | has_content("answer_text")


def is_answered() -> Column:
    """Check whether a stored response has an answer. ``false`` and 0 count; blanks and empty lists don't."""
    answer_json = to_json(coalesce(json_answer(), try_parse_json("answer_json")))
    return _has_scalar_answer() | coalesce(
        ~answer_json.isin("null", '""', "[]", "{}"), lit(False)
    )


def is_answered_event() -> Column:
    """Like ``is_answered``, but for a silver response, where ``answer_json`` is a map of strings."""
    return _has_scalar_answer() | expr("""if(map_contains_key(answer_json, 'value'),
              answer_json['value'] NOT IN ('', '[]', '{}'),
              size(answer_json) > 0) IS TRUE""")


def closed_answer_values() -> Column:
    """Return a stored response's answer values as an array of strings, based on its ``question_type``.

    The result is null or empty for open-ended questions and blank answers.
    """
    question_type = col("question_type")
    boolean_values = F.filter(
        array(to_json(json_answer())), lambda text: text.isin("true", "false")
    )
    return array_compact(
        when(question_type == "rating", expr("array(string(answer_numeric))"))
        .when(question_type == "single_select", array("answer_text"))
        .when(question_type == "boolean", boolean_values)
        .when(question_type == "multi_select", selected_options())
    )


def option_labels() -> Column:
    """Return a question's option labels in their defined order, or an empty array if it has none."""
    labels = transform(
        variants.array_elements(json_member("options_json", "options")),
        lambda option: variants.string(variants.get_field(option, "label")),
    )
    return coalesce(array_compact(labels), array())


def contact() -> Column:
    """Extract the contact string from a submission's ``metadata_json``, if present."""
    return let(json_member("metadata_json", "contact"), variants.string)
