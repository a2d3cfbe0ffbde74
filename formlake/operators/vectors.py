"""Encode each submission's answers as a numeric feature vector, ordered by its template's questions.

Number, rating and boolean questions take one slot each. Select questions are one-hot or multi-hot
encoded, with one slot per distinct option label. Text questions are excluded. A slot without a
usable answer is null, never 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    expr,
    isnotnull,
    map_from_entries,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from formlake.functions.answers import (
    json_answer,
    is_valid_rating,
    option_labels,
    selected_options,
)
from formlake.functions.columns import let
from formlake.operators.answers import filter_known_question_keys
from formlake.operators.marts import QUESTION_KEYS
from formlake.operators.scoring import SUBMISSION_COLUMNS


def assign_feature_slots(questions: DataFrame) -> DataFrame:
    """Return the encodable questions with their slot ``labels`` and zero-based ``first_slot`` offset."""
    question_type = col("question_type")
    labels = when(
        question_type.isin("number", "rating", "boolean"), expr("array(string(NULL))")
    ).when(
        question_type.isin("single_select", "multi_select"),
        array_distinct(option_labels()),
    )
    cumulative_window = Window.partitionBy("template_id").orderBy(
        "ordinal", "question_key"
    )
    return (
        questions.withColumn("labels", labels)
        .filter("size(labels) > 0")
        .withColumn(
            "first_slot",
            (F.sum(size("labels")).over(cumulative_window) - size("labels")).cast(
                "int"
            ),
        )
        .select(*QUESTION_KEYS, "question_type", "labels", "first_slot")
    )


def build_feature_layout(questions: DataFrame) -> DataFrame:
    """Return one row per ``position`` in each template's vector, with its question and option ``label``."""
    slots = assign_feature_slots(questions).selectExpr(
        "*", "posexplode(labels) AS (place, label)"
    )
    return slots.selectExpr(
        "template_id",
        "first_slot + place AS position",
        "question_key",
        "question_type",
        "label",
    )


def build_answer_vectors(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Build each submission's ``features`` vector. The aggregation reuses the partitioning of the join."""
    question_slots = assign_feature_slots(questions)
    null_vectors = question_slots.groupBy("template_id").agg(
        expr(
            "sort_array(collect_list(struct(first_slot, array_repeat(double(NULL), size(labels)) slots))) blank"
        )
    )
    answer_entry = when(
        isnotnull("first_slot"), struct("first_slot", _encode_response_features())
    )
    features_expr = "flatten(transform(blank, question -> coalesce(answers[question.first_slot], question.slots)))"
    return (
        submissions.join(
            filter_known_question_keys(responses, question_slots),
            "submission_id",
            "left",
        )
        .join(question_slots, list(QUESTION_KEYS), "left")
        .groupBy(*SUBMISSION_COLUMNS)
        .agg(map_from_entries(collect_list(answer_entry)).alias("answers"))
        .join(null_vectors, "template_id", "left")
        .selectExpr(
            *SUBMISSION_COLUMNS, f"coalesce({features_expr}, array()) AS features"
        )
    )


def _encode_response_features() -> Column:
    """Encode a response as an array with one value per slot of its question."""

    def encode_multi_hot(selected: Column) -> Column:
        return transform(
            "labels", lambda label: array_contains(selected, label).cast("int")
        )

    question_type = col("question_type")
    numeric_value = col("answer_numeric")
    boolean_value = try_element_at(
        expr("map('true', 1, 'false', 0)"), to_json(json_answer())
    )
    return (
        when(question_type == "number", array(numeric_value))
        .when(question_type == "rating", array(when(is_valid_rating(), numeric_value)))
        .when(question_type == "boolean", array(boolean_value))
        .when(question_type == "single_select", encode_multi_hot(array("answer_text")))
        .when(
            question_type == "multi_select", let(selected_options(), encode_multi_hot)
        )
        .cast("array<double>")
    )
