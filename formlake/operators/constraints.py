"""Validate answers against the constraints defined by question authors."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    expr,
    inline,
    length,
)

from formlake.functions import variants
from formlake.functions.answers import json_answer
from formlake.functions.columns import typed_literal, evaluate_once
from formlake.operators.answers import join_answers
from formlake.operators.marts import QUESTION_KEYS

BOUNDED_KINDS = ("min_value", "max_value", "max_length", "max_picks")
KINDS = (*BOUNDED_KINDS, "answer_type")
_SELECTORS = ("question_type", "template_id", "question_key")


@dataclass(frozen=True)
class Constraint:
    """A validation rule for answers to questions matching every given selector (type, template, key).

    ``min_value`` and ``max_value`` limit the numeric value, ``max_length`` the text length in code
    points, and ``max_picks`` the number of distinct strings selected. ``answer_type`` takes no bound:
    it requires an answer to contain only the data type that its question expects.
    """

    kind: str
    bound: int | None = None
    question_type: str | None = None
    template_id: str | None = None
    question_key: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(
                f"A constraint's kind is one of {', '.join(KINDS)}, not {self.kind}."
            )
        if self.kind in BOUNDED_KINDS and type(self.bound) is not int:
            raise ValueError(
                f"A {self.kind} constraint needs a whole number as its bound."
            )


# Answers to number questions are hour counts covering at most one month.
DEFAULT_CONSTRAINTS = (
    Constraint("min_value", 0, "number"),
    Constraint("max_value", 31 * 24, "number"),
    Constraint("max_length", 500, "text"),
    Constraint("max_picks", 3, "multi_select"),
    Constraint("answer_type"),
)


def resolve_question_constraints(
    questions: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return constrained questions with the strictest bound of each kind and an ``answer_type`` flag."""
    fields = ", ".join(f"{name} string" for name in _SELECTORS)
    matches_question = " AND ".join(
        f"nvl(each.{name}, {name}) = {name}" for name in _SELECTORS
    )
    rules = typed_literal(
        list(map(asdict, constraints)),
        f"array<struct<kind string, bound bigint, {fields}>>",
    )

    def build_strictest_bound_expr(kind: str) -> str:
        array_function = "array_max" if kind == "min_value" else "array_min"
        return f"{array_function}(filter(own, each -> each.kind = '{kind}').bound) AS {kind}"

    return (
        questions.withColumn("settings", rules)
        .withColumn(
            "own", evaluate_once(expr(f"filter(settings, each -> {matches_question})"))
        )
        .filter("size(own) > 0")
        .selectExpr(
            *QUESTION_KEYS,
            "question_type",
            *map(build_strictest_bound_expr, BOUNDED_KINDS),
            "array_contains(own.kind, 'answer_type') AS answer_type",
        )
    )


def find_violations(
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    constraints: Sequence[Constraint],
) -> DataFrame:
    """Return one row per response and violated constraint kind. Nulls pass and bounds are inclusive.

    Answer metrics are computed before the joins to avoid shuffling text or JSON.

    Responses and submissions both grow without bound, so they use a sort-merge join, which can spill
    to disk. Spark's size estimate is unreliable here: it attributes most of each row to the parsed
    JSON, so it puts the metrics at 1/20 of the compressed file size and would broadcast millions of rows.
    """
    value = col("value")
    metrics = responses.withColumn("value", evaluate_once(json_answer())).select(
        "response_id",
        "submission_id",
        "question_key",
        "answer_numeric",
        length("answer_text").alias("text_length"),
        array_size(array_distinct(variants.string_elements(value))).alias("picks"),
        variants.kind(value).alias("value_kind"),
    )
    has_type_mismatch = """answer_numeric IS NOT NULL AND question_type NOT IN ('number', 'rating')
        OR text_length IS NOT NULL AND question_type NOT IN ('text', 'single_select')
        OR value_kind NOT IN ('null', decode(question_type, 'boolean', 'boolean', 'multi_select', 'list', ''))"""
    checks = array(
        _build_check_struct(
            "min_value", "answer_numeric < min_value", "answer_numeric"
        ),
        _build_check_struct(
            "max_value", "answer_numeric > max_value", "answer_numeric"
        ),
        _build_check_struct("max_length", "text_length > max_length", "text_length"),
        _build_check_struct("max_picks", "picks > max_picks", "picks"),
        _build_check_struct(
            "answer_type", f"answer_type AND ({has_type_mismatch})", "NULL"
        ),
    )
    return (
        join_answers(
            submissions.hint("merge"),
            metrics,
            resolve_question_constraints(questions, constraints),
        )
        .select("response_id", "submission_id", *QUESTION_KEYS, inline(checks))
        .filter("is_broken")
        .select(
            "response_id",
            "constraint_kind",
            "submission_id",
            *QUESTION_KEYS,
            "observed",
        )
    )


def _build_check_struct(kind: str, is_violated: str, observed: str) -> Column:
    return expr(
        f"struct('{kind}' AS constraint_kind, {is_violated} AS is_broken, bigint({observed}) AS observed)"
    )
