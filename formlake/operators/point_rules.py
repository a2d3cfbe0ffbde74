"""Score submissions using the point rules that template authors define in ``scoring_rules``.

A rule evaluates the answer to one question and adds to one named score. Each ``kind`` awards:

- ``range``: ``points``, if the number is between ``low`` and ``high`` inclusive. A null bound means no limit.
- ``scale``: ``points`` times the number, if it is within the same bounds.
- ``choice``: ``points``, if the text exactly matches one of ``choices``.
- ``picks``: ``points`` for each distinct selected option that is in ``choices``.
- ``yes`` and ``no``: ``points``, if the answer is the corresponding boolean.

All rules apply, including overlapping and duplicate ones. Rules are data rather than code, so any
number of templates are scored in one query plan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    expr,
    md5,
    nullifzero,
    sort_array,
    struct,
    to_json,
    when,
)

from formlake.functions.answers import json_answer, selected_options
from formlake.functions.columns import evaluate_once
from formlake.operators.answers import join_answers
from formlake.operators.marts import QUESTION_KEYS
from formlake.operators.scoring import SUBMISSION_COLUMNS

KINDS = ("range", "scale", "choice", "picks", "yes", "no")


def with_validation_error(rules: DataFrame, questions: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each rule's validation error, or null if the rule is valid."""
    error_expr = f"""CASE
        WHEN is_asked IS NULL THEN 'unknown_question'
        WHEN kind NOT IN {KINDS} THEN 'unknown_kind'
        WHEN points IS NULL THEN 'no_points'
        WHEN kind IN ('range', 'scale') AND low > high THEN 'reversed_bounds'
        WHEN kind IN ('choice', 'picks') AND array_max(choices) IS NULL THEN 'no_choices'
    END AS fault"""
    known_questions = questions.selectExpr(*QUESTION_KEYS, "true AS is_asked")
    return rules.join(known_questions, list(QUESTION_KEYS), "left").selectExpr(
        *rules.columns, error_expr
    )


def compute_point_scores(
    submissions: DataFrame, responses: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one score event per submission and ``score_name`` of its template.

    The score is 0 if no rule matches. ``rules_version`` changes whenever a rule of that score does.
    """
    scores = (
        join_answers(submissions, responses, rules)
        .withColumn("times", evaluate_once(_count_rule_matches()))
        .groupBy("submission_id", "score_name")
        .agg(
            count("times").alias("matched_rules"),
            expr("sum(bigint(times) * points) AS score"),
        )
    )
    rule_definitions = sort_array(
        collect_list(struct("question_key", "kind", "points", "low", "high", "choices"))
    )
    versions = rules.groupBy("template_id", "score_name").agg(
        md5(to_json(rule_definitions)).alias("rules_version")
    )
    return (
        submissions.join(versions, "template_id")
        .join(scores, ["submission_id", "score_name"], "left")
        .select(
            *SUBMISSION_COLUMNS, "score_name", "rules_version", "matched_rules", "score"
        )
        .fillna(0, ["matched_rules", "score"])
    )


def _count_rule_matches() -> Column:
    """Return the multiplier for a rule's points, or null if the rule doesn't match the answer."""
    kind = col("kind")
    in_bounds = expr(
        "answer_numeric BETWEEN nvl(low, answer_numeric) AND nvl(high, answer_numeric)"
    )
    return (
        when(kind == "range", when(in_bounds, 1))
        .when(kind == "scale", when(in_bounds, col("answer_numeric")))
        .when(
            kind == "choice", expr("if(array_contains(choices, answer_text), 1, NULL)")
        )
        .when(
            kind == "picks",
            nullifzero(array_size(array_intersect(selected_options(), "choices"))),
        )
        .when(to_json(json_answer()) == (kind == "yes").cast("string"), 1)
    )
