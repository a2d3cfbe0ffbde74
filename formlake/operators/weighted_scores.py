"""Score submissions using the rules configured in each template's ``definition_json``.

Rules are data rather than code, so any number of templates are scored in one query plan::

    {"scoring": {
        "rules": [
            {"question_key": "review_rhythm", "weight": 2, "points": {"Weekly": 1, "Yearly": 0.25}},
            {"section_key": "safety", "question_type": "number", "worst": 40, "best": 0},
            {"question_type": "rating"}],
        "bands": [{"label": "ready", "from": 75}, {"label": "developing", "from": 25}],
        "blanks_score_zero": false}}

A question uses the first rule whose ``question_key``, ``section_key`` and ``question_type`` all
match, where specified; unmatched questions aren't scored. An answer gets a credit from 0 to 1: the
sum of the ``points`` of its selected options or, if the rule has no points, its numeric value scaled
linearly from ``worst`` to ``best``, which default to the bounds of the rating scale. The score is the
weighted mean credit as a percentage, and its band is the one with the highest threshold it meets.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    from_json,
    isnotnull,
    isnull,
    md5,
    try_element_at,
    when,
    zeroifnull,
)

from formlake.functions import variants
from formlake.functions.answers import (
    MAX_RATING,
    MIN_RATING,
    closed_answer_values,
    json_member,
    is_valid_rating,
)
from formlake.functions.columns import let, evaluate_once
from formlake.operators.answers import filter_known_question_keys
from formlake.operators.marts import QUESTION_KEYS
from formlake.operators.scoring import SUBMISSION_COLUMNS

# Fallback for templates with missing or invalid rules.
DEFAULT_SCORING = {"rules": [{"question_type": "rating"}]}

_SCORING_SCHEMA = """
    rules array<struct<question_key string, section_key string, question_type string,
        weight double, points map<string, double>, worst double, best double>>,
    bands array<struct<`from` double, label string>>,
    blanks_score_zero boolean,
    _corrupt_record string"""


def extract_rule_sets(templates: DataFrame) -> DataFrame:
    """Parse each template's ``scoring`` config, with its ``rules_source`` and ``rules_version`` hash."""
    is_valid = f"""parsed._corrupt_record IS NULL AND size(parsed.rules) > 0 AND forall(
        parsed.rules, rule -> rule IS NOT NULL AND nvl(rule.weight, 1) >= 0
            AND nvl(rule.worst, {MIN_RATING}) != nvl(rule.best, {MAX_RATING}))"""
    source_expr = f"CASE WHEN own IS NULL THEN 'default' WHEN {is_valid} THEN 'template' ELSE 'invalid' END"
    effective_config = when(col("rules_source") == "template", col("own")).otherwise(
        json.dumps(DEFAULT_SCORING)
    )
    return (
        templates.withColumn(
            "own", variants.json_text(json_member("definition_json", "scoring"))
        )
        .withColumn("parsed", evaluate_once(from_json("own", _SCORING_SCHEMA)))
        .withColumn("rules_source", expr(source_expr))
        .select(
            "template_id",
            "rules_source",
            md5(effective_config).alias("rules_version"),
            evaluate_once(from_json(effective_config, _SCORING_SCHEMA)).alias(
                "scoring"
            ),
        )
    )


def resolve_question_rules(questions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the scored questions, each with its first matching ``rule`` and its ``weight``."""
    match_condition = " AND ".join(
        f"nvl(rule.{selector}, {selector}) = {selector}"
        for selector in ("question_key", "section_key", "question_type")
    )
    return (
        questions.join(rules, "template_id")
        .withColumn(
            "rule", expr(f"get(filter(scoring.rules, rule -> {match_condition}), 0)")
        )
        .filter("rule IS NOT NULL")
        .selectExpr(
            *QUESTION_KEYS, "question_type", "rule", "nvl(rule.weight, 1) AS weight"
        )
    )


def compute_rule_scores(
    templates: DataFrame,
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
) -> DataFrame:
    """Return one scoring event per submission, using the current rules of its template."""
    rules = extract_rule_sets(templates)
    scored_questions = resolve_question_rules(questions, rules)
    credit_totals = (
        submissions.join(
            filter_known_question_keys(responses, questions), "submission_id", "left"
        )
        .join(scored_questions, list(QUESTION_KEYS), "left")
        .withColumn("credit", evaluate_once(_score_answer()))
        .groupBy(*SUBMISSION_COLUMNS)
        .agg(
            count("credit").alias("scored_answers"),
            expr("sum(weight * credit) AS earned"),
            expr("sum(nvl2(credit, weight, NULL)) AS answered_weight"),
        )
    )
    form_weights = scored_questions.groupBy("template_id").agg(
        F.sum("weight").alias("form_weight")
    )
    score_expr = """round(100 * if(scoring.blanks_score_zero,
        try_divide(zeroifnull(earned), form_weight), try_divide(earned, answered_weight)), 9)"""
    return (
        credit_totals.join(rules, "template_id")
        .join(form_weights, "template_id", "left")
        .withColumn("score", expr(score_expr))
        .selectExpr(
            *SUBMISSION_COLUMNS,
            "rules_source",
            "rules_version",
            "scored_answers",
            "score",
            "array_max(filter(scoring.bands, band -> band.`from` <= score)).label AS band",
        )
    )


def _score_answer() -> Column:
    """Compute an answer's credit under its question's rule, clamped to [0, 1]; null if not scorable."""
    points = aggregate(
        closed_answer_values(),
        expr("double(NULL)"),
        lambda total, value: zeroifnull(total)
        + zeroifnull(try_element_at("rule.points", value)),
    )
    worst = f"nvl(rule.worst, {MIN_RATING})"
    best = f"nvl(rule.best, {MAX_RATING})"
    credit = (
        when(
            isnull("rule") | (expr("question_type = 'rating'") & ~is_valid_rating()),
            None,
        )
        .when(isnotnull("rule.points"), points)
        .otherwise(expr(f"(answer_numeric - {worst}) / ({best} - {worst})"))
    )
    return let(credit, lambda raw: when(raw < 0, 0.0).when(raw > 1, 1.0).otherwise(raw))
