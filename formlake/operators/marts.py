"""Staging models, summaries and mergeable daily aggregates built on the silver responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from formlake.functions.answers import is_answered_event
from formlake.functions.times import parse_event_time, utc_day

QUESTION_KEYS = ("template_id", "question_key")
QUESTION_DAY_KEYS = (*QUESTION_KEYS, "event_date")

# Relative standard error of the approximate distinct respondent count in the overview.
RESPONDENT_COUNT_RSD = 0.015
# A daily reach HLL sketch has 2^14 registers: at most 16 kB, with a standard error below 1%.
REACH_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def build_staging_query(silver_responses: str) -> str:
    """Build the staging model SQL, a plain projection of the columns used by marts and tests."""
    return f"""
        SELECT template_id, respondent_id, question_key, answer_text, answer_numeric, event_time
        FROM {silver_responses}"""


def build_overview_query(staged_responses: str, exact: bool = False) -> str:
    """Build the overview model SQL: response count, mean score and distinct respondents per question.

    Distinct respondents are estimated with a fixed-size sketch per question, so the shuffle doesn't
    grow with the data. Setting ``exact`` shuffles every (question, respondent) pair instead.
    """
    respondent_count_expr = (
        "count(DISTINCT respondent_id)"
        if exact
        else f"approx_count_distinct(respondent_id, {RESPONDENT_COUNT_RSD})"
    )
    return f"""
        SELECT template_id, question_key, count(*) AS responses,
            avg(answer_numeric) AS avg_score, {respondent_count_expr} AS unique_respondents
        FROM {staged_responses}
        GROUP BY template_id, question_key"""


def summarize_questions(responses: DataFrame) -> DataFrame:
    """Compute the response count and mean numeric answer per question, in batch or streaming mode.

    The count includes blank answers.
    """
    return responses.groupBy(*QUESTION_KEYS).agg(
        count("*").alias("response_count"),
        avg("answer_numeric").alias("avg_numeric_answer"),
    )


def compute_daily_question_metrics(responses: DataFrame) -> DataFrame:
    """Compute counts and numeric aggregates per question and day, which roll up to any longer period.

    Events without a parseable timestamp are grouped under a null ``event_date``.
    """
    event_date = utc_day(parse_event_time()).alias("event_date")
    return responses.groupBy(*QUESTION_KEYS, event_date).agg(
        count("*").alias("response_count"),
        count_if(is_answered_event()).alias("answered_count"),
        count("answer_numeric").alias("numeric_count"),
        F.sum("answer_numeric").alias("numeric_sum"),
        F.min("answer_numeric").alias("numeric_min"),
        F.max("answer_numeric").alias("numeric_max"),
    )


def build_metric_rollup_exprs() -> list[Column]:
    """Build the aggregate expressions that roll up several rows of daily metrics into one."""
    additive_columns = (
        "response_count",
        "answered_count",
        "numeric_count",
        "numeric_sum",
    )
    return [
        *(F.sum(name).alias(name) for name in additive_columns),
        F.min("numeric_min").alias("numeric_min"),
        F.max("numeric_max").alias("numeric_max"),
    ]


def compute_numeric_quantiles(responses: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles, of numeric answers per question."""
    quantiles = percentile_approx(
        "answer_numeric", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        responses.filter("answer_numeric IS NOT NULL")
        .groupBy(*QUESTION_KEYS)
        .agg(
            count("*").alias("value_count"),
            F.min("answer_numeric").alias("min_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("answer_numeric").alias("max_value"),
        )
    )


def compute_daily_reach(responses: DataFrame) -> DataFrame:
    """Compute the response count and a mergeable HLL sketch of respondents per template and day."""
    # Each form yields many answers, so pre-aggregating by respondent leaves few rows to sketch.
    # IDs are hashed because the sketch would ignore an empty string.
    per_respondent = (
        responses.filter("template_id IS NOT NULL AND respondent_id IS NOT NULL")
        .groupBy(
            "template_id",
            utc_day(parse_event_time()).alias("event_date"),
            xxhash64("respondent_id").alias("respondent"),
        )
        .count()
        .filter("event_date IS NOT NULL")
    )
    return per_respondent.groupBy("template_id", "event_date").agg(
        F.sum("count").alias("responses"),
        hll_sketch_agg("respondent", REACH_SKETCH_BITS).alias("respondents"),
    )


def roll_up_reach(daily_reach: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct respondents per day, per month and overall."""
    periods = daily_reach.selectExpr(
        "*",
        """stack(3, 'day', event_date, 'month', trunc(event_date, 'month'), 'all', NULL)
            AS (grain, period_start)""",
    )
    return periods.groupBy("template_id", "grain", "period_start").agg(
        F.sum("responses").alias("responses"),
        hll_sketch_estimate(hll_union_agg("respondents")).alias("unique_respondents"),
    )
