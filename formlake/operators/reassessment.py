"""Compute rating changes between a respondent's consecutive submissions of the same questionnaire."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from formlake.functions.columns import evaluate_once
from formlake.functions.times import utc_day
from formlake.operators.ordering import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    with_adjacent_rows,
)
from formlake.operators.scoring import collect_submission_ratings

SERIES_KEYS = ("respondent_id", "template_name")


def compute_rating_changes(
    templates: DataFrame,
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compare each rated submission with the previous one, over the questions rated in both.

    A series spans all versions of a questionnaire. To avoid skew, series are range-partitioned for
    respondents with more than ``max_group_rows`` submissions.
    """
    submission_ratings = collect_submission_ratings(
        submissions, responses, questions
    ).join(templates.selectExpr("template_id", "name AS template_name"), "template_id")
    hot_keys = find_hot_keys(submissions, ["respondent_id"], max_group_rows)
    changes_expr = """array_compact(map_values(map_zip_with(
        map_from_entries(ratings), map_from_entries(previous.ratings), (key, later, earlier) -> later - earlier)))"""
    return (
        with_adjacent_rows(
            submission_ratings,
            SERIES_KEYS,
            ["submitted_at", "submission_id"],
            hot_keys,
            carry=["ratings"],
        )
        .filter("previous IS NOT NULL")
        .withColumn("changes", evaluate_once(expr(changes_expr)))
        .withColumn(
            "days_between",
            datediff(utc_day("submitted_at"), utc_day("previous.submitted_at")),
        )
        .selectExpr(
            "submission_id",
            "previous.submission_id AS previous_submission_id",
            *SERIES_KEYS,
            "days_between",
            "bigint(size(changes)) AS shared_questions",
            "bigint(size(filter(changes, change -> change > 0))) AS improved",
            "bigint(size(filter(changes, change -> change < 0))) AS declined",
            "try_divide(aggregate(changes, 0, (total, change) -> total + change), size(changes)) AS mean_change",
        )
    )
