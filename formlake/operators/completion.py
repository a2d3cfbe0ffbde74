"""Completion metrics for stored submissions: which questions were answered and which are missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, isnotnull, lit, try_divide

from formlake.functions.answers import is_answered
from formlake.functions.times import seconds_between
from formlake.operators.answers import filter_known_question_keys
from formlake.operators.marts import QUESTION_KEYS

SLOT_KEY_COLUMNS = ("submission_id", "question_key")


def answer_slots(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return one row per submission and template question, with the response if there is one."""
    slots = submissions.select("submission_id", "template_id").join(
        questions, "template_id"
    )
    joined = slots.join(
        responses.withColumn("found", lit(True)), list(SLOT_KEY_COLUMNS), "left"
    )
    return joined.select(
        *SLOT_KEY_COLUMNS,
        "template_id",
        "section_key",
        "ordinal",
        "required",
        isnotnull("found").alias("has_response"),
        "answer_text",
        "answer_numeric",
        "answer_json",
        is_answered().alias("answered"),
    )


def completion_states(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count the answered questions and list the unanswered required ones for each submission."""
    template_questions = questions.groupBy("template_id").agg(
        collect_list("question_key").alias("asked"),
        expr("sort_array(collect_list(if(required, question_key, NULL))) AS required"),
    )
    answered_keys = (
        _answered_slots(responses, questions)
        .groupBy("submission_id")
        .agg(collect_list("question_key").alias("answered"))
    )
    return (
        submissions.join(answered_keys, "submission_id", "left")
        .join(template_questions, "template_id", "left")
        .selectExpr(
            "submission_id",
            "template_id",
            "submitted_at",
            "bigint(zeroifnull(array_size(asked))) AS question_count",
            "bigint(zeroifnull(array_size(array_intersect(asked, answered)))) AS answered_count",
            "array_except(nvl(required, array()), nvl(answered, array())) AS missing_required",
        )
        .withColumn("complete", expr("size(missing_required) = 0"))
    )


def completion_rates(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute, for each question, the share of its template's submissions with a non-empty answer."""
    answer_counts = (
        _answered_slots(responses, questions)
        .join(submissions, "submission_id")
        .groupBy(*QUESTION_KEYS)
        .agg(count("*").alias("answered"))
    )
    submission_counts = submissions.groupBy("template_id").agg(
        count("*").alias("submissions")
    )
    return (
        questions.join(submission_counts, "template_id", "left")
        .join(answer_counts, list(QUESTION_KEYS), "left")
        .selectExpr(
            *QUESTION_KEYS,
            "required",
            "zeroifnull(submissions) AS submissions",
            "zeroifnull(answered) AS answered",
        )
        .withColumn("completion_rate", try_divide("answered", "submissions"))
    )


def time_to_first_completion(
    templates: DataFrame,
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
) -> DataFrame:
    """Compute the time from each published template's creation to its first complete submission."""
    first_completions = (
        completion_states(submissions, responses, questions.filter("required"))
        .groupBy("template_id")
        .agg(expr("min(if(complete, submitted_at, NULL)) AS first_complete_at"))
    )
    return (
        templates.filter("status = 'published'")
        .selectExpr("template_id", "created_at AS published_at")
        .join(first_completions, "template_id", "left")
        .withColumn("lag_seconds", seconds_between("published_at", "first_complete_at"))
    )


def _answered_slots(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Select only the keys of non-empty responses, to avoid shuffling answer text."""
    return filter_known_question_keys(
        responses.filter(is_answered()), questions
    ).select(*SLOT_KEY_COLUMNS)
