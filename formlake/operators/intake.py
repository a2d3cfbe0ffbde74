"""Convert validated, typed requests into rows for the operational tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from formlake.functions.keys import ulid
from formlake.operators.requests import IS_ACCEPTED


def extract_accepted_templates(validated_requests: DataFrame) -> DataFrame:
    """Return each accepted template request with its generated key and nested ``questions``."""
    return validated_requests.filter(IS_ACCEPTED).select(
        "request_id",
        ulid("template", "received_at", "request_id").alias("template_id"),
        "typed.*",
        expr("received_at AS created_at"),
    )


def explode_questions(templates: DataFrame) -> DataFrame:
    """Explode the questions of accepted templates. An empty list of options is stored as null."""
    questions = templates.selectExpr(
        "request_id", "template_id", "created_at", "inline(questions)"
    )
    return questions.select(
        ulid("question", "created_at", "request_id", "question_key").alias(
            "question_id"
        ),
        "template_id",
        "section_key",
        "question_key",
        "prompt",
        "question_type",
        "required",
        expr("""'{"options":' || nullif(options, '[]') || '}' AS options_json"""),
        "ordinal",
    )


def extract_accepted_submissions(validated_requests: DataFrame) -> DataFrame:
    """Return each accepted submission request with its generated key and nested ``answers``."""
    return validated_requests.filter(IS_ACCEPTED).select(
        "request_id",
        derive_submission_key().alias("submission_id"),
        "typed.*",
        expr("'submitted' AS status"),
        expr("received_at AS submitted_at"),
        expr("size(typed.answers) AS answer_count"),
    )


def derive_submission_key() -> Column:
    """Derive the key assigned to a logged request if it is accepted as a submission."""
    return ulid("submission", "received_at", "request_id")


def build_submission_rows(submissions: DataFrame) -> DataFrame:
    """Build the header row for each accepted submission, including those without answers."""
    return submissions.drop("answers", "answer_count")


def count_responses(submissions: DataFrame) -> DataFrame:
    """Sum the ``answer_count`` of accepted submissions into a ``count`` per ``submission_id``.

    Keys are almost always unique, so this uses a sort-based window instead of a hash aggregate.
    """
    window = Window.partitionBy("submission_id").orderBy("submission_id")
    window_columns = {
        "count": F.sum("answer_count").over(window),
        "copy": row_number().over(window),
    }
    return (
        submissions.withColumns(window_columns)
        .filter("copy = 1")
        .select("submission_id", "count")
    )


def explode_answers(submissions: DataFrame) -> DataFrame:
    """Explode the answers of accepted submissions unchanged, including blank answers."""
    return submissions.selectExpr(
        "request_id",
        "submission_id",
        "template_id",
        "respondent_id",
        "submitted_at AS updated_at",
        "inline(answers)",
    )


def build_response_rows(submissions: DataFrame) -> DataFrame:
    """Build one response row per answer, normalizing ``answer_json`` to a JSON object.

    An array or null is wrapped as ``{"value": ...}`` and flagged in the ``wrapped`` column.
    """
    answers = explode_answers(submissions).withColumn(
        "wrapped", expr("startswith(answer_json, '{') IS NOT TRUE")
    )
    wrapper_expr = """'{"value":' || coalesce(answer_json, 'null') || '}'"""
    return answers.select(
        "request_id",
        "question_key",
        ulid("response", "updated_at", "request_id", "question_key").alias(
            "response_id"
        ),
        "submission_id",
        "answer_text",
        "answer_numeric",
        expr(f"if(wrapped, {wrapper_expr}, answer_json) AS answer_json"),
        "wrapped",
        "updated_at",
    )
