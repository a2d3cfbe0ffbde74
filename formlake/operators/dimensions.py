"""Star schema dimensions: templates (with history), questions, respondents and dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    sequence,
    sort_array,
    struct,
)

from formlake.functions.answers import option_labels
from formlake.functions.times import utc_day
from formlake.operators.ordering import find_hot_keys, with_adjacent_rows

VERSION_COLUMNS = ("name", "version", "status", "valid_from")


def template_documents(templates: DataFrame, questions: DataFrame) -> DataFrame:
    """Return each template with its questions nested in an array sorted by ordinal."""
    question = struct(
        "ordinal",
        "question_key",
        "question_id",
        "section_key",
        "prompt",
        "question_type",
        "required",
        "options_json",
    )
    nested_questions = questions.groupBy("template_id").agg(
        sort_array(collect_list(question)).alias("nested")
    )
    return templates.join(nested_questions, "template_id", "left").selectExpr(
        *templates.columns,
        "zeroifnull(array_size(nested)) AS question_count",
        "coalesce(nested, array()) AS questions",
    )


def build_template_history(templates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 template dimension, keyed by name and ordered by creation time."""
    versions = templates.withColumnRenamed("created_at", "valid_from")
    return _with_validity_range(
        versions.select("template_id", *VERSION_COLUMNS), ["template_id"]
    )


def build_mergeable_template_history(templates: DataFrame) -> DataFrame:
    """Build the template dimension with the columns :func:`merge_template_versions` maintains."""
    return (
        build_template_history(templates)
        .withColumnRenamed("template_id", "source_id")
        .selectExpr("*", "'kept' AS outcome", "bigint(NULL) AS request_id")
    )


def extract_template_versions(accepted_templates: DataFrame) -> DataFrame:
    """Convert accepted template requests into new version rows for the dimension."""
    return accepted_templates.withColumnRenamed("created_at", "valid_from").selectExpr(
        "string(request_id) AS source_id",
        *VERSION_COLUMNS,
        "'inserted' AS outcome",
        "request_id",
    )


def merge_template_versions(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Insert new versions and close the validity ranges of the versions they supersede.

    When ``valid_from`` and ``version`` tie, a template from the store sorts before one created by
    a request.
    """
    existing = stored.drop("is_current").withColumnRenamed(
        "valid_to", "stored_valid_to"
    )
    combined = existing.unionByName(
        versions.join(stored, "source_id", "left_anti"), allowMissingColumns=True
    )
    outcome = (
        "if(outcome = 'kept' AND NOT valid_to <=> stored_valid_to, 'updated', outcome)"
    )
    return (
        _with_validity_range(
            combined, ["request_id", "source_id"], find_hot_keys(combined, ["name"])
        )
        .withColumn("outcome", expr(outcome))
        .select(*stored.columns)
    )


def _with_validity_range(
    versions: DataFrame, tie_breakers: Sequence[str], hot_keys: DataFrame | None = None
) -> DataFrame:
    ordered = with_adjacent_rows(
        versions, ["name"], ["valid_from", "version", *tie_breakers], hot_keys
    )
    return ordered.selectExpr(
        *versions.columns, "next.valid_from AS valid_to", "next IS NULL AS is_current"
    )


def select_template_labels(templates: DataFrame) -> DataFrame:
    """Select each template's id, name and version for joining to other tables."""
    return templates.selectExpr(
        "template_id", "name AS template_name", "version AS template_version"
    )


def build_question_dimension(questions: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each question with its option labels and its template's name and version."""
    return questions.join(
        select_template_labels(templates), "template_id", "left"
    ).select(
        "question_id",
        "template_id",
        "template_name",
        "template_version",
        "section_key",
        "question_key",
        "prompt",
        "question_type",
        "required",
        "ordinal",
        option_labels().alias("option_labels"),
    )


def build_respondent_dimension(submissions: DataFrame) -> DataFrame:
    """Return each respondent's activity range, submission and template counts, and latest channel."""
    per_template = submissions.groupBy("respondent_id", "template_id").agg(
        F.min("submitted_at").alias("first_seen"),
        count("*").alias("submission_count"),
        F.max(struct("submitted_at", "submission_id", "channel")).alias("latest"),
    )
    return per_template.groupBy("respondent_id").agg(
        F.min("first_seen").alias("first_seen"),
        expr("max(latest).submitted_at AS last_seen"),
        F.sum("submission_count").alias("submission_count"),
        count("*").alias("template_count"),
        expr("max(latest).channel AS latest_channel"),
    )


def build_date_dimension(submissions: DataFrame) -> DataFrame:
    """Return every date from the first submission to the last, with Gregorian and ISO 8601 fields."""
    days = sequence(utc_day(F.min("submitted_at")), utc_day(F.max("submitted_at")))
    return (
        submissions.agg(days.alias("days"))
        .selectExpr("explode(days) AS calendar_date")
        .selectExpr(
            "calendar_date",
            "year(calendar_date) AS calendar_year",
            "quarter(calendar_date) AS calendar_quarter",
            "month(calendar_date) AS calendar_month",
            "extract(YEAROFWEEK FROM calendar_date) AS iso_year",
            "weekofyear(calendar_date) AS iso_week",
            "weekday(calendar_date) + 1 AS iso_weekday",
        )
    )
