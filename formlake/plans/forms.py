"""Jobs that process edits to open forms and check submitted forms for completeness."""

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import completion, forms
from formlake.sources.datasets import (
    Source,
    read_answer_tables,
    read_table,
    read_tables,
)
from formlake.sources.lakehouse import Lakehouse

ANSWER_HISTORY = "silver.answer_history"
FORM_REQUESTS = "store.form_requests"


def latest_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest edit of each answer in the edit log."""
    return forms.get_latest_edits(read_table(spark, source, "answer_edits"))


def answer_history(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write every answer revision with its validity interval to support point-in-time queries."""
    lake = lake or Lakehouse.scratch(spark)
    revisions = forms.build_revision_history(read_table(spark, source, "answer_edits"))
    return lake.table(ANSWER_HISTORY).replace(revisions).read()


def form_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of questions that have been edited in each open form."""
    return forms.compute_progress(
        *read_tables(spark, source, "answer_edits", "questions")
    )


def form_drop_off(spark: SparkSession, source: Source) -> DataFrame:
    """Compute drop-off per question to show authors where users abandon a questionnaire."""
    return forms.compute_drop_off(
        *read_tables(spark, source, "answer_edits", "questions")
    )


def submit_forms(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write a submission request body for each open form and return one row per answer slot."""
    lake = lake or Lakehouse.scratch(spark)
    requests = forms.build_submission_requests(
        *read_tables(spark, source, "answer_edits", "questions")
    )
    stored_requests = lake.table(FORM_REQUESTS).replace(requests).read()
    return stored_requests.selectExpr("*", "inline(slots)").select(
        "form_id",
        "question_key",
        "template_id",
        "respondent_id",
        "value_kind",
        "answer_text",
        "answer_numeric",
        "answer_json",
    )


def answer_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each submission to one answer slot per template question, including unanswered ones."""
    return completion.answer_slots(*read_answer_tables(spark, source))


def submission_completion_state(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each submission answers all required questions, and which are missing."""
    return completion.completion_states(*read_answer_tables(spark, source)).drop(
        "submitted_at"
    )
