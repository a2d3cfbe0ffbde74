"""Feature groups, label tables and drift checks for machine learning on questionnaire data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import answers, completion, features, sessions, vectors
from formlake.sources.datasets import (
    Source,
    read_answer_tables,
    read_table,
    read_tables,
)
from formlake.sources.lakehouse import Lakehouse

RESPONDENT_FEATURES = "ml.respondent_features"
OUTCOME_LABELS = "ml.outcome_labels"
ANSWER_FEATURES = "gold.answer_features"
ANSWER_FEATURE_LAYOUT = "gold.answer_feature_layout"

LABEL_CUTOFF = date(2025, 10, 1)


def submission_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Count each respondent's submissions per day and over the trailing 7 and 30 days."""
    return features.compute_velocity(read_table(spark, source, "submissions"))


def question_completion_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each question's completion rate: the share of its template's submissions that answer it."""
    return completion.completion_rates(*read_answer_tables(spark, source))


def multiselect_entropy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the entropy of the selected options for each multi-select question."""
    return answers.selection_entropy(*read_answer_tables(spark, source))


def publish_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the time from a template's publication to its first complete submission."""
    templates = read_table(spark, source, "templates")
    return completion.time_to_first_completion(
        templates, *read_answer_tables(spark, source)
    )


def cohort_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention rates for monthly respondent cohorts."""
    return features.compute_cohort_retention(read_table(spark, source, "submissions"))


def respondent_sessions(
    spark: SparkSession, source: Source, *, gap: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    """Sessionize each respondent's silver events."""
    facts = read_tables(spark, source, "submission_facts", "response_facts")
    return sessions.sessionize_events(*facts, gap)


def respondent_feature_table(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    first: date = date(2024, 2, 1),
    last: date = date(2026, 1, 1),
) -> DataFrame:
    """Backfill monthly snapshots of respondent features; a rerun overwrites the same partitions."""
    table = (lake or Lakehouse.scratch(spark)).table(
        RESPONDENT_FEATURES, ["snapshot_date"]
    )
    snapshots = features.build_monthly_snapshots(
        *read_answer_tables(spark, source), first, last
    )
    return table.replace_partitions(snapshots).read().select(*snapshots.columns)


def answer_feature_matrix(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each submission's answers as a feature vector, plus a layout table describing the slots."""
    lake = lake or Lakehouse.scratch(spark)
    submissions, responses, questions = read_answer_tables(spark, source)
    matrix = lake.table(ANSWER_FEATURES).replace(
        vectors.build_answer_vectors(submissions, responses, questions)
    )
    lake.table(ANSWER_FEATURE_LAYOUT).replace(vectors.build_feature_layout(questions))
    return matrix.read()


def outcome_labels(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    cutoff: date = LABEL_CUTOFF,
    horizon: timedelta = features.CHURN_HORIZON,
) -> DataFrame:
    """Write churn, readiness and risk labels for the respondents known at the cutoff."""
    lake = lake or Lakehouse.scratch(spark)
    labels = features.build_outcome_labels(
        *read_answer_tables(spark, source), cutoff, horizon
    )
    return lake.table(OUTCOME_LABELS).replace(labels).read()


def feature_view_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join point-in-time features to each outcome review, without leaking future data."""
    reviews, submissions = read_tables(spark, source, "outcome_reviews", "submissions")
    return features.with_velocity_as_of(reviews, "reviewed_at", submissions)


def answer_drift(
    spark: SparkSession, source: Source, *, current_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Measure drift in each question's answers between the baseline and current periods."""
    return answers.compute_drift(*read_answer_tables(spark, source), current_from)
