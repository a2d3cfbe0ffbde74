"""Scoring jobs: scoring events per submission, maturity per section, progress and reliability."""

from pyspark.sql import Column, DataFrame, SparkSession

from formlake.operators import (
    point_rules,
    reassessment,
    reliability,
    scoring,
    screening,
    weighted_scores,
)
from formlake.sources.datasets import Source, read_answer_tables, read_table
from formlake.sources.lakehouse import Lakehouse

SCORING_EVENTS = "gold.scoring_events"
POINT_SCORING_EVENTS = "gold.point_scoring_events"
RULE_SCORING_EVENTS = "gold.rule_scoring_events"
INVALID_RULES = "quarantine.faulty_scoring_rules"


def score_submissions(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    score: Column | None = None,
) -> DataFrame:
    """Persist one scoring event with the mean rating for each unscored submission.

    Python callers can pass ``score`` to average a custom expression over the answers.
    """
    events = (lake or Lakehouse.scratch(spark)).table(SCORING_EVENTS)
    submissions, responses, questions = read_answer_tables(spark, source)
    if events.exists():
        submissions = submissions.join(events.read(), "submission_id", "left_anti")
    return events.append(
        scoring.compute_submission_scores(submissions, responses, questions, score)
    ).read()


def custom_scoring_hooks(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Score submissions using the template author's point rules, and persist the scoring events.

    Invalid rules are quarantined with their validation error. A rerun adds events only for new
    submissions and for scores whose rules have changed.
    """
    lake = lake or Lakehouse.scratch(spark)
    submissions, responses, questions = read_answer_tables(spark, source)
    rules = point_rules.with_validation_error(
        read_table(spark, source, "scoring_rules"), questions
    )
    lake.table(INVALID_RULES).replace(rules.filter("fault IS NOT NULL"))
    scores = point_rules.compute_point_scores(
        submissions, responses, rules.filter("fault IS NULL")
    )
    events = lake.table(POINT_SCORING_EVENTS)
    return events.append_new(
        scores, ["submission_id", "score_name", "rules_version"]
    ).read()


def weighted_template_scores(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    templates: DataFrame | None = None,
) -> DataFrame:
    """Score submissions from 0 to 100 using their template's weights, and persist the scoring events.

    A rerun adds events only for new submissions and changed rules. Pass ``templates`` to override
    the stored templates and test rules before they are published.
    """
    lake = lake or Lakehouse.scratch(spark)
    if templates is None:
        templates = read_table(spark, source, "templates")
    scores = weighted_scores.compute_rule_scores(
        templates, *read_answer_tables(spark, source)
    )
    events = lake.table(RULE_SCORING_EVENTS)
    return events.append_new(scores, ["submission_id", "rules_version"]).read()


def section_maturity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean rating per template and section."""
    return scoring.compute_section_maturity(*read_answer_tables(spark, source))


def respondent_section_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each respondent's latest section scores against peers on the same template."""
    return scoring.rank_section_scores(*read_answer_tables(spark, source))


def reassessment_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each respondent's rating changes since their previous submission of the same questionnaire."""
    return reassessment.compute_rating_changes(
        read_table(spark, source, "templates"), *read_answer_tables(spark, source)
    )


def questionnaire_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Assess whether a template's ratings are consistent enough to average, and which questions lower reliability."""
    return reliability.compute_item_reliability(*read_answer_tables(spark, source))


def screen_careless_submissions(
    spark: SparkSession, source: Source, *, min_ratings: int = 4
) -> DataFrame:
    """Flag submissions with straight-lined or alternating ratings for review before benchmarking."""
    return screening.detect_rating_patterns(
        *read_answer_tables(spark, source), min_ratings
    )
