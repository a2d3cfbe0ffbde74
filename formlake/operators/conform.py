"""Deduplicate raw events into conformed facts, with one typed row per submission or answer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from formlake.functions.times import utc_day
from formlake.operators.completion import SLOT_KEY_COLUMNS
from formlake.operators.dimensions import build_template_history, select_template_labels
from formlake.operators.events import with_event_ts
from formlake.operators.marts import QUESTION_KEYS
from formlake.operators.ordering import get_top_row_per_key


def get_quarantine_reason(keys: Sequence[str]) -> Column:
    """Return the reason to quarantine an event, or null if it is valid. Requires ``event_ts``."""
    null_key_cases = " ".join(f"WHEN {key} IS NULL THEN 'null_{key}'" for key in keys)
    return expr(
        f"CASE {null_key_cases} WHEN event_ts IS NULL THEN 'unreadable_event_time' END"
    )


def filter_valid_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``event_ts`` and keep the events with non-null ``keys`` and a parseable event time."""
    return with_event_ts(events).filter(isnull(get_quarantine_reason(keys)))


def filter_invalid_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the invalid events with their original columns and a quarantine ``reason``."""
    validated = with_event_ts(events).select(
        *events.columns, get_quarantine_reason(keys).alias("reason")
    )
    return validated.filter("reason IS NOT NULL")


def conform_submissions(facts: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep the earliest event per submission and join the template version effective at that time."""
    value_columns = ("answer_count", "template_id", "respondent_id", "channel")
    events = filter_valid_events(facts, ["submission_id"]).selectExpr(
        "submission_id", "-unix_micros(event_ts) AS earliness", *value_columns
    )
    versions = build_template_history(templates).selectExpr(
        "template_id AS in_force_template_id", "name", "valid_from", "valid_to"
    )
    is_effective_version = expr(
        "name = template_name AND valid_from <= event_ts AND (event_ts < valid_to) IS NOT FALSE"
    )
    return (
        get_top_row_per_key(events, ["submission_id"], ["earliness", *value_columns])
        .withColumn("event_ts", expr("timestamp_micros(-earliness)"))
        .join(select_template_labels(templates), "template_id", "left")
        .join(versions, is_effective_version, "left")
        .select(
            "submission_id",
            "event_ts",
            utc_day("event_ts").alias("event_date"),
            "template_id",
            "respondent_id",
            "channel",
            "answer_count",
            "template_name",
            "template_version",
            "in_force_template_id",
        )
    )


def conform_responses(facts: DataFrame, questions: DataFrame) -> DataFrame:
    """Keep the latest event per answer, so corrections take precedence, and join question attributes."""
    events = filter_valid_events(facts, SLOT_KEY_COLUMNS).selectExpr(
        *SLOT_KEY_COLUMNS,
        "event_ts",
        "template_id",
        "respondent_id",
        "answer_text",
        "answer_numeric",
        "answer_json['value'] AS answer_value",
    )
    rank_by = (
        "event_ts",
        "answer_numeric",
        "answer_text",
        "answer_value",
        "template_id",
        "respondent_id",
    )
    return (
        get_top_row_per_key(events, SLOT_KEY_COLUMNS, rank_by)
        .join(questions, list(QUESTION_KEYS), "left")
        .select(*events.columns, "question_id", "section_key", "question_type")
    )
