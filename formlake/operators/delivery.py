"""Monitor event delivery: measure message lag and find stored records with no matching event."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, percentile_approx

from formlake import names
from formlake.functions.columns import evaluate_once
from formlake.functions.times import parse_event_time, seconds_between, utc_day
from formlake.operators.events import decode, decode_responses, decode_submissions
from formlake.operators.marts import QUANTILE_ACCURACY

LATE_AFTER = timedelta(hours=1)


def compute_delivery_lag(
    messages: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Compute volume, unparseable event counts and delivery lag per ``topic`` and arrival date."""
    events = decode(messages, {"event_time": "string"}, keep=["topic", "broker_time"])
    lags = events.withColumn(
        "lag", evaluate_once(seconds_between(parse_event_time(), "broker_time"))
    )
    return lags.groupBy("topic", utc_day("broker_time").alias("arrival_date")).agg(
        count("*").alias("messages"),
        count_if(isnull("lag")).alias("untimed"),
        count_if(col("lag") > late_after.total_seconds()).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
        percentile_approx("lag", 0.95, QUANTILE_ACCURACY).alias("p95_lag_seconds"),
    )


def find_missing_submissions(
    submissions: DataFrame, responses: DataFrame, facts: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return stored submissions with no event in silver or on the topic, with their ``answer_count``."""
    join_keys = ["submission_id"]
    event_keys = (
        facts.select(*join_keys)
        .unionByName(decode_submissions(messages, only=join_keys))
        .distinct()
    )
    return (
        submissions.join(event_keys, join_keys, "left_anti")
        .join(responses.groupBy(*join_keys).count(), join_keys, "left")
        .selectExpr(*submissions.columns, "int(zeroifnull(count)) AS answer_count")
    )


def find_missing_responses(
    submissions: DataFrame, responses: DataFrame, facts: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return stored responses with no event in silver or on the topic, ready for re-encoding.

    The store wraps a null ``answer_json`` as ``{"value":null}``, while events use a plain null.
    """
    join_keys = ["submission_id", "question_key"]
    event_keys = (
        facts.select(*join_keys)
        .unionByName(decode_responses(messages, only=join_keys))
        .distinct()
    )
    normalized_json = expr(
        """nullif(to_json(parse_json(answer_json)), '{"value":null}')"""
    )
    return (
        responses.join(event_keys, join_keys, "left_anti")
        .join(
            submissions.select("submission_id", "template_id", "respondent_id"),
            "submission_id",
        )
        .withColumn("answer_json", normalized_json)
    )


def build_missing_records_report(
    submissions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Union the missing submissions and missing responses into one report."""
    submission_events = submissions.selectExpr(
        f"'{names.SUBMISSION_EVENT_TYPE}' AS event_type",
        "submitted_at AS event_ts",
        "*",
    )
    response_events = responses.selectExpr(
        f"'{names.RESPONSE_EVENT_TYPE}' AS event_type", "updated_at AS event_ts", "*"
    )
    return submission_events.unionByName(
        response_events, allowMissingColumns=True
    ).select(
        "event_type",
        "submission_id",
        "question_key",
        "template_id",
        "respondent_id",
        "event_ts",
        "answer_count",
        "answer_text",
        "answer_numeric",
    )
