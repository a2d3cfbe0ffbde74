"""Incremental table updates computed from micro-batches of events.

Every function here produces the same final table regardless of how the events are batched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, window

from formlake.functions.answers import is_valid_rating
from formlake.operators.completion import SLOT_KEY_COLUMNS
from formlake.operators.conform import filter_valid_events
from formlake.operators.marts import (
    QUESTION_KEYS,
    QUESTION_DAY_KEYS,
    build_metric_rollup_exprs,
)
from formlake.operators.ordering import get_top_row_per_key
from formlake.operators.scoring import filter_rating_questions

ANSWER_ORDER = ("event_ts", "answer_numeric", "answer_text")
SCORE_KEYS = ("submission_id", "template_id")
RATING_EVENT_COLUMNS = (*SCORE_KEYS, "question_key", "event_ts", "answer_numeric")
WINDOW_KEYS = ("template_id", "channel", "window_start", "window_end")
ARRIVAL_COLUMNS = ("submission_id", "question_key", "answer_count", "broker_time")
RESPONDENT_SUBMISSION_KEYS = ("submission_id", "respondent_id")
# Aggregate expressions that merge any set of a respondent's activity rows into one row.
RESPONDENT_MEASURES = (
    "min(first_seen) AS first_seen",
    "zeroifnull(sum(submission_count)) AS submission_count",
    "max(latest) AS latest",
)


def get_latest_answers(timestamped_events: DataFrame) -> DataFrame:
    """Return the latest event per answer, breaking ties by greatest numeric value, then text."""
    return get_top_row_per_key(
        timestamped_events.select(*SLOT_KEY_COLUMNS, *ANSWER_ORDER),
        SLOT_KEY_COLUMNS,
        ANSWER_ORDER,
    )


def merge_answers(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert answers, replacing a stored answer only if the new one ranks strictly higher.

    ``outcome`` is the row's status relative to the initial load: kept, updated or inserted.
    """
    sort_key = f"struct({', '.join(ANSWER_ORDER)})"
    joined = stored.selectExpr(*SLOT_KEY_COLUMNS, f"{sort_key} AS old", "outcome").join(
        new.selectExpr(*SLOT_KEY_COLUMNS, f"{sort_key} AS new"),
        list(SLOT_KEY_COLUMNS),
        "full",
    )
    return joined.selectExpr(
        *SLOT_KEY_COLUMNS,
        "inline(array(greatest(old, new)))",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new > old AND outcome = 'kept' THEN 'updated'
            ELSE outcome END AS outcome""",
    )


def merge_metrics(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add new daily metrics to the stored ones, with ``outcome`` as in :func:`merge_answers`."""
    outcome = expr(
        """CASE WHEN every(outcome = 'kept') THEN 'kept'
            WHEN every(outcome = 'inserted') THEN 'inserted' ELSE 'updated' END AS outcome"""
    )
    combined = stored.unionByName(new.withColumn("outcome", lit("inserted")))
    return combined.groupBy(*QUESTION_DAY_KEYS).agg(
        *build_metric_rollup_exprs(), outcome
    )


def aggregate_submissions_by_window(
    events: DataFrame, window_duration: str
) -> DataFrame:
    """Count submissions and answers per template, channel and tumbling event-time window."""
    return (
        filter_valid_events(events, [])
        .groupBy("template_id", "channel", window("event_ts", window_duration))
        .agg(count("*").alias("submissions"), F.sum("answer_count").alias("answers"))
        .selectExpr(
            "template_id",
            "channel",
            "window.start AS window_start",
            "window.end AS window_end",
            "submissions",
            "zeroifnull(answers) AS total_answers",
        )
    )


def merge_windows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add the counts of late and new events to their windows."""
    totals = (F.sum(name).alias(name) for name in ("submissions", "total_answers"))
    return stored.unionByName(new).groupBy(*WINDOW_KEYS).agg(*totals)


def extract_arrivals(events: DataFrame) -> DataFrame:
    """Return the first arrival time of each submission's header and of each of its responses.

    Takes decoded events from both topics. The header (submission event) has a null question key.
    """
    arrivals = events.filter(
        "submission_id IS NOT NULL AND (topic = 'submissions' OR question_key IS NOT NULL)"
    ).selectExpr(
        "submission_id",
        "if(topic = 'responses', question_key, NULL) AS question_key",
        "if(topic = 'submissions', answer_count, NULL) AS answer_count",
        "broker_time",
    )
    return _deduplicate_arrivals(arrivals)


def _deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*SLOT_KEY_COLUMNS).agg(
        F.max("answer_count").alias("answer_count"),
        F.min("broker_time").alias("broker_time"),
    )


def compute_assembly_states(arrivals: DataFrame) -> DataFrame:
    """Determine whether and when each submission's header and all declared responses arrived."""
    counts = (
        _deduplicate_arrivals(arrivals)
        .groupBy("submission_id")
        .agg(
            F.max("answer_count").alias("declared_answers"),
            count("question_key").alias("received_answers"),
            expr("any(question_key IS NULL) AS has_header"),
            F.max("broker_time").alias("last_arrival"),
        )
    )
    state_expr = """CASE WHEN NOT has_header THEN 'no_header'
        WHEN received_answers >= declared_answers THEN 'assembled' ELSE 'waiting' END"""
    return counts.withColumn("state", expr(state_expr)).selectExpr(
        "submission_id",
        "declared_answers",
        "received_answers",
        "state",
        "if(state = 'assembled', last_arrival, NULL) AS assembled_at",
    )


def extract_rating_events(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the distinct response events that contain a valid rating."""
    return (
        filter_valid_events(events.filter(is_valid_rating()), ["submission_id"])
        .join(filter_rating_questions(questions), list(QUESTION_KEYS), "left_semi")
        .select(*RATING_EVENT_COLUMNS)
        .distinct()
    )


def score_rating_events(rating_events: DataFrame) -> DataFrame:
    """Score each submission as the mean of each question's latest rating.

    Ties on event time go to the higher rating.
    """
    latest_ratings = get_top_row_per_key(
        rating_events, [*SCORE_KEYS, "question_key"], ["event_ts", "answer_numeric"]
    )
    return latest_ratings.groupBy(*SCORE_KEYS).agg(
        count("*").alias("scored_answers"),
        avg("answer_numeric").alias("score"),
        F.max("event_ts").alias("scored_at"),
    )


def aggregate_respondent_activity(
    timestamped_events: DataFrame, new_submissions: DataFrame
) -> DataFrame:
    """Aggregate submission events into respondent dimension updates, counting only new submissions."""
    activity = timestamped_events.selectExpr(
        "respondent_id",
        "event_ts AS first_seen",
        "struct(event_ts, submission_id, channel) latest",
    )
    submission_counts = new_submissions.selectExpr(
        "respondent_id", "1 AS submission_count"
    )
    combined = activity.unionByName(submission_counts, allowMissingColumns=True)
    return combined.groupBy("respondent_id").agg(*map(expr, RESPONDENT_MEASURES))


def build_respondent_dimension_query(activity_relation: str) -> str:
    """Build the dimension's SQL query over a relation with one activity row per respondent."""
    return f"""
        SELECT respondent_id, first_seen, latest.event_ts AS last_seen, submission_count,
            latest.channel AS latest_channel
        FROM {activity_relation}"""
