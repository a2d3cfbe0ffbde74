"""Sessionization: split a respondent's activity wherever inactivity exceeds the session gap.

Events are pre-aggregated into time buckets (the ``cell`` column) as wide as the gap, so events in
one bucket always share a session. Each respondent then has at most one row per bucket, so window
partition size is bounded by the time range, however skewed the events are across respondents.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from formlake.functions.times import to_microseconds, period_number
from formlake.operators.conform import filter_valid_events
from formlake.operators.joins import union_all, null_safe_semi_join
from formlake.session import truncate_lineage

SESSION_GAP = timedelta(minutes=30)


def get_time_bucket(timestamp: Column | str, gap: timedelta) -> Column:
    """Return the number of the time bucket that contains the timestamp, aliased as ``cell``."""
    return period_number(timestamp, gap).alias("cell")


def build_time_range_exprs(
    start_column: str = "session_start", end_column: str = "session_end"
) -> list[Column]:
    """Build aggregates for the earliest start and latest end time of a group."""
    return [
        F.min(start_column).alias("session_start"),
        F.max(end_column).alias("session_end"),
    ]


def with_session_number(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Number each respondent's sessions from 1; intervals at most ``gap`` apart share a number."""
    respondent_window = Window.partitionBy("respondent_id").orderBy(
        "session_start", "session_end"
    )
    previous_max_end = F.max("session_end").over(
        respondent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = unix_micros("session_start") - unix_micros(
        previous_max_end
    ) <= to_microseconds(gap)
    return (
        intervals.withColumn("opens", when(is_within_gap, 0).otherwise(1))
        .withColumn("session_number", F.sum("opens").over(respondent_window))
        .drop("opens")
    )


def sessionize_events(
    submission_facts: DataFrame, response_facts: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group silver events into sessions, with counts of events and distinct submissions."""
    facts = union_all(
        df.select("respondent_id", "submission_id", "event_time")
        for df in (submission_facts, response_facts)
    )
    submission_buckets = truncate_lineage(
        filter_valid_events(facts, ["respondent_id"])
        .groupBy("respondent_id", get_time_bucket("event_ts", gap), "submission_id")
        .agg(
            *build_time_range_exprs("event_ts", "event_ts"), count("*").alias("events")
        )
    )
    buckets = submission_buckets.groupBy("respondent_id", "cell").agg(
        *build_time_range_exprs()
    )
    session_numbers = with_session_number(buckets, gap).select(
        "respondent_id", "cell", "session_number"
    )
    return (
        submission_buckets.join(session_numbers, ["respondent_id", "cell"])
        .groupBy("respondent_id", "session_number")
        .agg(
            *build_time_range_exprs(),
            F.sum("events").alias("event_count"),
            count_distinct("submission_id").alias("submission_count"),
        )
    )


def build_partial_sessions(edits: DataFrame) -> DataFrame:
    """Aggregate deduplicated edits into one partial session per respondent and time bucket.

    A partial session has the schema of a stored session, with a null ``form_count``.
    """
    return (
        edits.groupBy("respondent_id", col("cell").alias("first_cell"))
        .agg(
            *build_time_range_exprs("edited_at", "edited_at"),
            count("*").alias("edit_count"),
        )
        .selectExpr("*", "first_cell AS last_cell", "bigint(NULL) AS form_count")
    )


def find_adjacent_sessions(sessions: DataFrame, new_edits: DataFrame) -> DataFrame:
    """Return the stored sessions that overlap a new edit's time bucket or an adjacent bucket.

    This is a superset of the sessions the edits can change. File statistics let the scan skip older data.
    """
    candidate_buckets = new_edits.selectExpr(
        "respondent_id", "explode(sequence(cell - 1, cell + 1)) AS cell"
    )
    min_bucket, max_bucket = map(
        lit, candidate_buckets.agg(F.min("cell"), F.max("cell")).first()
    )
    overlap = sequence(
        greatest("first_cell", min_bucket), least("last_cell", max_bucket)
    )
    sessions_in_range = sessions.filter(
        (col("last_cell") >= min_bucket) & (col("first_cell") <= max_bucket)
    )
    session_buckets = sessions_in_range.withColumn("cell", explode(overlap))
    return (
        null_safe_semi_join(
            session_buckets, candidate_buckets, ["respondent_id", "cell"]
        )
        .drop("cell")
        .distinct()
    )


def assign_partials_to_sessions(partials: DataFrame, gap: timedelta) -> DataFrame:
    """Assign new partial sessions and stored sessions the ``session_number`` of their merged session.

    Each row also gets ``core``: the stored session with the most edits in that merged session, if any.
    """
    stored_session = expr(
        "nvl2(form_count, struct(edit_count, first_cell, last_cell, form_count), NULL)"
    )
    session_window = Window.partitionBy("respondent_id", "session_number")
    return with_session_number(partials, gap).withColumn(
        "core", F.max(stored_session).over(session_window)
    )


def find_buckets_to_rescan(partials: DataFrame) -> DataFrame:
    """Return the time buckets of assigned partials that may contain forms not counted in ``core``.

    Stored edits are therefore rescanned only when their session merges into a larger one.
    """
    return (
        partials.filter("form_count IS NULL OR first_cell != core.first_cell")
        .selectExpr(
            "respondent_id",
            "session_number",
            "core",
            "explode(sequence(first_cell, last_cell)) AS cell",
        )
        .distinct()
    )


def get_session_forms(buckets: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the distinct forms edited in each session within the given time buckets."""
    session_edits = edits.join(buckets, ["respondent_id", "cell"])
    return session_edits.select(
        "form_id", "respondent_id", "session_number", "core"
    ).distinct()


def merge_partial_sessions(
    partials: DataFrame, forms: DataFrame, stored_visits: DataFrame
) -> DataFrame:
    """Aggregate assigned partials into sessions, adding ``forms`` not yet in ``core`` to the form count.

    ``stored_visits`` holds the time buckets in which stored sessions have edits to these forms.
    """
    session_keys = ["respondent_id", "session_number"]
    visits = stored_visits.selectExpr(
        "form_id AS visited_form", "respondent_id AS visitor", "cell"
    )
    is_in_core = "visited_form = form_id AND visitor = respondent_id AND cell BETWEEN core.first_cell AND core.last_cell"
    new_forms = forms.join(visits, expr(is_in_core), "left_anti").selectExpr(
        *session_keys, "true AS is_new_form"
    )
    return (
        partials.unionByName(new_forms, allowMissingColumns=True)
        .groupBy(*session_keys)
        .agg(
            *build_time_range_exprs(),
            F.sum("edit_count").alias("edit_count"),
            expr("zeroifnull(max(core.form_count)) + count(is_new_form) AS form_count"),
            F.min("first_cell").alias("first_cell"),
            F.max("last_cell").alias("last_cell"),
        )
        .drop("session_number")
    )


def replace_sessions(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert changed sessions, replacing the stored sessions that their time ranges contain."""
    preceding_window = (
        Window.partitionBy("respondent_id")
        .orderBy("session_start", desc("edit_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored.unionByName(changed)
        .withColumn("covered_until", F.max("session_end").over(preceding_window))
        .filter("(session_end <= covered_until) IS NOT TRUE")
        .drop("covered_until")
    )
