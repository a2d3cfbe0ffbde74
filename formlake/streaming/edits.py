"""Tables updated incrementally from form edits that may be late, out of order or duplicated.

Each micro-batch appends its new edits to a log and then updates only the affected rows.
Both steps are idempotent, so replaying a batch is safe.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formlake.operators import forms, sessions
from formlake.operators.joins import union_all
from formlake.session import cached
from formlake.sources.datasets import FILES_PER_BATCH, Source, stream_table
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.tables import LOAD_ID
from formlake.streaming.runner import run_batches

EDIT_LOG = "bronze.answer_edits"
ANSWER_SNAPSHOT = "silver.answer_snapshot"
ACTIVITY_LOG = "state.form_activity"
VISIT_LOG = "state.form_visits"
FORM_SESSIONS = "silver.form_sessions"

FORMS_PER_BUCKET = 16_384


def stream_answer_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    forms_per_bucket: int = FORMS_PER_BUCKET,
) -> DataFrame:
    """Maintain each answer's latest value and revision count from the edit stream.

    Each bucket holds a range of ``forms_per_bucket`` form IDs. That value is fixed by the first run.
    """
    lake = lake or Lakehouse.scratch(spark)
    edit_log = lake.bucketed(
        EDIT_LOG, ["form_id", "edit_id"], col("form_id"), forms_per_bucket
    )
    snapshot = lake.bucketed(
        ANSWER_SNAPSHOT, forms.ANSWER_KEYS, col("form_id"), forms_per_bucket
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_edits = edit_log.first_seen(batch_df.distinct(), batch_id)
        snapshot.merge(
            forms.build_answer_snapshot(new_edits), forms.merge_snapshots, str(batch_id)
        )

    edit_stream = stream_table(spark, source, "answer_edits", files_per_batch)
    run_batches(lake, ANSWER_SNAPSHOT, edit_stream, merge_batch, interval)
    return snapshot.read()


def stream_respondent_sessions(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    forms_per_bucket: int = FORMS_PER_BUCKET,
    gap: timedelta = sessions.SESSION_GAP,
) -> DataFrame:
    """Sessionize each respondent's form activity, merging sessions when a late edit bridges their gap.

    New edits increment the stored counts, and a log of the time buckets in which each form was edited
    determines whether a form is new to its session. This avoids recounting long-running sessions.
    """
    lake = lake or Lakehouse.scratch(spark)
    activity_log = lake.bucketed(
        ACTIVITY_LOG, ["cell", "edit_id"], col("cell"), max(lake.period // gap, 1)
    )
    visit_log = lake.bucketed(
        VISIT_LOG,
        ["form_id", "respondent_id", "cell"],
        col("form_id"),
        forms_per_bucket,
    )
    table = lake.by_period(
        FORM_SESSIONS,
        ["respondent_id", "session_end"],
        col("session_end"),
        deletes=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            activity_log.first_seen(batch_df.distinct(), batch_id)
        ) as new_edits:
            visit_log.first_seen(new_edits.select(*visit_log.keys).distinct(), batch_id)
            adjacent_sessions = (
                [sessions.find_adjacent_sessions(table.read(), new_edits)]
                if table.exists()
                else []
            )
            with cached(
                sessions.assign_partials_to_sessions(
                    union_all(
                        [sessions.build_partial_sessions(new_edits), *adjacent_sessions]
                    ),
                    gap,
                )
            ) as partial_sessions:
                merge_sessions(partial_sessions, batch_id)

    def merge_sessions(partial_sessions: DataFrame, batch_id: int) -> None:
        time_buckets = sessions.find_buckets_to_rescan(partial_sessions)
        with cached(
            sessions.get_session_forms(
                time_buckets, activity_log.read_near(time_buckets)
            )
        ) as edited_forms:
            previous_visits = visit_log.read_near(edited_forms).filter(
                col(LOAD_ID) < batch_id
            )
            updated_sessions = sessions.merge_partial_sessions(
                partial_sessions, edited_forms, previous_visits
            )
            # Include the stored sessions so that their buckets are rewritten and the old rows removed.
            stored_sessions = partial_sessions.filter("form_count IS NOT NULL").select(
                *updated_sessions.columns
            )
            table.merge(
                updated_sessions.union(stored_sessions),
                sessions.replace_sessions,
                str(batch_id),
            )

    activity = (
        stream_table(spark, source, "answer_edits", files_per_batch)
        .filter("respondent_id IS NOT NULL")
        .select(
            "edit_id",
            "respondent_id",
            "form_id",
            "edited_at",
            sessions.get_time_bucket("edited_at", gap),
        )
    )
    run_batches(lake, FORM_SESSIONS, activity, process_batch, interval)
    return table.read().drop("first_cell", "last_cell")
