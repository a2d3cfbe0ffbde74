"""Answer, submission and respondent state, updated incrementally from the event topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from formlake.functions.keys import ulid_time
from formlake.operators import events, increments
from formlake.operators.completion import SLOT_KEY_COLUMNS
from formlake.operators.conform import get_quarantine_reason, filter_valid_events
from formlake.operators.increments import RESPONDENT_SUBMISSION_KEYS, SCORE_KEYS
from formlake.operators.joins import null_safe_semi_join, null_safe_anti_join
from formlake.operators.ordering import get_top_row_per_key
from formlake.session import cached, run_together
from formlake.sources.audit import report_finding
from formlake.sources.datasets import Source, read_table
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.tables import INITIAL_LOAD, LOAD_ID, Table
from formlake.sources.topics import Topics
from formlake.streaming.runner import run_batches

CURRENT_ANSWERS = "silver.current_answers"
SUBMISSION_ASSEMBLY = "silver.submission_assembly"
LIVE_DIM_RESPONDENT = "silver.dim_respondent_live"
LIVE_SCORING_EVENTS = "gold.scoring_events_live"
SKIPPED_EVENTS = "audit.skipped_response_events"
ARRIVAL_LOG = "state.submission_arrivals"
RATING_LOG = "state.rating_events"
COUNTED_SUBMISSIONS = "state.respondent_submissions"
RESPONDENT_TOTALS = "state.respondent_totals"
RESPONDENT_CHANGES = "state.respondent_changes"


def merge_response_events(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert new and late events into the current answers, applying corrections and ignoring replays."""
    lake, topics = lake or Lakehouse.scratch(spark), topics or Topics.in_folder(source)
    table = lake.by_period(
        CURRENT_ANSWERS, SLOT_KEY_COLUMNS, ulid_time("submission_id")
    )
    columns = [*SLOT_KEY_COLUMNS, "event_time", "answer_numeric", "answer_text"]
    is_skipped = isnotnull(get_quarantine_reason(SLOT_KEY_COLUMNS))

    def report_skipped(events_df: DataFrame, load_id: int) -> None:
        check_name = "response events have keys and a readable time"
        report_finding(
            lake,
            SKIPPED_EVENTS,
            check_name,
            events_df.filter(is_skipped).count(),
            load_id,
        )

    if not table.exists():
        history = events.with_event_ts(read_table(spark, source, "response_facts"))
        initial_answers = increments.get_latest_answers(history.filter(~is_skipped))
        run_together(
            spark,
            lambda: table.create_if_absent(
                initial_answers.withColumn("outcome", lit("kept"))
            ),
            lambda: report_skipped(history, INITIAL_LOAD),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_answers = increments.get_latest_answers(batch_df.filter(~is_skipped))
            run_together(
                spark,
                lambda: table.merge(new_answers, increments.merge_answers),
                lambda: report_skipped(batch_df, batch_id),
            )

    responses = events.decode_responses(topics.responses.stream(spark), only=columns)
    run_batches(
        lake, CURRENT_ANSWERS, events.with_event_ts(responses), upsert_batch, interval
    )
    return table.read()


def stream_assemble_submissions(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track when each submission and all its responses have arrived, in any order across topics."""
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or Topics.in_folder(source)
    arrival_log = lake.by_period(
        ARRIVAL_LOG, increments.ARRIVAL_COLUMNS, ulid_time("submission_id")
    )
    assembly_table = lake.by_period(
        SUBMISSION_ASSEMBLY, ["submission_id"], ulid_time("submission_id")
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(increments.extract_arrivals(batch_df)) as arrivals:
            assembly_table.upsert(
                increments.compute_assembly_states(
                    arrival_log.extend(arrivals, ["submission_id"])
                )
            )

    payload_fields = {
        "submission_id": "string",
        "question_key": "string",
        "answer_count": "int",
    }
    event_stream = events.decode(
        topics.stream_both(spark), payload_fields, keep=["topic", "broker_time"]
    )
    run_batches(lake, SUBMISSION_ASSEMBLY, event_stream, upsert_batch, interval)
    return assembly_table.read()


def stream_scoring_events(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a scoring event whenever streamed ratings change a score; return the latest scores."""
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or Topics.in_folder(source)
    submitted_at = ulid_time("submission_id")
    rating_log = lake.by_period(
        RATING_LOG, increments.RATING_EVENT_COLUMNS, submitted_at
    )
    scoring_table = lake.by_period(
        LIVE_SCORING_EVENTS, [*SCORE_KEYS, LOAD_ID], submitted_at
    )

    def get_latest_scores(scoring_events: DataFrame) -> DataFrame:
        return get_top_row_per_key(scoring_events, SCORE_KEYS, [LOAD_ID]).drop(LOAD_ID)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        questions = read_table(spark, source, "questions")
        with cached(increments.extract_rating_events(batch_df, questions)) as ratings:
            scores = increments.score_rating_events(
                rating_log.extend(ratings, SCORE_KEYS)
            )
            if scoring_table.exists():
                previous_scores = null_safe_semi_join(
                    scoring_table.read_near(ratings), ratings, SCORE_KEYS
                )
                scores = null_safe_anti_join(
                    scores, get_latest_scores(previous_scores), scores.columns
                )
            scoring_table.append_new(scores.withColumn(LOAD_ID, lit(batch_id)))

    responses = events.decode_responses(
        topics.responses.stream(spark),
        only=[*SCORE_KEYS, "question_key", "event_time", "answer_numeric"],
    )
    run_batches(lake, LIVE_SCORING_EVENTS, responses, score_batch, interval)
    return get_latest_scores(scoring_table.read())


def stream_dim_respondent(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
    batches_per_compaction: int = 100,
) -> DataFrame:
    """Incrementally update the respondent dimension, counting a replayed submission only once.

    A log records the load in which each submission first appeared, and each batch writes one change
    row per affected respondent. The dimension is a view that adds the recent changes to the stored
    totals. Changes are compacted into the totals every ``batches_per_compaction`` batches.
    """
    lake, topics = lake or Lakehouse.scratch(spark), topics or Topics.in_folder(source)
    submission_log = lake.by_period(
        COUNTED_SUBMISSIONS, RESPONDENT_SUBMISSION_KEYS, ulid_time("submission_id")
    )
    totals = lake.table(RESPONDENT_TOTALS)
    changes = lake.table(RESPONDENT_CHANGES, [LOAD_ID])

    def log_and_aggregate_activity(events_df: DataFrame, load_id: int) -> DataFrame:
        new_keys = submission_log.first_seen(
            events_df.select(*RESPONDENT_SUBMISSION_KEYS).distinct(), load_id
        )
        return increments.aggregate_respondent_activity(events_df, new_keys).withColumn(
            LOAD_ID, lit(load_id)
        )

    def create_dimension_view() -> None:
        activity_query = _build_current_activity_query(totals, changes)
        lake.create_view(
            LIVE_DIM_RESPONDENT,
            increments.build_respondent_dimension_query(f"({activity_query})"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            changes.append_load(
                log_and_aggregate_activity(batch_df, batch_id), batch_id
            )
        if batch_id > 0 and batch_id % batches_per_compaction == 0:
            totals.replace(spark.sql(_build_current_activity_query(totals, changes)))
            create_dimension_view()

    if not totals.exists():
        history = filter_valid_events(
            read_table(spark, source, "submission_facts"), RESPONDENT_SUBMISSION_KEYS
        )
        totals.create_if_absent(log_and_aggregate_activity(history, INITIAL_LOAD))
    changes.create_if_absent(totals.read().limit(0))
    create_dimension_view()
    submissions = events.decode_submissions(
        topics.submissions.stream(spark),
        only=[*RESPONDENT_SUBMISSION_KEYS, "event_time", "channel"],
    )
    run_batches(
        lake,
        LIVE_DIM_RESPONDENT,
        filter_valid_events(submissions, RESPONDENT_SUBMISSION_KEYS),
        process_batch,
        interval,
    )
    return spark.table(lake.full_name(LIVE_DIM_RESPONDENT))


def _build_current_activity_query(totals: Table, changes: Table) -> str:
    """Build SQL that combines the stored totals with the changes not yet compacted into them.

    The literal bound prunes older partitions. The subquery keeps the result correct after a compaction.
    """
    last_compacted_load_query = (
        f"SELECT nvl(max({LOAD_ID}), {INITIAL_LOAD}) FROM {totals.full_name}"
    )
    return f"""
        SELECT respondent_id, {", ".join(increments.RESPONDENT_MEASURES)}, max({LOAD_ID}) AS {LOAD_ID}
        FROM (
            TABLE {totals.full_name}
            UNION ALL
            SELECT * FROM {changes.full_name}
            WHERE {LOAD_ID} > {totals.spark.sql(last_compacted_load_query).first()[0]} AND {LOAD_ID} > ({last_compacted_load_query}))
        GROUP BY respondent_id"""
