"""Streaming jobs that quarantine invalid messages and deduplicate events for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from formlake.functions.keys import ulid_time
from formlake.operators import contracts, events
from formlake.session import cached, run_together
from formlake.sources.datasets import Source
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.tables import LOAD_ID
from formlake.sources.topics import Topics
from formlake.streaming.runner import run_batches

DEAD_LETTERS = "quarantine.dead_letters"
VALID_MESSAGES = "bronze.good_messages"
DISTINCT_RESPONSES = "silver.distinct_response_events"


def route_dead_letters(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Split both topics into valid messages and dead letters; return the dead letters with their reasons."""
    lake, topics = lake or Lakehouse.scratch(spark), topics or Topics.in_folder(source)
    dead_letter_table = lake.table(DEAD_LETTERS)
    valid_table = lake.table(VALID_MESSAGES)
    classified_messages = contracts.with_dead_letter_reason(
        topics.stream_both(spark)
    ).selectExpr(
        "topic",
        "topic_partition",
        "topic_offset",
        "string(message_key) AS message_key",
        "string(message_value) AS raw_payload",
        "reason",
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            dead_letters = batch_df.filter("reason IS NOT NULL")
            run_together(
                spark,
                lambda: dead_letter_table.append_load(dead_letters, batch_id),
                lambda: valid_table.append_load(
                    batch_df.filter("reason IS NULL").drop("reason"), batch_id
                ),
            )
            if topics.dead_letters:
                topics.dead_letters.publish(
                    events.encode(dead_letters, key="message_key")
                )

    run_batches(lake, DEAD_LETTERS, classified_messages, route_batch, interval)
    return dead_letter_table.read().drop(LOAD_ID)


def stream_drop_resent_events(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate response events, regardless of how often or how late they are redelivered.

    The sink table also serves as the deduplication state. A duplicate maps to the same bucket as
    its original, so each micro-batch is compared against only a few buckets.
    """
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or Topics.in_folder(source)
    responses = (
        events.decode_responses(topics.responses.stream(spark))
        .filter("submission_id IS NOT NULL AND question_key IS NOT NULL")
        .selectExpr(
            "submission_id",
            "question_key",
            "event_time",
            "template_id",
            "respondent_id",
            "answer_text",
            "answer_numeric",
            "answer_json['value'] AS answer_value",
        )
    )
    sink = lake.by_period(
        DISTINCT_RESPONSES, responses.columns, ulid_time("submission_id")
    )
    run_batches(
        lake,
        DISTINCT_RESPONSES,
        responses,
        lambda batch_df, _: sink.append_new(batch_df.distinct()),
        interval,
    )
    return sink.read()
