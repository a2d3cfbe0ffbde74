"""Streaming aggregations over the event topics: the question summary, daily metrics and hourly metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formlake.functions.times import start_of_day
from formlake.operators import events, increments, marts
from formlake.operators.joins import null_safe_semi_join
from formlake.session import cached
from formlake.sources.datasets import Source, read_table
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.topics import Topics
from formlake.streaming.runner import run_batches

LIVE_QUESTION_SUMMARY = "gold.question_response_summary_live"
LIVE_QUESTION_METRICS = "gold.fact_question_metric_live"
SUBMISSION_METRICS = "gold.submission_metrics"


def stream_question_summary(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
    state_partitions: int = 4,
) -> DataFrame:
    """Maintain the response count and mean numeric answer per question from the response topic.

    The state store holds one row per distinct key in the payloads. Each state partition writes files
    in every micro-batch, so set ``state_partitions`` to about one per million keys. That value is
    fixed by the first run.
    """
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or Topics.in_folder(source)
    responses = events.decode_responses(
        topics.responses.stream(spark), only=[*marts.QUESTION_KEYS, "answer_numeric"]
    )
    table = lake.by_hash(
        LIVE_QUESTION_SUMMARY,
        marts.QUESTION_KEYS,
        marts.QUESTION_KEYS,
        state_partitions,
    )
    summary = marts.summarize_questions(responses)
    spark_conf = {"spark.sql.shuffle.partitions": str(state_partitions)}
    run_batches(
        lake,
        LIVE_QUESTION_SUMMARY,
        summary,
        lambda batch_df, _: table.upsert(batch_df),
        interval,
        spark_conf,
    )
    return table.read()


def stream_submission_metrics(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
    window: str = "1 hour",
) -> DataFrame:
    """Count submissions and answers per template, channel and time window; late events update their window."""
    lake, topics = lake or Lakehouse.scratch(spark), topics or Topics.in_folder(source)
    submissions = events.decode_submissions(
        topics.submissions.stream(spark),
        only=["event_time", "template_id", "channel", "answer_count"],
    )
    table = lake.by_period(
        SUBMISSION_METRICS, increments.WINDOW_KEYS, col("window_start")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            increments.aggregate_submissions_by_window(batch_df, window)
        ) as counts:
            table.merge(counts, increments.merge_windows, str(batch_id))
            if topics.metrics:
                updated_metrics = null_safe_semi_join(
                    table.read_near(counts), counts, increments.WINDOW_KEYS
                )
                topics.metrics.publish(
                    events.encode(updated_metrics, key="template_id")
                )

    run_batches(lake, SUBMISSION_METRICS, submissions, merge_batch, interval)
    return table.read()


def merge_question_metrics(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Merge new events into the daily question metrics, rewriting only the affected periods."""
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or Topics.in_folder(source)
    table = lake.by_period(
        LIVE_QUESTION_METRICS, marts.QUESTION_DAY_KEYS, start_of_day(col("event_date"))
    )
    history = marts.compute_daily_question_metrics(
        read_table(spark, source, "response_facts")
    )
    table.create_if_absent(history.withColumn("outcome", lit("kept")))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            marts.compute_daily_question_metrics(batch_df),
            increments.merge_metrics,
            str(batch_id),
        )

    responses = events.decode_responses(topics.responses.stream(spark))
    run_batches(lake, LIVE_QUESTION_METRICS, responses, merge_batch, interval)
    return table.read().drop("answered_count")
