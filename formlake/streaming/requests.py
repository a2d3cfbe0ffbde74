"""Streaming intake of submission requests from the API request log."""

from pyspark.sql import DataFrame, SparkSession

from formlake.plans.intake import store_and_publish, read_stored_submissions
from formlake.sources.datasets import FILES_PER_BATCH, Source, stream_table
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.topics import Topics
from formlake.streaming.runner import run_batches

INTAKE_STREAM = "store.submission_intake"


def stream_submission_intake(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally store and publish submission requests, without rereading old log entries.

    Each micro-batch is validated against the templates as of processing time. A request that is
    logged again in a later batch is neither stored nor published twice.
    """
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or lake.topics()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store_and_publish(batch_df, source, lake, topics)

    request_stream = stream_table(spark, source, "api_requests", files_per_batch)
    run_batches(lake, INTAKE_STREAM, request_stream, process_batch, interval)
    return read_stored_submissions(lake)
