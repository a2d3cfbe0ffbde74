"""Ingest the two event topics into raw bronze tables and typed silver tables.

Each table has its own stateless stream and checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from formlake import names
from formlake.functions.columns import create_literal_df
from formlake.operators import events
from formlake.operators.joins import union_all
from formlake.session import run_together
from formlake.sources.datasets import Source, read_table, get_table_relation
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.tables import INITIAL_LOAD, LOAD_ID
from formlake.sources.topics import Topics
from formlake.streaming.runner import rebuild_append_table, run_streams, start_append


@dataclass(frozen=True)
class Sink:
    """A target table that receives one row per topic message."""

    table: str
    topic: str
    shape: Callable[[DataFrame], DataFrame]
    record_key: str


SINKS = {
    "bronze_submissions": Sink(
        names.BRONZE_SUBMISSIONS, "submissions", events.raw_messages, "message_key"
    ),
    "bronze_responses": Sink(
        names.BRONZE_RESPONSES, "responses", events.raw_messages, "message_key"
    ),
    "silver_submissions": Sink(
        names.SILVER_SUBMISSIONS,
        "submissions",
        events.decode_submissions,
        "submission_id",
    ),
    "silver_responses": Sink(
        names.SILVER_RESPONSES, "responses", events.decode_responses, "submission_id"
    ),
}

# For each topic, the source table of historical silver rows that predate it.
HISTORY_TABLES = {"submissions": "submission_facts", "responses": "response_facts"}


def run_ingest(
    lake: Lakehouse,
    topics: Topics,
    sinks: Sequence[str] = tuple(SINKS),
    interval: str | None = None,
) -> dict[str, DataFrame]:
    """Append the messages that each sink hasn't committed yet, and return each sink's rows."""

    def start_query(sink: Sink) -> StreamingQuery:
        messages = getattr(topics, sink.topic).stream(lake.spark)
        return start_append(sink.shape(messages), lake.table(sink.table), interval)

    run_streams(lake.spark, [partial(start_query, SINKS[name]) for name in sinks])
    return {name: lake.table(SINKS[name].table).read().drop(LOAD_ID) for name in sinks}


def backfill_history(
    lake: Lakehouse, source: Source, topics: Topics, sink_name: str
) -> None:
    """Backfill a silver sink with historical facts once, whether or not ingestion has started."""
    silver = lake.table(SINKS[sink_name].table)
    history_table = HISTORY_TABLES[SINKS[sink_name].topic]
    if get_table_relation(lake.spark, source, history_table) == silver.full_name:
        return
    if silver.exists() and not silver.has_loads():
        rebuild_append_table(
            silver, run_ingest(lake, topics, [sink_name])[sink_name], origin=silver
        )
    if (
        not silver.exists()
        or silver.read().filter(col(LOAD_ID) == INITIAL_LOAD).isEmpty()
    ):
        silver.append_load(read_table(lake.spark, source, history_table), INITIAL_LOAD)


def rebuild_silver(lake: Lakehouse, topic: str) -> DataFrame:
    """Rebuild and return a topic's silver table by decoding its bronze rows, without reading the topic."""
    sink = SINKS[f"silver_{topic}"]
    bronze = lake.table(SINKS[f"bronze_{topic}"].table)
    silver = lake.table(sink.table)
    messages = bronze.read().selectExpr("binary(raw_payload) AS message_value")
    rebuild_append_table(silver, sink.shape(messages), origin=bronze)
    return silver.read().drop(LOAD_ID)


def count_rows(lake: Lakehouse) -> dict[str, int]:
    """Return the current row count of each sink."""
    counts = run_together(
        lake.spark, *(lake.table(sink.table).count for sink in SINKS.values())
    )
    return dict(zip(SINKS, counts, strict=True))


def ingest_event_topics(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest both topics into the bronze and silver tables; return row counts per sink and submission."""
    sink_dfs = _ingest(spark, source, lake, topics, tuple(SINKS), interval)
    record_keys = union_all(
        df.selectExpr(f"'{name}' AS sink", f"{SINKS[name].record_key} AS record_key")
        for name, df in sink_dfs.items()
    )
    return record_keys.groupBy("sink", "record_key").agg(count("*").alias("row_count"))


def resume_ingest(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Resume all four sinks from their checkpoints, and return their added and total row counts."""
    lake = lake or Lakehouse.scratch(spark)
    initial_counts = count_rows(lake)
    run_ingest(lake, topics or Topics.in_folder(source))
    report = [
        {
            "sink": sink_name,
            "added_rows": total - initial_counts[sink_name],
            "total_rows": total,
        }
        for sink_name, total in count_rows(lake).items()
    ]
    return create_literal_df(
        spark, report, "sink string, added_rows bigint, total_rows bigint"
    )


def ingest_bronze_messages(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append every raw message from both topics to the immutable bronze history."""
    sinks = ["bronze_submissions", "bronze_responses"]
    return union_all(
        df.selectExpr(f"'{SINKS[name].topic}' AS topic", "*")
        for name, df in _ingest(spark, source, lake, topics, sinks, interval).items()
    )


def ingest_silver_submissions(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Decode the submission topic and append it to the silver submission facts."""
    (submissions,) = _ingest(
        spark, source, lake, topics, ["silver_submissions"], interval
    ).values()
    return submissions


def ingest_silver_responses(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Decode the response topic and append it to the silver response facts."""
    (responses,) = _ingest(
        spark, source, lake, topics, ["silver_responses"], interval
    ).values()
    return responses


def _ingest(
    spark: SparkSession,
    source: Source,
    lake: Lakehouse | None,
    topics: Topics | None,
    sinks: Sequence[str],
    interval: str | None,
) -> dict[str, DataFrame]:
    lake = lake or Lakehouse.scratch(spark)
    return run_ingest(lake, topics or Topics.in_folder(source), sinks, interval)
