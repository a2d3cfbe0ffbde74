"""Test ingestion into the four sink tables: raw history, continuous runs and failure handling."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from formlake import Topics, names
from formlake.plans import flows
from formlake.streaming import ingest
from tests.support import rules
from tests.support.compare import assert_schema, assert_rows_equal, collect_rows
from tests.support.dataset import DataFolder
from tests.support.restarts import get_local_root


def test_bronze_preserves_all_raw_messages(spark, data):
    started_at = datetime.now(UTC) - timedelta(milliseconds=1)
    bronze_df = ingest.ingest_bronze_messages(spark, data.path)
    assert_schema(
        bronze_df,
        "topic string, message_key string, raw_payload string, ingested_at timestamp",
    )
    expected = [
        (
            message.topic,
            rules.decode_text(message.message_key),
            rules.decode_text(message.message_value),
        )
        for message in rules.union_topic_messages(data)
    ]
    assert_rows_equal(bronze_df.drop("ingested_at"), expected)
    assert all(
        started_at <= row.ingested_at <= datetime.now(UTC)
        for row in collect_rows(bronze_df)
    )


def test_ingest_runs_until_stopped(spark, awkward, lake, tmp_path):
    dataset = DataFolder.create(tmp_path)
    topics = Topics.in_folder(dataset.path)
    ingest.run_ingest(lake, topics)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest.run_ingest, lake, topics, interval="200 milliseconds"
        )
        try:
            for total in (5, 10):
                for table in rules.TOPIC_TABLES.values():
                    dataset.add(table, awkward[table][total - 5 : total])
                deadline = time.monotonic() + 60
                while set(ingest.count_rows(lake).values()) != {total}:
                    assert time.monotonic() < deadline and not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert set(future.result(timeout=60)) == set(ingest.SINKS)


def test_stream_failure_stops_other_streams_and_propagates(spark, tmp_path):
    dataset = DataFolder.create(tmp_path)
    # Write a deliberately corrupt dummy file to make one stream fail.
    Path(dataset.path, "response_messages.parquet", "corrupt.parquet").write_text(
        "no parquet"
    )
    with pytest.raises(StreamingQueryException):
        ingest.ingest_event_topics(spark, dataset.path, interval="1 second")
    assert not spark.streams.active


@pytest.mark.parametrize(
    "jobs",
    [
        (flows.refresh_lakehouse, ingest.ingest_event_topics),
        (ingest.ingest_event_topics, flows.refresh_lakehouse),
    ],
    ids=["refresh first", "ingest first"],
)
def test_ingest_and_refresh_share_tables_and_checkpoints(
    spark, awkward, lake, tmp_path, jobs
):
    dataset = DataFolder.create(tmp_path)
    for job in jobs:
        dataset.add("response_messages", awkward["response_messages"][:7])
        job(spark, dataset.path, lake=lake)
    assert lake.table(names.BRONZE_RESPONSES).count() == 14
    assert lake.table(names.SILVER_RESPONSES).count() == 14


def test_stream_recovers_from_interrupted_first_offset_write(spark, awkward, lake):
    offsets_dir = (
        get_local_root(lake) / "checkpoints" / names.SILVER_RESPONSES / "offsets"
    )
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.unfinished.tmp").touch()
    silver_df = ingest.ingest_silver_responses(spark, awkward.path, lake=lake)
    assert silver_df.count() == len(awkward["response_messages"])


def test_ingest_can_start_before_first_message_is_published(
    spark, awkward, lake, tmp_path
):
    dataset = DataFolder(tmp_path / "absent")
    assert ingest.ingest_event_topics(spark, dataset.path, lake=lake).isEmpty()
    dataset.add("response_messages", awkward["response_messages"][:3])
    assert ingest.ingest_silver_responses(spark, dataset.path, lake=lake).count() == 3
