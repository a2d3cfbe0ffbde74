"""Test the options and records passed to the Kafka connector, using a fake that needs no broker."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from formlake import Topics, names
from formlake.cli import build_parser, run_job
from formlake.operators.events import encode
from formlake.schemas import MESSAGE_SCHEMA
from formlake.sources.topics import MESSAGES_PER_BATCH, KafkaTopic
from tests.support.compare import assert_schema

CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "made-up-host:1",
    "kafka.client.id": "tests",
}


def get_min_partitions_option(spark):
    return {"minpartitions": str(spark.sparkContext.defaultParallelism)}


@pytest.fixture
def topics(spark, monkeypatch, tmp_path):
    class FakeReaderWriter(DataSourceReader, DataSourceWriter):
        """Reads one record that holds its options, and writes records and options to a file."""

        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield (
                b"key",
                json.dumps(self.options).encode(),
                3,
                7,
                datetime(2025, 1, 1, tzinfo=UTC),
            )

        def write(self, records):
            sent_messages = [
                [record.key.decode(), record.value.decode()] for record in records
            ]
            (tmp_path / "sent.json").write_text(
                json.dumps([self.options, sent_messages])
            )
            return WriterCommitMessage()

    class FakeStreamReader(SimpleDataSourceStreamReader):
        """Streams a single record that holds the reader's options."""

        def __init__(self, options):
            self.records = list(FakeReaderWriter(options).read(None))

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.records[start["next"] :]), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["next"] : end["next"]])

    class StandIn(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeReaderWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeReaderWriter(self.options)

    spark.dataSource.register(StandIn)
    monkeypatch.setattr(KafkaTopic, "connector", "StandIn")
    return Topics.on_kafka("made-up-host:1", **{"kafka.client.id": "tests"})


def test_reads_topic_from_earliest_offset(spark, topics):
    messages_df = topics.responses.read(spark)
    assert_schema(messages_df, MESSAGE_SCHEMA)
    (message,) = messages_df.collect()
    assert (message.message_key, message.topic_partition, message.topic_offset) == (
        b"key",
        3,
        7,
    )
    subscription = {"subscribe": names.RESPONSE_TOPIC, "startingoffsets": "earliest"}
    assert json.loads(
        message.message_value
    ) == CONNECTION_OPTIONS | subscription | get_min_partitions_option(spark)


def test_events_are_keyed_by_submission_id(spark, topics, tmp_path):
    event_df = spark.range(1, numPartitions=1).selectExpr(
        "'s' AS submission_id", "string(NULL) AS channel"
    )
    topics.submissions.publish(encode(event_df))
    options, sent_messages = json.loads((tmp_path / "sent.json").read_text())
    assert options == CONNECTION_OPTIONS | {"topic": names.SUBMISSION_TOPIC}
    assert sent_messages == [["s", '{"submission_id":"s","channel":null}']]


@pytest.mark.parametrize(
    ("more", "batch_size"),
    [([], MESSAGES_PER_BATCH), (["--kafka-option", "maxOffsetsPerTrigger", "5"], 5)],
)
def test_cli_streams_topics_in_bounded_batches(spark, topics, more, batch_size):
    command = "ingest_bronze_messages unused --brokers made-up-host:1 --kafka-option kafka.client.id tests"
    bronze_df = run_job(spark, build_parser().parse_args(command.split() + more))
    expected_options = (
        CONNECTION_OPTIONS
        | get_min_partitions_option(spark)
        | {"startingoffsets": "earliest", "maxoffsetspertrigger": str(batch_size)}
    )
    assert {row.topic: json.loads(row.raw_payload) for row in bronze_df.collect()} == {
        "submissions": expected_options | {"subscribe": names.SUBMISSION_TOPIC},
        "responses": expected_options | {"subscribe": names.RESPONSE_TOPIC},
    }
