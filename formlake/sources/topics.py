"""Event topics backed by Kafka or by directories of Parquet files.

Both implementations return the columns of ``schemas.MESSAGE_SCHEMA`` on read and expect
``message_key`` and ``message_value`` columns on publish.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formlake import names
from formlake.functions.columns import create_empty_df
from formlake.schemas import MESSAGE_SCHEMA
from formlake.session import configure
from formlake.sources.datasets import (
    FILES_PER_BATCH,
    Source,
    stream_parquet,
    get_table_path,
)
from formlake.sources.folders import Folder, Marker, build_commit_options

# Maximum size of a Kafka micro-batch. Remaining messages are deferred to the next batch.
MESSAGES_PER_BATCH = 10_000_000
# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_OFFSETS_PER_FILE = 1 << 33


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Supports one publisher at a time; the path need not exist yet."""

    path: str
    files_per_batch: int = FILES_PER_BATCH

    @property
    def name(self) -> str:
        """The topic's unique identifier, which is its path."""
        return self.path

    def exists(self, spark: SparkSession) -> bool:
        """Return whether anything has been published yet."""
        return Folder(spark, self.path).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        if not self.exists(configure(spark)):
            return create_empty_df(spark, StructType.fromDDL(MESSAGE_SCHEMA))
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def publish(self, messages: DataFrame) -> None:
        """Append messages. Each task writes one topic partition, with offsets above all existing ones."""
        publish_counter = Marker(
            Folder(messages.sparkSession, self.path) / "_publishes"
        )
        first_offset = publish_counter.advance() * _OFFSETS_PER_FILE
        messages.selectExpr(
            "message_key",
            "message_value",
            "spark_partition_id() AS topic_partition",
            f"{first_offset} + (monotonically_increasing_id() & {_OFFSETS_PER_FILE - 1}) AS topic_offset",
            "current_timestamp() AS broker_time",
        ).write.options(**build_commit_options()).parquet(self.path, mode="append")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath.

    ``options`` (security settings, ``maxOffsetsPerTrigger``, etc.) are passed to the connector and
    override the defaults set here. ``minPartitions`` defaults to the cluster's core count, so
    decoding uses every core without a shuffle, even if the topic has few partitions.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: ClassVar[str] = "kafka"

    def exists(self, spark: SparkSession) -> bool:
        """Always return True: Kafka topics are provisioned by an administrator."""
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained messages as a batch."""
        return self._load(spark, configure(spark).read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        return self._load(
            spark,
            configure(spark).readStream.option(
                "maxOffsetsPerTrigger", MESSAGES_PER_BATCH
            ),
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery."""
        records = messages.selectExpr("message_key AS key", "message_value AS value")
        records.write.save(
            format=self.connector, mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def _load(self, spark: SparkSession, reader) -> DataFrame:
        kafka_reader = reader.format(self.connector).options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=spark.sparkContext.defaultParallelism,
        )
        records = kafka_reader.load(**self._connection())
        return records.selectExpr(
            "key AS message_key",
            "value AS message_value",
            "partition AS topic_partition",
            "offset AS topic_offset",
            "timestamp AS broker_time",
        )


type Topic = FolderTopic | KafkaTopic


@dataclass(frozen=True)
class Topics:
    """The two event topics, plus optional output topics for metrics and dead letters."""

    submissions: Topic
    responses: Topic
    metrics: Topic | None = None
    dead_letters: Topic | None = None

    @classmethod
    def in_folder(
        cls, source: Source, files_per_batch: int = FILES_PER_BATCH
    ) -> Topics:
        """Return the event topics stored in a dataset directory."""
        return cls(
            FolderTopic(get_table_path(source, "submission_messages"), files_per_batch),
            FolderTopic(get_table_path(source, "response_messages"), files_per_batch),
        )

    @classmethod
    def on_kafka(cls, brokers: str, **options: str) -> Topics:
        """Return all four topics on a Kafka cluster, using their default names."""
        return cls(
            KafkaTopic(brokers, names.SUBMISSION_TOPIC, options),
            KafkaTopic(brokers, names.RESPONSE_TOPIC, options),
            KafkaTopic(brokers, names.METRICS_TOPIC, options),
            KafkaTopic(brokers, names.DEAD_LETTER_TOPIC, options),
        )

    def read_both(self, spark: SparkSession) -> DataFrame:
        """Read the union of both event topics, with a ``topic`` column identifying the source."""
        return _union_with_topic(
            self.submissions.read(spark), self.responses.read(spark)
        )

    def stream_both(self, spark: SparkSession) -> DataFrame:
        """Stream the union of both event topics, with a ``topic`` column identifying the source."""
        return _union_with_topic(
            self.submissions.stream(spark), self.responses.stream(spark)
        )


def _union_with_topic(submissions: DataFrame, responses: DataFrame) -> DataFrame:
    return submissions.selectExpr("'submissions' AS topic", "*").unionByName(
        responses.selectExpr("'responses' AS topic", "*")
    )
