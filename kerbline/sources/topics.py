"""Message topics backed by Kafka, Parquet folders or an archive table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from kerbline.operators.services import union_by_name
from kerbline.sources import filesystem
from kerbline.sources.batches import BatchFolder

RECORD_SCHEMA = "topic string, msg_partition bigint, msg_offset bigint, msg_time timestamp, msg_key binary, msg_value binary"

# Sort columns that order records with the same key from oldest to newest.
RECORD_ORDER = ("msg_time", "msg_partition", "msg_offset")

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_BATCH = 2**33


class TopicSource(Protocol):
    """Interface for reading topics as *records*, which are rows with `RECORD_SCHEMA`."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Return a streaming DataFrame of the records in ``topics``."""


class Topics(TopicSource, Protocol):
    """Interface for reading and writing topics. *Messages* have a string ``value`` and an optional string ``key``."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Return a batch DataFrame of the records currently in ``topics``."""

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Append a batch of messages to ``topic``."""

    def stream_writer(self, messages: DataFrame, topic: str) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of messages to ``topic``."""


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to `RECORD_SCHEMA`."""
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics accessed through Spark's Kafka connector, with at-least-once delivery."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Build the Kafka source options. By default, all cores are used even if a topic has few partitions."""
        return {
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
        }

    def sink_options(self, topic: str) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers, "topic": topic}

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.load(format="kafka", **self.source_options(topics))
        )

    def read(self, topics: Sequence[str]) -> DataFrame:
        return from_kafka_columns(
            self.spark.read.load(format="kafka", **self.source_options(topics))
        )

    def publish(self, messages: DataFrame, topic: str) -> None:
        messages.write.save(format="kafka", **self.sink_options(topic))

    def stream_writer(self, messages: DataFrame, topic: str) -> DataStreamWriter:
        return messages.writeStream.format("kafka").options(**self.sink_options(topic))


@dataclass(frozen=True)
class RecordArchive:
    """A Parquet table at ``path`` containing archived records from any number of topics."""

    spark: SparkSession
    path: str

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        records = self.spark.readStream.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return records.filter(col("topic").isin(*topics))


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet folders under ``path``, for running without a broker.

    Each write task acts as a topic partition, so hot keys cannot cause skew. Streamed records are
    ordered by timestamp and offset, and a retried micro-batch is not published twice.
    """

    spark: SparkSession
    path: str

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        # Checkpoints identify sources by position, so their order must not depend on the caller.
        return union_by_name(
            self.folder(topic).stream() for topic in sorted(set(topics))
        )

    def read(self, topics: Sequence[str]) -> DataFrame:
        return union_by_name(self.folder(topic).read() for topic in sorted(set(topics)))

    def publish(self, messages: DataFrame, topic: str) -> None:
        topic_path = self.folder(topic).path
        batch_count = len(filesystem.entries(self.spark, topic_path))
        _messages_to_records(messages, topic, batch_no=batch_count).write.parquet(
            f"{topic_path}/{uuid4()}"
        )

    def stream_writer(self, messages: DataFrame, topic: str) -> DataStreamWriter:
        def append_batch(batch_df: DataFrame, batch_no: int) -> None:
            self.folder(topic).append(
                _messages_to_records(batch_df, topic, batch_no), batch_no
            )

        return messages.writeStream.foreachBatch(append_batch)

    def folder(self, topic: str) -> BatchFolder:
        """Return the folder for ``topic``. Topics are stored separately so no job is triggered by its own output."""
        return BatchFolder(self.spark, f"{self.path}/{topic}", RECORD_SCHEMA)


def _messages_to_records(messages: DataFrame, topic: str, batch_no: int) -> DataFrame:
    key = col("key") if "key" in messages.columns else lit(None)
    return messages.select(
        lit(topic).alias("topic"),
        spark_partition_id().cast("bigint").alias("msg_partition"),
        (
            monotonically_increasing_id() % _OFFSETS_PER_BATCH
            + batch_no * _OFFSETS_PER_BATCH
        ).alias("msg_offset"),
        current_timestamp().alias("msg_time"),
        key.cast("binary").alias("msg_key"),
        col("value").cast("binary").alias("msg_value"),
    )
