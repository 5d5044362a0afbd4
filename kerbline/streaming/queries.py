"""Streaming jobs that process all available records in a directory of landed tables, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.feeds import FHV
from kerbline.functions.messages import decode_utf8
from kerbline.sources.tables import LandedTables
from kerbline.sources.topics import FolderTopics
from kerbline.streaming import metrics, rides
from kerbline.streaming.rides import METRICS_TOPIC, MIRROR_TOPIC, RIDES_TOPIC
from kerbline.streaming.runs import StreamRun, append_to_files, await_all
from kerbline.workspace import generate_folder_path


def create_catch_up_run(spark: SparkSession) -> StreamRun:
    """Create a run with a new checkpoint that stops after processing all available data."""
    return StreamRun(spark, generate_folder_path(spark, "checkpoint"), catch_up=True)


def _materialize_stream(stream_df: DataFrame) -> DataFrame:
    """Write all available rows of ``stream_df`` to Parquet and read them back as a batch DataFrame."""
    spark = stream_df.sparkSession
    output_path = generate_folder_path(spark, "stream")
    await_all(append_to_files(stream_df, output_path, create_catch_up_run(spark)))
    return spark.read.schema(stream_df.schema).parquet(output_path)


def publish_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the for-hire trips to a new rides topic, and return its messages."""
    topics = FolderTopics(spark, generate_folder_path(spark, "topics"))
    rides.publish_rides(LandedTables(spark, data_dir).trips(FHV), topics)
    return rides.read_topic_messages(topics, RIDES_TOPIC)


def stream_decode_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record of the rides topic into typed ride columns."""
    return _materialize_stream(
        rides.decode_rides(
            LandedTables(spark, data_dir).topics().subscribe([RIDES_TOPIC])
        )
    )


def stream_decode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the records of the rides, metrics and mirror topics as text."""
    return _materialize_stream(
        rides.stream_topics_as_text(
            LandedTables(spark, data_dir).topics(),
            [RIDES_TOPIC, METRICS_TOPIC, MIRROR_TOPIC],
        )
    )


def stream_ride_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ten-second ride counts to a new metrics topic, and return the latest per window and location."""
    sink = FolderTopics(spark, generate_folder_path(spark, "topics"))
    await_all(
        metrics.start_relay(
            LandedTables(spark, data_dir).topics(),
            sink,
            create_catch_up_run(spark),
            metrics=True,
        )
    )
    counts = metrics.get_latest_metrics(sink.read([METRICS_TOPIC]))
    key = decode_utf8("msg_key").alias("msg_key")
    return counts.select(
        "window_start", "window_end", "pulocationid", "ride_count", key
    )


def ride_message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the for-hire trips through an unkeyed topic to show what serialization preserves."""
    trips = spark.readStream.schema(FHV.landed_schema).parquet(
        LandedTables(spark, data_dir).trips_path(FHV), recursiveFileLookup=True
    )
    topics = FolderTopics(spark, generate_folder_path(spark, "topics"))
    await_all(
        rides.publish_stream(
            rides.select_ride_fields(trips),
            topics,
            RIDES_TOPIC,
            create_catch_up_run(spark),
        )
    )
    return _materialize_stream(
        rides.decode_rides(topics.subscribe([RIDES_TOPIC])).drop("msg_time")
    )
