"""Publish, decode and mirror messages on the rides topic."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.streaming import StreamingQuery

from kerbline.feeds import FHV
from kerbline.functions.messages import (
    decode_utf8,
    serialize_message,
    deserialize_messages,
)
from kerbline.functions.numbers import finite_or_null
from kerbline.sources.topics import Topics, TopicSource
from kerbline.streaming.runs import StreamRun

RIDES_TOPIC = "rides"
METRICS_TOPIC = "rides_metrics"
MIRROR_TOPIC = "rides_mirror"

# Ride message schema, in serialized field order.
RIDE_SCHEMA = (
    "dispatching_base_num string, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "pulocationid int, dolocationid int, sr_flag double, affiliated_base_number string"
)


def to_messages(df: DataFrame, key: str | None = None) -> DataFrame:
    """Serialize each row as a message. The ``key`` column, if given, is also included in the value."""
    key_cols = [col(key).cast("string").alias("key")] if key else []
    return df.select(*key_cols, serialize_message(df).alias("value"))


def select_ride_fields(trips: DataFrame) -> DataFrame:
    """Select the seven ride message fields. IDs are cast to integers because consumers cannot parse ``12.0``."""
    return trips.select(
        *[col(name).try_cast(data_type).alias(name) for name, data_type in FHV.columns]
    )


def publish_rides(trips: DataFrame, topics: Topics, topic: str = RIDES_TOPIC) -> None:
    """Publish for-hire trips, keyed by affiliated base."""
    topics.publish(
        to_messages(select_ride_fields(trips), key="affiliated_base_number"), topic
    )


def publish_stream(
    df: DataFrame,
    topics: Topics,
    topic: str,
    run: StreamRun,
    key: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Publish a streaming DataFrame as messages. The query is named after the topic unless ``run`` sets a name."""
    return run.start(
        topics.stream_writer(to_messages(df, key), topic),
        output_mode,
        default_name=topic,
    )


def with_ride_fields(
    records: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Add the seven deserialized ride fields, or the subset in ``only``. Malformed messages are never rejected."""
    rides = deserialize_messages(records, RIDE_SCHEMA, only)
    return (
        rides.withColumn("sr_flag", finite_or_null("sr_flag"))
        if "sr_flag" in rides.columns
        else rides
    )


def decode_rides(records: DataFrame) -> DataFrame:
    """Return each record's decoded key, timestamp and ride fields."""
    return with_ride_fields(records).select(
        decode_utf8("msg_key").alias("msg_key"), "msg_time", *FHV.names
    )


def stream_topics_as_text(
    source: TopicSource, topic_names: Sequence[str] = (RIDES_TOPIC,)
) -> DataFrame:
    """Stream the given topics with keys and values decoded as text. Empty keys become null."""
    key = nullif(decode_utf8("msg_key"), lit(""))
    value = decode_utf8("msg_value")
    return source.subscribe(topic_names).select(
        "topic", key.alias("msg_key"), "msg_time", value.alias("msg_value")
    )


def read_topic_messages(topics: Topics, topic: str) -> DataFrame:
    """Batch-read the messages currently in ``topic``, with keys and values decoded as text."""
    return topics.read([topic]).select(
        "topic", *[decode_utf8(name).alias(name) for name in ("msg_key", "msg_value")]
    )


def start_mirror(source: TopicSource, sink: Topics, run: StreamRun) -> StreamingQuery:
    """Mirror the rides topic, rekeyed by pickup location, with the original key and timestamp in the value."""
    return publish_stream(
        decode_rides(source.subscribe([RIDES_TOPIC])),
        sink,
        MIRROR_TOPIC,
        run,
        key="pulocationid",
    )
