"""Streaming status and activity sessions per dispatching base, computed from the rides topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    size,
    struct,
    unix_micros,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.codes import base_number
from kerbline.functions.times import MICROS_PER_SECOND, epoch_hour
from kerbline.operators.ranking import first_per_group
from kerbline.operators.sequences import merge_spans
from kerbline.sources.batches import BatchFolder
from kerbline.sources.partitions import PartitionedFolder
from kerbline.sources.topics import RECORD_ORDER, TopicSource
from kerbline.streaming.rides import RIDES_TOPIC, with_ride_fields
from kerbline.streaming.runs import (
    LONG_WATERMARK_DELAY,
    StreamRun,
    with_watermark,
    upsert_into,
)


def stream_base_rides(source: TopicSource, *fields: str) -> DataFrame:
    """Stream the rides that have a dispatching base, with ``base_number`` and the given ride fields."""
    rides = with_ride_fields(
        source.subscribe([RIDES_TOPIC]), only=["dispatching_base_num", *fields]
    )
    return rides.withColumn("base_number", base_number("dispatching_base_num")).filter(
        isnotnull("base_number")
    )


class BaseStatus:
    """A changelog at ``path`` with the running totals and latest ride of the bases updated in each micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "base_number string, ride_count bigint, shared_rides bigint, pickup_locations bigint, "
            "last_seen timestamp, last_dolocationid int"
        )
        self.changes = BatchFolder(spark, path, schema)

    def follow(self, source: TopicSource, run: StreamRun) -> StreamingQuery:
        """Start the query that appends status updates to the changelog.

        State per base is a few scalars and a set of location IDs, so it does not grow with the ride count.
        """
        latest_ride = F.max(struct(*RECORD_ORDER, "dolocationid"))
        status = (
            stream_base_rides(source, "pulocationid", "dolocationid", "sr_flag")
            .groupBy("base_number")
            .agg(
                count("*").alias("ride_count"),
                count_if(col("sr_flag") == 1).alias("shared_rides"),
                size(collect_set("pulocationid"))
                .cast("bigint")
                .alias("pickup_locations"),
                latest_ride["msg_time"].alias("last_seen"),
                latest_ride["dolocationid"].alias("last_dolocationid"),
            )
        )
        return run.start(status.writeStream.foreachBatch(self.changes.append), "update")

    def read(self) -> DataFrame:
        """Return the current status of every base."""
        return first_per_group(
            self.changes.read(), ["base_number"], [desc("ride_count")]
        )


class BaseSessions:
    """Activity sessions per base, stored at ``path``. A gap of over ``gap_minutes`` between pickups ends a session.

    Spark's session windows would need a watermark on pickup time, which a single outlier could
    advance by decades, and would shuffle all rides of a large base to one task. Instead, the state
    holds partial sessions: a base's first pickup, last pickup and ride count per time bucket. Buckets
    are as wide as the gap, so none can span two sessions and reads only need to merge adjacent
    partial sessions. These are also grouped by the hour of ``msg_time`` so old state can be evicted.
    """

    _PIECE_KEY = ("slot", "base_number", "sent_hour")

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        schema = "slot bigint, base_number string, start timestamp, end timestamp, weight bigint, sent_hour bigint"
        self._pieces = PartitionedFolder(spark, path, schema, "sent_hour")
        self._gap_seconds = 60 * gap_minutes

    def follow(
        self,
        source: TopicSource,
        run: StreamRun,
        lateness: timedelta = LONG_WATERMARK_DELAY,
    ) -> StreamingQuery:
        """Start upserting partial sessions. Records later than the watermark delay ``lateness`` may be dropped."""
        time_bucket = floor(unix_seconds("pickup_datetime") / self._gap_seconds).alias(
            "slot"
        )
        partial_sessions = (
            with_watermark(stream_base_rides(source, "pickup_datetime"), lateness)
            .filter(col("pickup_datetime").isNotNull())
            .groupBy(time_bucket, "base_number", window("msg_time", "1 hour"))
            .agg(
                F.min("pickup_datetime").alias("start"),
                F.max("pickup_datetime").alias("end"),
                count("*").alias("weight"),
            )
            .withColumn("sent_hour", epoch_hour("window.start"))
            .drop("window")
        )
        return upsert_into(
            partial_sessions, self._pieces, self._PIECE_KEY, ["weight"], run
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""

        def is_within_gap(start: Column, session_end: Column) -> Column:
            return (
                unix_micros(start) - unix_micros(session_end)
                <= self._gap_seconds * MICROS_PER_SECOND
            )

        sessions = merge_spans(self._pieces.read(), ["base_number"], is_within_gap)
        return sessions.toDF("base_number", "first_pickup", "last_pickup", "ride_count")
