"""Windowed ride counts per pickup location, based on the record timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, window
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.messages import deserialize_messages
from kerbline.functions.times import epoch_hour
from kerbline.operators.joins import known_zones
from kerbline.operators.ranking import first_per_group, top_n_per_group
from kerbline.sources.partitions import PartitionedFolder
from kerbline.sources.topics import RECORD_ORDER, Topics, TopicSource
from kerbline.streaming.rides import (
    METRICS_TOPIC,
    RIDES_TOPIC,
    publish_stream,
    start_mirror,
    with_ride_fields,
)
from kerbline.streaming.runs import (
    SHORT_WATERMARK_DELAY,
    StreamRun,
    with_watermark,
    upsert_into,
)

# Metrics message schema, in serialized field order.
_COUNT_SCHEMA = (
    "window_start timestamp, window_end timestamp, pulocationid int, ride_count bigint"
)
_COUNT_KEY = ("window_start", "window_end", "pulocationid")


def _pickups(source: TopicSource) -> DataFrame:
    return with_ride_fields(source.subscribe([RIDES_TOPIC]), only=["pulocationid"])


def count_rides_by_window(
    rides: DataFrame,
    window_duration: str = "10 seconds",
    slide_duration: str | None = None,
    lateness: timedelta = SHORT_WATERMARK_DELAY,
    time_col: str = "msg_time",
) -> DataFrame:
    """Count rides per window and pickup location. Null locations form their own group.

    The watermark trails the latest event time by ``lateness``. Once it passes the end of a
    window, that window's state is evicted and late rides for it are dropped.
    """
    counts = (
        with_watermark(rides, lateness, time_col)
        .groupBy(window(time_col, window_duration, slide_duration), "pulocationid")
        .count()
    )
    return counts.select("window.start", "window.end", "pulocationid", "count").toDF(
        *_COUNT_KEY, "ride_count"
    )


def start_metrics(source: TopicSource, sink: Topics, run: StreamRun) -> StreamingQuery:
    """Publish each update to a ten-second window count to the metrics topic, keyed by pickup location."""
    counts = count_rides_by_window(_pickups(source))
    return publish_stream(
        counts, sink, METRICS_TOPIC, run, key="pulocationid", output_mode="update"
    )


def start_relay(
    source: TopicSource,
    sink: Topics,
    run: StreamRun,
    metrics: bool = False,
    mirror: bool = False,
) -> StreamingQuery:
    """Start the metrics job or the mirror job (the default). The two cannot share a checkpoint."""
    if metrics and mirror:
        raise ValueError(
            "choose either metrics or mirror; each needs a checkpoint of its own"
        )
    return (start_metrics if metrics else start_mirror)(source, sink, run)


def with_metric_fields(records: DataFrame) -> DataFrame:
    """Add the deserialized metric fields, dropping records with a null window bound or count."""
    return deserialize_messages(records, _COUNT_SCHEMA).dropna(
        subset=["window_start", "window_end", "ride_count"]
    )


def get_latest_metrics(records: DataFrame) -> DataFrame:
    """Return the latest metrics record for each window and location in a batch."""
    return first_per_group(
        with_metric_fields(records), _COUNT_KEY, [desc(name) for name in RECORD_ORDER]
    )


def _window_hour() -> Column:
    return epoch_hour("window_start").alias("window_hour")


class LatestCounts:
    """A table at ``path`` with the latest count per window and location from the metrics topic."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_COUNT_SCHEMA}, msg_time timestamp, msg_partition bigint, msg_offset bigint, window_hour bigint"
        self._hours = PartitionedFolder(spark, path, schema, "window_hour")

    def follow(self, source: TopicSource, run: StreamRun) -> StreamingQuery:
        """Upsert each micro-batch into the table. Counts are overwritten, never summed."""
        records = with_metric_fields(source.subscribe([METRICS_TOPIC]))
        counts = records.select(
            *_COUNT_KEY, "ride_count", *RECORD_ORDER, _window_hour()
        )
        return upsert_into(counts, self._hours, _COUNT_KEY, RECORD_ORDER, run)

    def read(self) -> DataFrame:
        """Return each count with its publish timestamp as ``updated_at``."""
        return self._hours.read().select(
            *_COUNT_KEY, "ride_count", col("msg_time").alias("updated_at")
        )


class BusiestZones:
    """A table at ``path`` with ride counts per location over five-minute windows that slide every minute."""

    def __init__(self, spark: SparkSession, path: str):
        self._hours = PartitionedFolder(
            spark, path, f"{_COUNT_SCHEMA}, window_hour bigint", "window_hour"
        )

    def follow(
        self,
        source: TopicSource,
        run: StreamRun,
        lateness: timedelta = SHORT_WATERMARK_DELAY,
    ) -> StreamingQuery:
        """Upsert updated counts into the table. A window is finalized ``lateness`` after it ends."""
        counts = count_rides_by_window(
            _pickups(source), "5 minutes", "1 minute", lateness
        )
        return upsert_into(
            counts.select("*", _window_hour()),
            self._hours,
            _COUNT_KEY,
            ["ride_count"],
            run,
        )

    def read(self, zones: DataFrame, places: int = 3) -> DataFrame:
        """Return the busiest known zones per window, including open windows. Ties are broken by lowest ID."""
        zone_names = known_zones(zones).select("locationid", "zone")
        counts = self._hours.read().join(
            zone_names, col("pulocationid") == col("locationid")
        )
        top_zones = top_n_per_group(
            counts, ["window_start"], [desc("ride_count"), "pulocationid"], places
        )
        return top_zones.select(
            "window_start", "window_end", "place", "pulocationid", "zone", "ride_count"
        )
