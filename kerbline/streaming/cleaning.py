"""Streaming jobs that deduplicate the rides topic and load it into a fact table."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbline.functions.times import utc_date
from kerbline.operators.joins import with_both_zones
from kerbline.session import run_concurrently
from kerbline.sources.batches import BatchFolder
from kerbline.sources.catalog import PICKUP_DATE_COLUMN
from kerbline.sources.partitions import PartitionedFolder
from kerbline.sources.topics import RECORD_SCHEMA, TopicSource
from kerbline.streaming.rides import (
    RIDE_SCHEMA,
    RIDES_TOPIC,
    decode_rides,
    with_ride_fields,
)
from kerbline.streaming.runs import (
    LONG_WATERMARK_DELAY,
    StreamRun,
    with_watermark,
    held,
)

_FACT_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, affiliated_base_number string, dispatching_base_num string, "
    "sr_flag double, pickup_locationid int, pickup_borough string, pickup_zone string, "
    "dropoff_locationid int, dropoff_borough string, dropoff_zone string, "
    f"pickup_datetime timestamp, dropoff_datetime timestamp, {PICKUP_DATE_COLUMN} date, batch_no bigint"
)


def deduplicate_records(records: DataFrame, lateness: timedelta) -> DataFrame:
    """Deduplicate a stream by record time, key and value, emitting the first occurrence. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a record to one task. An aggregation combines
    them map-side, and a record is new if it was first and last seen in the same micro-batch.
    ``lateness`` is the watermark delay: older records are evicted from state and dropped if they arrive later.
    """
    watermarked = with_watermark(records, lateness).withColumn(
        "batch_time", current_timestamp()
    )
    aggregated = watermarked.groupBy("msg_time", "msg_key", "msg_value").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return aggregated.filter("is_new").drop("is_new")


class DistinctRides:
    """A table at ``path`` containing the deduplicated records of the rides topic."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchFolder(
            spark, path, f"msg_key string, msg_time timestamp, {RIDE_SCHEMA}"
        )

    def follow(
        self,
        source: TopicSource,
        run: StreamRun,
        lateness: timedelta = LONG_WATERMARK_DELAY,
    ) -> StreamingQuery:
        """Start appending decoded rides, deduplicating within the watermark delay ``lateness``."""
        rides = decode_rides(
            deduplicate_records(source.subscribe([RIDES_TOPIC]), lateness)
        )
        return run.start(rides.writeStream.foreachBatch(self._batches.append), "update")

    def read(self) -> DataFrame:
        """Return the key, record time and ride fields of every distinct record so far."""
        return self._batches.read()


class LiveFacts:
    """For-hire facts under ``path``, partitioned by UTC pickup date, plus rejected records with unmatched zones."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._facts = PartitionedFolder(
            spark, f"{path}/facts", _FACT_SCHEMA, PICKUP_DATE_COLUMN
        )
        self._rejects = BatchFolder(spark, f"{path}/rejects", RECORD_SCHEMA)

    def follow(
        self, source: TopicSource, zones: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Decode each ride record, join it to ``zones`` and write it exactly once to the facts or rejects table."""
        renames = {
            "pulocationid": "pickup_locationid",
            "dolocationid": "dropoff_locationid",
        }
        enriched = with_both_zones(
            with_ride_fields(source.subscribe([RIDES_TOPIC])).withColumnsRenamed(
                renames
            ),
            zones,
            "left",
        )
        return run.start(enriched.writeStream.foreachBatch(self._write), "append")

    def read(self) -> DataFrame:
        """Return the facts written so far, each with the partition and offset of its source record."""
        return self._facts.read().drop(PICKUP_DATE_COLUMN, "batch_no")

    def rejects(self) -> DataFrame:
        """Return the rejected records in their original form."""
        return self._rejects.read()

    def _write(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch idempotently. A retry overwrites the batch's own subpartition within each date."""
        has_known_zones = isnotnull("pickup_borough") & isnotnull("dropoff_borough")
        partition_columns = {
            PICKUP_DATE_COLUMN: utc_date("pickup_datetime"),
            "batch_no": lit(batch_no),
        }
        with held(batch_df):
            facts = batch_df.filter(has_known_zones).withColumns(partition_columns)
            facts = facts.select(*StructType.fromDDL(_FACT_SCHEMA).names).hint(
                "rebalance", PICKUP_DATE_COLUMN
            )
            rejects = batch_df.filter(~has_known_zones).select(
                *StructType.fromDDL(RECORD_SCHEMA).names
            )
            writes = [
                partial(self._facts.write, facts, ["batch_no"]),
                partial(self._rejects.append, rejects, batch_no),
            ]
            run_concurrently(self._spark, writes)
