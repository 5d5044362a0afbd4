"""Lateness metrics for out-of-order records in a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, shiftright, unix_micros

from kerbline.operators.sequences import with_running_aggregate

# Topics have few partitions, so each is split into buckets of 2**16 offsets for parallelism.
_OFFSET_BUCKET_BITS = 16


def profile_lateness(records: DataFrame) -> DataFrame:
    """Summarize, per topic partition, how far records lag behind the running maximum timestamp in offset order."""
    keys = ["topic", "msg_partition"]
    record_times = records.select(
        *keys, "msg_offset", unix_micros("msg_time").alias("sent")
    )
    offset_bucket = shiftright("msg_offset", _OFFSET_BUCKET_BITS)
    lateness_ms = expr("(newest - sent) DIV 1000")
    return (
        with_running_aggregate(
            record_times, "newest", F.max, "sent", keys, "msg_offset", offset_bucket
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("records"),
            count_if(lateness_ms > 0).alias("out_of_order"),
            count_if(lateness_ms > 15_000).alias("over_15_seconds"),
            count_if(lateness_ms > 300_000).alias("over_5_minutes"),
            F.max(lateness_ms).alias("max_lateness_ms"),
        )
    )
