"""Reports on fleet utilisation and dispatching base activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    struct,
    to_date,
    when,
)

from kerbline.functions.codes import base_number
from kerbline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    has_valid_duration,
    truncate_to_month,
    epoch_seconds,
)
from kerbline.operators.joins import filter_known_zones, with_known_zone
from kerbline.operators.ranking import top_n_per_group
from kerbline.operators.sequences import (
    replicate_to_buckets,
    merge_spans,
    with_running_aggregate,
)
from kerbline.operators.services import explode_trip_endpoints


def base_market_share(trips: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` dispatching bases by trip count per month and pickup borough, with their market share."""
    keys = ["pickup_month", "pickup_borough"]
    by_base = (
        with_known_zone(trips, zones, "pulocationid", "pickup")
        .withColumns(
            {
                "pickup_month": truncate_to_month("pickup_datetime"),
                "base_number": base_number("dispatching_base_num"),
            }
        )
        .dropna(subset=["pickup_datetime", "base_number"])
        .groupBy(*keys, "base_number")
        .agg(count("*").alias("trip_count"))
    )
    totals = by_base.groupBy(*keys).agg(
        F.sum("trip_count").alias("trips"), count("*").alias("market_bases")
    )
    top_bases = top_n_per_group(
        by_base, keys, [desc("trip_count"), "base_number"], top_n
    )
    share = (col("trip_count") / col("trips")).alias("market_share")
    return top_bases.join(totals, keys).select(
        *keys, "place", "base_number", "trip_count", share, "market_bases"
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per service and day, and when it is first reached.

    Concurrency is measured at pickup times as a running sum of pickups minus dropoffs, computed in
    parallel over hourly buckets. Trips longer than 24 hours are excluded as clock errors.
    """
    endpoints = explode_trip_endpoints(
        trips.filter(has_valid_duration()), "service_type"
    )
    # The hourly totals and the running sum need the same two counts, so they share one scan and its shuffle.
    count_exprs = count_if("is_pickup").alias("started"), count("*").alias("ends")
    event_counts = endpoints.groupBy("moment", "service_type").agg(*count_exprs)
    deltas = event_counts.withColumn("change", expr("2 * started - ends")).drop("ends")
    hour_bucket = floor(epoch_seconds("moment") / SECONDS_PER_HOUR)
    concurrency = with_running_aggregate(
        deltas, "under_way", F.sum, "change", ["service_type"], "moment", hour_bucket
    )
    return (
        concurrency.filter(col("started") > 0)
        .groupBy("service_type", to_date("moment").alias("pickup_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            min_by("moment", struct(-col("under_way"), "moment")).alias("peak_time"),
            F.sum("started").alias("trips_started"),
        )
    )


def wait_for_next_pickup(
    trips: DataFrame, zones: DataFrame, max_wait_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count dropoffs followed by a pickup in the same zone within ``max_wait_seconds``, and average the wait.

    Results are grouped by known zone and hour of day. Events are pre-aggregated per second, then
    partitioned by zone and day and scanned in descending time order. Each partition also includes
    the start of the next day.
    """
    bucket_seconds = max(SECONDS_PER_DAY, max_wait_seconds)
    events = (
        filter_known_zones(explode_trip_endpoints(trips), zones, "locationid")
        .filter(col("moment").isNotNull())
        .groupBy("locationid", epoch_seconds("moment").alias("second"))
        .agg(
            bool_or("is_pickup").alias("has_pickup"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
    )
    second = col("second")
    event_bucket = floor(second / bucket_seconds)
    bucketed = replicate_to_buckets(
        events,
        "stretch",
        floor((second - max_wait_seconds) / bucket_seconds),
        event_bucket,
    )
    desc_window = Window.partitionBy("stretch", "locationid").orderBy(second.desc())
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    waits = bucketed.withColumn(
        "wait", F.min(when(col("has_pickup"), second)).over(lookahead_window) - second
    )
    matched_dropoffs = when(col("wait") <= max_wait_seconds, col("dropoffs"))
    return (
        waits.filter((col("stretch") == event_bucket) & (col("dropoffs") > 0))
        .groupBy(
            "locationid",
            (pmod(second, SECONDS_PER_DAY) / SECONDS_PER_HOUR)
            .cast("int")
            .alias("dropoff_hour"),
        )
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            coalesce(F.sum(matched_dropoffs), lit(0)).alias("followed"),
            (F.sum(matched_dropoffs * col("wait")) / F.sum(matched_dropoffs)).alias(
                "avg_wait_seconds"
            ),
        )
    )


def shared_ride_chains(trips: DataFrame) -> DataFrame:
    """Merge each base's overlapping shared rides into chains. Back-to-back rides do not count as overlapping.

    Intervals are first merged per day; a ride that spans midnight is replicated to both days and counted
    on the first. Only chains that cross midnight (at most two per day) are then merged per base.
    """
    spans = (
        trips.filter((col("sr_flag") == 1) & has_valid_duration())
        .groupBy(
            base_number("dispatching_base_num").alias("base_number"),
            col("pickup_datetime").alias("start"),
        )
        .agg(F.max("dropoff_datetime").alias("end"), count("*").alias("weight"))
        .filter(col("base_number").isNotNull())
    )
    first_day = to_date("start")
    last_day = to_date("end")
    by_day = replicate_to_buckets(spans, "day", first_day, last_day)
    by_day = by_day.withColumn(
        "weight", when(col("day") == first_day, col("weight")).otherwise(0)
    )
    daily = merge_spans(by_day, ["day", "base_number"])
    chains = merge_spans(
        daily.withColumn("day", when(first_day == last_day, col("day"))),
        ["day", "base_number"],
    )
    return chains.select("base_number", "start", "end", "weight").toDF(
        "base_number", "chain_start", "chain_end", "ride_count"
    )
