"""Approximate distinct counts, quantiles and frequent routes using Spark's mergeable sketches."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
)

from kerbline.functions.numbers import finite_or_null
from kerbline.functions.times import truncate_to_month

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14

# Pre-merge per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 64


def daily_base_sketches(rides: DataFrame) -> DataFrame:
    """Count trips with an affiliated base and build a HyperLogLog sketch of those bases per pickup day."""
    affiliated_rides = rides.filter(
        col("pickup_datetime").isNotNull() & (col("affiliated_base_number") != "")
    )
    return affiliated_rides.groupBy(to_date("pickup_datetime").alias("day")).agg(
        count("*").alias("trip_count"),
        hll_sketch_agg("affiliated_base_number", _HLL_BITS).alias("bases"),
    )


def _merged_sketch_aggregates() -> list[Column]:
    estimate = hll_sketch_estimate(hll_union_agg("bases"))
    return [F.sum("trip_count").alias("trip_count"), estimate.alias("approx_bases")]


def estimate_bases_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and approximate distinct bases per day, per month and overall."""
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'all' END"
    ).alias("grain")
    rollup_df = (
        sketches.withColumn("month", truncate_to_month("day"))
        .rollup("month", "day")
        .agg(grain, *_merged_sketch_aggregates())
    )
    return rollup_df.select(
        "grain",
        coalesce("day", "month").alias("period_start"),
        "trip_count",
        "approx_bases",
    )


def estimate_bases_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the trip count and approximate distinct base count for an inclusive date range."""
    return sketches.filter(col("day").between(start_date, end_date)).agg(
        *_merged_sketch_aggregates()
    )


def estimate_fare_percentiles(
    trips: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 of ``total_amount`` per service and month, within ``rank_error``."""
    percentiles = percentile_approx(
        "amount", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        trips.withColumn("amount", finite_or_null("total_amount"))
        .dropna(subset=["pickup_datetime", "amount"])
        .groupBy(
            "service_type", truncate_to_month("pickup_datetime").alias("pickup_month")
        )
        .agg(count("*"), percentiles[0], percentiles[1], percentiles[2])
        .toDF("service_type", "pickup_month", "trip_count", "p50", "p90", "p99")
    )


def find_frequent_routes(trips: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every route whose fraction of all trips exceeds ``min_support``, and none below half of that.

    A frequent-items sketch with ``20 / min_support`` counters overestimates by less than ``min_support / 5``.
    """
    num_counters = math.ceil(20 / min_support)
    route_sql = "concat(pulocationid, ' ', dolocationid)"
    partial_sketches = (
        trips.dropna(subset=["pulocationid", "dolocationid"])
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("trips"),
            expr(f"approx_top_k_accumulate({route_sql}, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input produces no rows: an empty sketch cannot be combined.
    merged_df = partial_sketches.groupBy(lit("all")).agg(
        F.sum("trips").alias("total_trips"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_routes = merged_df.selectExpr(
        "total_trips",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))",
    )
    return top_routes.filter(
        col("count") >= 0.75 * min_support * col("total_trips")
    ).selectExpr(
        "bigint(split_part(item, ' ', 1)) AS pulocationid",
        "bigint(split_part(item, ' ', 2)) AS dolocationid",
        "count AS approx_trips",
        "total_trips",
    )
