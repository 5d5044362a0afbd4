"""Data profiling for monthly files: column statistics, late-arriving trips and orphan location IDs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, months_between

from kerbline.feeds import DOUBLE, BIGINT, Feed
from kerbline.functions.numbers import finite_or_null_sql
from kerbline.functions.times import parse_month, truncate_to_month
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.services import union_by_name, explode_trip_endpoints


def _value_counts(trips: DataFrame, feed: Feed) -> DataFrame:
    """Count the occurrences of each value per file and numeric column.

    Integers stay in a separate column because large ones would lose precision as doubles. Values
    are grouped by column index, which is faster than grouping by column name.
    """
    numeric_columns = [
        (name, data_type)
        for name, data_type in feed.columns
        if data_type in (BIGINT, DOUBLE)
    ]
    stack_rows = [
        (
            f"{index}, {name}, double(NULL)"
            if data_type == BIGINT
            else f"{index}, bigint(NULL), {finite_or_null_sql(name)}"
        )
        for index, (name, data_type) in enumerate(numeric_columns)
    ]
    column_names = lit([name for name, _ in numeric_columns])
    return (
        trips.selectExpr(
            "source_month",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (number, whole, fractional)",
        )
        .groupBy("source_month", "number", "whole", "fractional")
        .count()
        .withColumns(
            {
                "service_type": lit(feed.label),
                "column_name": get(column_names, "number"),
            }
        )
    )


def profile_columns(trips_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute min, max, and null, negative and exact distinct counts for each numeric column per monthly file."""
    keys = ["service_type", "source_month", "column_name"]
    value_counts = union_by_name(
        _value_counts(trips, feed) for feed, trips in trips_by_feed.items()
    )
    return (
        value_counts.withColumn(
            "value", coalesce("fractional", col("whole").cast("double"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(value IS NULL, count, 0))").alias("null_count"),
            count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr("sum(IF(value < 0, count, 0))").alias("negative_count"),
        )
    )


def late_arrival_matrix(trips: DataFrame) -> DataFrame:
    """Count trips by service, pickup month and source month, with each pickup month's cumulative completeness."""
    trip_counts = (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(
            "service_type",
            truncate_to_month("pickup_datetime").alias("pickup_month"),
            "source_month",
        )
        .agg(count("*").alias("trip_count"))
    )
    month_window = Window.partitionBy("service_type", "pickup_month")
    cumulative_count = F.sum("trip_count").over(month_window.orderBy("source_month"))
    return trip_counts.select(
        "service_type",
        "pickup_month",
        "source_month",
        months_between(parse_month("source_month"), "pickup_month")
        .cast("int")
        .alias("months_late"),
        "trip_count",
        (cumulative_count / F.sum("trip_count").over(month_window)).alias(
            "share_complete"
        ),
    )


def orphan_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find trip location IDs missing from the zone lookup, with trip counts and first and last source month."""
    endpoints = explode_trip_endpoints(trips, "service_type", "source_month").filter(
        col("locationid").isNotNull()
    )
    return (
        endpoints.join(
            broadcast_if_small(zones.select("locationid")), "locationid", "left_anti"
        )
        .groupBy(
            "service_type",
            expr("IF(is_pickup, 'pickup', 'dropoff')").alias("trip_end"),
            "locationid",
        )
        .agg(
            count("*").alias("trip_count"),
            F.min("source_month").alias("first_source_month"),
            F.max("source_month").alias("last_source_month"),
        )
    )
