"""Reports on trip durations, fares and pooling potential per route."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, floor

from kerbline.functions.numbers import to_cents, from_cents
from kerbline.functions.times import (
    SECONDS_PER_HOUR,
    trip_duration_seconds,
    epoch_seconds,
)
from kerbline.operators.joins import broadcast_if_small, filter_known_zones
from kerbline.operators.ranking import exact_quantiles
from kerbline.operators.sequences import replicate_to_buckets
from kerbline.workspace import stored

ROUTE_KEYS = ("pulocationid", "dolocationid")


def route_duration_percentiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum of positive trip durations between known zones."""
    durations = trips.select(
        *ROUTE_KEYS, trip_duration_seconds().alias("seconds")
    ).filter(col("seconds") > 0)
    quantiles = {
        "median_seconds": Fraction(1, 2),
        "p90_seconds": Fraction(9, 10),
        "max_seconds": Fraction(1),
    }
    routes = exact_quantiles(
        filter_known_zones(durations, zones, *ROUTE_KEYS),
        ROUTE_KEYS,
        "seconds",
        quantiles,
    )
    return routes.withColumnRenamed("value_count", "trip_count")


def fare_outliers_by_route(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles.

    Only positive fares are considered, and only routes with at least ``min_trips`` such fares.
    """
    fares = (
        trips.dropna(subset=ROUTE_KEYS)
        .withColumn("fare", to_cents("fare_amount"))
        .filter(col("fare") > 0)
    )
    quartiles = exact_quantiles(
        fares, ROUTE_KEYS, "fare", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    quartiles = stored(
        quartiles.filter(col("value_count") >= min_trips), "fare-quartiles"
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    return (
        fares.join(broadcast_if_small(quartiles), list(ROUTE_KEYS))
        .filter(~col("fare").between(col("q1") - margin, col("q3") + margin))
        .select(
            "service_type",
            "vendorid",
            "pickup_datetime",
            *ROUTE_KEYS,
            from_cents("fare").alias("fare_amount"),
            from_cents("q1").alias("fare_q1"),
            from_cents("q3").alias("fare_q3"),
            col("value_count").alias("route_trips"),
        )
    )


def poolable_trips(facts: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Count the trips per route that start within ``within_seconds`` of another, and the number of such pairs.

    Pair counts come from running totals, which avoids a self-join. Each route is partitioned into time
    buckets of a few hours, with pickups near a boundary replicated to the adjacent bucket. Facts are
    unique per vendor and pickup time, so partition size is bounded even on the busiest route.
    """
    route_keys = ["pickup_locationid", "dropoff_locationid"]
    bucket_seconds = max(6 * SECONDS_PER_HOUR, 20 * within_seconds)
    pickup_epoch = epoch_seconds("pickup_datetime")
    bucketed = replicate_to_buckets(
        facts.filter(col("pickup_datetime").isNotNull()),
        "stretch",
        floor((pickup_epoch - within_seconds) / bucket_seconds),
        floor((pickup_epoch + within_seconds) / bucket_seconds),
    )

    def count_trips_until(bound: str) -> Column:
        frame = f"ORDER BY pickup_datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {bound}"
        return expr(
            f"count(*) OVER (PARTITION BY stretch, {', '.join(route_keys)} {frame})"
        )

    count_before_range = count_trips_until(
        f"'{within_seconds:d}.000001' SECOND PRECEDING"
    )
    count_through_range = count_trips_until(f"'{within_seconds:d}' SECOND FOLLOWING")
    return (
        bucketed.withColumns(
            {"too_early": count_before_range, "not_too_late": count_through_range}
        )
        .withColumn("partners", expr("not_too_late - too_early - 1"))
        .filter(col("stretch") == floor(pickup_epoch / bucket_seconds))
        .groupBy(*route_keys)
        .agg(
            count("*").alias("trip_count"),
            count_if(col("partners") > 0).alias("poolable_trips"),
            expr("sum(partners) DIV 2").alias("pair_count"),
        )
        .filter(col("pair_count") > 0)
    )
