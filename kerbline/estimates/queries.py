"""Approximate queries on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.estimates import sampling, sketches
from kerbline.feeds import FHV, TAXI_FEEDS
from kerbline.operators.services import union_services
from kerbline.sources.tables import LandedTables
from kerbline.workspace import stored

_SAMPLED_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "total_amount",
)


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct affiliated bases per day, per month and overall from materialized daily sketches."""
    daily_sketches = stored(
        sketches.daily_base_sketches(LandedTables(spark, data_dir).trips(FHV)),
        "daily-bases",
    )
    return sketches.estimate_bases_per_period(daily_sketches)


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the total taxi fare per service and month."""
    return sketches.estimate_fare_percentiles(
        LandedTables(spark, data_dir).taxi_trips()
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes with their approximate trip counts."""
    return sketches.find_frequent_routes(LandedTables(spark, data_dir).all_trips())


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of taxi trips (1% by default), stratified by service and source month."""
    tables = LandedTables(spark, data_dir)
    trips = union_services(
        {feed: sampling.with_row_address_id(tables.trips(feed)) for feed in TAXI_FEEDS}
    )
    strata_cols = ["service_type", "source_month"]
    return sampling.stratified_sample(
        trips.select(*strata_cols, *_SAMPLED_COLUMNS, "address"),
        strata_cols,
        one_in,
        seed,
    )
