"""Entry points that run each report on a directory of landed tables with default parameters."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.feeds import FHV, GREEN, TAXI_FEEDS
from kerbline.plans.facts import for_hire_facts, build_narrow_taxi_facts
from kerbline.plans.staging import stage
from kerbline.reports import demand, fleet, revenue, routes
from kerbline.sources.tables import LandedTables


def _load_taxi_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    tables = LandedTables(spark, data_dir)
    return build_narrow_taxi_facts(tables.by_feed(TAXI_FEEDS), tables.zones(), *columns)


def monthly_service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's share of trips per month and pickup borough."""
    tables = LandedTables(spark, data_dir)
    for_hire = for_hire_facts(stage(tables.trips(FHV), FHV), tables.zones())
    return demand.monthly_service_share(_load_taxi_facts(spark, data_dir), for_hire)


def borough_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi revenue by service, borough and zone, with subtotals."""
    return revenue.borough_revenue_subtotals(
        _load_taxi_facts(spark, data_dir, "total_amount", "tip_amount")
    )


def zone_revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's monthly taxi revenue month over month and year over year."""
    return revenue.zone_revenue_year_over_year(
        _load_taxi_facts(spark, data_dir, "total_amount")
    )


def payment_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment method shares and tip rates per taxi service and month."""
    columns = ["payment_type_description", "fare_amount", "tip_amount"]
    return revenue.payment_tip_mix(_load_taxi_facts(spark, data_dir, *columns))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix of taxi trips."""
    return revenue.route_matrix(_load_taxi_facts(spark, data_dir, "total_amount"))


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups for all three services per zone, weekday and hour."""
    tables = LandedTables(spark, data_dir)
    return demand.weekly_demand_profile(tables.all_trips(), tables.zones())


def daily_demand_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 1, 1),
    last_day: date = date(2020, 12, 31),
) -> DataFrame:
    """Return gap-filled daily taxi pickups per borough, for identifying spikes and drops in demand."""
    tables = LandedTables(spark, data_dir)
    return demand.daily_demand_trend(
        tables.taxi_trips(), tables.zones(), first_day, last_day
    )


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net taxi flow (arrivals minus departures) per zone and hour."""
    tables = LandedTables(spark, data_dir)
    return demand.zone_hourly_net_flow(tables.taxi_trips(), tables.zones())


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles per route across all three services."""
    tables = LandedTables(spark, data_dir)
    return routes.route_duration_percentiles(tables.all_trips(), tables.zones())


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi trips whose fare is an outlier for their route."""
    return routes.fare_outliers_by_route(LandedTables(spark, data_dir).taxi_trips())


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the taxi trips per route that could have shared a cab."""
    return routes.poolable_trips(_load_taxi_facts(spark, data_dir))


def base_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five dispatching bases by trip count per month and pickup borough."""
    tables = LandedTables(spark, data_dir)
    return fleet.base_market_share(tables.trips(FHV), tables.zones())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per service and day."""
    return fleet.peak_concurrent_trips(LandedTables(spark, data_dir).all_trips())


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the wait between a taxi dropoff and the next pickup in the same zone."""
    tables = LandedTables(spark, data_dir)
    return fleet.wait_for_next_pickup(tables.taxi_trips(), tables.zones())


def shared_ride_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each base's overlapping shared rides into chains."""
    return fleet.shared_ride_chains(LandedTables(spark, data_dir).trips(FHV))
