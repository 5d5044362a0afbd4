"""Queries that build models from a directory of landed tables and publish them in a dedicated namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from kerbline.feeds import TAXI_FEEDS
from kerbline.plans.revenue import IncrementalMart, build_revenue_mart_from_landed
from kerbline.plans.warehouse import STAGING_MODELS, Warehouse, with_inputs
from kerbline.sources import catalog
from kerbline.sources.tables import LandedTables
from kerbline.workspace import generate_folder_path, create_unique_namespace, stored


def build_warehouse_for_model(tables: LandedTables, model: str) -> Warehouse:
    """Create a warehouse over the landed tables and build ``model`` and its upstream dependencies."""
    models = with_inputs(model)
    namespace = create_unique_namespace(tables.spark, "models")
    tables.expose(
        namespace,
        [
            feed
            for feed, staging_model in STAGING_MODELS.items()
            if staging_model in models
        ],
    )
    warehouse = Warehouse(tables.spark, source=namespace, target=namespace)
    warehouse.build(tables.zones(), models)
    return warehouse


def _build_and_read_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return build_warehouse_for_model(LandedTables(spark, data_dir), model).read(model)


def stg_green_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the green staging view: deduplicate by vendor and pickup time, cast types, and add keys and labels."""
    return _build_and_read_model(spark, data_dir, "stg_green_tripdata")


def stg_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yellow staging view, which has the same schema as the green one."""
    return _build_and_read_model(spark, data_dir, "stg_yellow_tripdata")


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of all for-hire trips, with surrogate keys and typed columns."""
    return _build_and_read_model(spark, data_dir, "stg_fhv_trips")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the taxi fact table, partitioned by pickup day."""
    return _build_and_read_model(spark, data_dir, "fact_trips")


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the for-hire fact table, partitioned by pickup day, without building the taxi models."""
    return _build_and_read_model(spark, data_dir, "fact_fhv_trips")


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart table of revenue, trip counts and averages per pickup zone name, month and taxi service."""
    tables = LandedTables(spark, data_dir)
    mart = build_revenue_mart_from_landed(tables.by_feed(TAXI_FEEDS), tables.zones())
    return catalog.replace_table(
        mart, f"{create_unique_namespace(spark, 'models')}.monthly_zone_revenue"
    )


def incremental_revenue_refresh(
    spark: SparkSession, data_dir: str, first_load_until: str = "2019-12"
) -> DataFrame:
    """Load the mart through ``first_load_until``, refresh it with later source months, and compare trip counts."""
    tables = LandedTables(spark, data_dir)
    trips_by_feed = tables.by_feed(TAXI_FEEDS)
    zones = tables.zones()
    is_initial_load = col("source_month") <= first_load_until
    join_key = struct("revenue_zone", "revenue_month", "service_type").alias("key")

    mart = IncrementalMart(spark, generate_folder_path(spark, "revenue"))
    mart.refresh(
        {feed: trips.filter(is_initial_load) for feed, trips in trips_by_feed.items()},
        zones,
    )
    initial_snapshot = stored(
        mart.read().select(join_key, col("total_monthly_trips").alias("trips_before")),
        "first-mart",
    )
    mart.refresh(
        {feed: trips.filter(~is_initial_load) for feed, trips in trips_by_feed.items()},
        zones,
    )

    metric_columns = ["total_monthly_trips", "revenue_monthly_total_amount"]
    comparison = (
        mart.read()
        .select(join_key, *metric_columns)
        .join(initial_snapshot, "key", "left")
    )
    return comparison.select(
        "key.*", *metric_columns, coalesce("trips_before", lit(0)).alias("trips_before")
    )
