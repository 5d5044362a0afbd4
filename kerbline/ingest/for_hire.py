"""Warehouse tables of for-hire trips in several storage layouts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from kerbline.feeds import FHV, DOUBLE, STRING
from kerbline.ingest.landing import land_files, publish_tables
from kerbline.operators.services import union_by_name
from kerbline.reports import trips
from kerbline.sources import catalog, filesystem, trip_files
from kerbline.sources.lake import Lake

# The types that DataFrame libraries infer for these files when a month has null location IDs.
LOOSELY_TYPED_FHV = FHV.with_types(
    pickup_datetime=STRING,
    dropoff_datetime=STRING,
    pulocationid=DOUBLE,
    dolocationid=DOUBLE,
)


def partition_and_cluster(rides: DataFrame, table: str) -> None:
    """Write rides partitioned by pickup date and clustered by affiliated base, so filters on either skip data."""
    catalog.replace_daily_table(rides, table, cluster_by="affiliated_base_number")


def summarize_daily_partitions(partitioned: DataFrame) -> DataFrame:
    """Return the row count and the number and range of affiliated bases for each daily partition."""
    base_col = "affiliated_base_number"
    return (
        partitioned.groupBy(catalog.PICKUP_DATE_COLUMN, base_col)
        .count()
        .groupBy(catalog.PICKUP_DATE_COLUMN)
        .agg(
            F.sum("count").alias("row_count"),
            count(base_col).alias("distinct_bases"),
            F.min(base_col).alias("first_base"),
            F.max(base_col).alias("last_base"),
        )
    )


def build_csv_warehouse(
    spark: SparkSession, source: str, namespace: str, name: str = "fhv"
) -> dict[str, str]:
    """Publish the for-hire CSV files in ``source`` in three layouts, and return each layout's table name.

    An external table reads the raw lines in place. A view parses the valid lines into typed columns,
    and the plain and partitioned tables are materialized from that view.
    """
    table = f"{namespace}.{name}"
    layouts = {
        "external": f"{table}_external",
        "plain": table,
        "partitioned": f"{table}_partitioned",
    }
    options = {"pathGlobFilter": trip_files.file_glob(FHV)}
    catalog.create_namespace(spark, namespace)
    catalog.replace_external_table(
        spark,
        f"{table}_lines",
        filesystem.qualify_path(spark, source),
        trip_files.LINE_SCHEMA,
        "text",
        options,
    )
    catalog.replace_view(
        spark, layouts["external"], trip_files.valid_trips_sql(f"{table}_lines", FHV)
    )
    unpartitioned = catalog.replace_table(
        spark.table(layouts["external"]), layouts["plain"]
    )
    partition_and_cluster(unpartitioned, layouts["partitioned"])
    return layouts


def compare_layouts(
    spark: SparkSession, layouts: Mapping[str, str], start: str, end: str
) -> DataFrame:
    """Compute the same four metrics for each layout's table. The results must match across layouts."""

    def compute_metrics(layout: str, rides: DataFrame) -> DataFrame:
        overall_metrics = rides.agg(
            count("*").alias("row_count"),
            count_distinct("affiliated_base_number").alias("distinct_bases"),
            count_if(trips.has_no_location()).alias("trips_without_locations"),
        )
        period_metrics = trips.distinct_bases_between(rides, start, end).toDF(
            "distinct_bases_between"
        )
        return union_by_name([overall_metrics, period_metrics]).select(
            lit(layout).alias("layout"), "*"
        )

    metrics = union_by_name(
        compute_metrics(layout, spark.table(table)) for layout, table in layouts.items()
    )
    return metrics.groupBy("layout").agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )


def convert_to_parquet(
    spark: SparkSession, source: str, destination: str, table: str
) -> DataFrame:
    """Convert all for-hire files in ``source`` to `LOOSELY_TYPED_FHV` Parquet and publish it as ``table``."""
    lake = Lake(spark, destination)
    land_files(lake, LOOSELY_TYPED_FHV, trip_files.find_files(spark, source, FHV))
    return publish_tables(lake, LOOSELY_TYPED_FHV, table)
