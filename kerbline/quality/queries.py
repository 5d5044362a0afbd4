"""Queries that run data quality checks on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.feeds import FHV, TAXI_FEEDS
from kerbline.plans.warehouse import Warehouse, with_inputs
from kerbline.quality import (
    bases,
    files,
    lateness,
    profiles,
    reconciliation,
    staleness,
    validation,
)
from kerbline.sources import catalog
from kerbline.sources.tables import LandedTables
from kerbline.workspace import create_unique_namespace


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each monthly file and flag schema drift within each service."""
    tables = LandedTables(spark, data_dir)
    return files.infer_schemas(tables.files(), tables.lines())


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines that cannot be loaded to a quarantine table, with their rejection reasons."""
    tables = LandedTables(spark, data_dir)
    rejected_lines = files.find_rejected_lines(tables.files(), tables.lines())
    return catalog.replace_table(
        rejected_lines, f"{create_unique_namespace(spark, 'quality')}.quarantined_lines"
    )


def monthly_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly completeness per service, flagging missing, unloadable, empty and low-volume months."""
    tables = LandedTables(spark, data_dir)
    return files.check_feed_completeness(tables.files(), tables.lines())


def model_reconciliation(
    spark: SparkSession, data_dir: str, built_until: str = "2019-12"
) -> DataFrame:
    """Build the taxi models from files through ``built_until`` and find the months that later files make stale."""
    tables = LandedTables(spark, data_dir)
    model_namespace = create_unique_namespace(spark, "models")
    landed_namespace = create_unique_namespace(spark, "trips")
    tables.expose(landed_namespace, TAXI_FEEDS)

    def replace_source_views(predicate: str) -> None:
        for table in (feed.source_table for feed in TAXI_FEEDS):
            catalog.replace_view(
                spark,
                f"{model_namespace}.{table}",
                f"SELECT * FROM {landed_namespace}.{table} WHERE {predicate}",
            )

    warehouse = Warehouse(spark, source=model_namespace, target=model_namespace)
    replace_source_views(f"source_month <= {catalog.sql_string_literal(built_until)}")
    warehouse.build(tables.zones(), with_inputs("monthly_zone_revenue"))
    replace_source_views("true")
    return staleness.reconcile_models(warehouse)


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric trip column per monthly file."""
    return profiles.profile_columns(LandedTables(spark, data_dir).by_feed())


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split taxi trips into an accepted and a quarantine table, and count the failures."""
    tables = LandedTables(spark, data_dir)
    namespace = create_unique_namespace(spark, "quality")
    return validation.validate_trips(
        tables.taxi_trips(),
        tables.zones(),
        f"{namespace}.accepted_trips",
        f"{namespace}.quarantined_trips",
    )


def fact_attrition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how many rows of each monthly file are dropped and how many reach the fact tables."""
    tables = LandedTables(spark, data_dir)
    return reconciliation.compute_fact_attrition(tables.by_feed(), tables.zones())


def trip_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate taxi trip keys and summarize the rows that staging would deduplicate."""
    return reconciliation.find_key_conflicts(LandedTables(spark, data_dir).taxi_trips())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report taxi refunds and whether they have a matching charge."""
    return reconciliation.match_refunds(LandedTables(spark, data_dir).taxi_trips())


def orphan_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs that trips reference but that are missing from the zone lookup."""
    tables = LandedTables(spark, data_dir)
    return profiles.orphan_location_ids(tables.all_trips(), tables.zones())


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pickup month's cumulative completeness after each monthly file."""
    return profiles.late_arrival_matrix(LandedTables(spark, data_dir).all_trips())


def base_number_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a directory of for-hire bases, merging variants of each base number."""
    return bases.build_base_directory(LandedTables(spark, data_dir).trips(FHV))


def base_reporting_gaps(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Find gaps of a week or more in which a dispatching base reported no trips."""
    return bases.find_reporting_gaps(LandedTables(spark, data_dir).trips(FHV), year)


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile record lateness on each topic, to help evaluate the streaming watermark delay."""
    return lateness.profile_lateness(LandedTables(spark, data_dir).records())
