"""Detect stale models by reconciling them against their source trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_date

from kerbline.feeds import TAXI_FEEDS
from kerbline.functions.numbers import exact_sum, zero_if_null
from kerbline.functions.times import truncate_to_month
from kerbline.operators.services import union_by_name
from kerbline.plans.facts import build_narrow_taxi_facts
from kerbline.plans.warehouse import Warehouse

_LAYERS = ("source", "fact", "mart")


def reconcile_models(warehouse: Warehouse) -> DataFrame:
    """Compare taxi trip counts and revenue across the source, fact and mart layers, per service and pickup month.

    ``in_step`` is false for a month if files were loaded after the last build, or if a build was interrupted.
    """
    sources = {feed: warehouse.source_trips(feed) for feed in TAXI_FEEDS}
    expected_facts = build_narrow_taxi_facts(
        sources, warehouse.read("dim_zones"), "total_amount"
    )
    totals = [
        facts.groupBy(
            "service_type", truncate_to_month("pickup_datetime").alias("pickup_month")
        ).agg(
            count("*").alias(f"{layer}_trips"),
            exact_sum(facts, "total_amount").alias(f"{layer}_amount"),
        )
        for layer, facts in {
            "source": expected_facts,
            "fact": warehouse.read("fact_trips"),
        }.items()
    ]
    mart = warehouse.read("monthly_zone_revenue").select(
        "service_type",
        to_date("revenue_month").alias("pickup_month"),
        col("total_monthly_trips").alias("mart_trips"),
        col("revenue_monthly_total_amount").alias("mart_amount"),
    )
    source_totals, fact_totals, mart_totals = (
        struct(f"{layer}_trips", f"{layer}_amount") for layer in _LAYERS
    )
    return (
        union_by_name([*totals, mart])
        .groupBy("service_type", "pickup_month")
        .agg(
            *[
                coalesce(F.sum(f"{layer}_trips"), lit(0)).alias(f"{layer}_trips")
                for layer in _LAYERS
            ],
            *[
                zero_if_null(F.sum(f"{layer}_amount")).alias(f"{layer}_amount")
                for layer in _LAYERS
            ],
        )
        .withColumn(
            "in_step", (source_totals == fact_totals) & (fact_totals == mart_totals)
        )
    )
