"""Reconciliation checks: rows dropped from the fact tables, duplicate keys and refund matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from kerbline.feeds import TAXI_FEEDS, Feed
from kerbline.functions.numbers import to_cents, from_cents
from kerbline.operators.joins import (
    UNKNOWN_BOROUGH,
    broadcast_if_small,
    prefilter_by_keys,
)
from kerbline.operators.services import union_services, union_by_name
from kerbline.plans.staging import deduplicate_trips
from kerbline.workspace import stored

_STAGED_ROW_OUTCOMES = (
    "null_location",
    "unmatched_location",
    "unknown_borough",
    "fact_rows",
)


def compute_fact_attrition(
    trips_by_feed: Mapping[Feed, DataFrame], zones: DataFrame
) -> DataFrame:
    """Count the raw rows and the rows dropped by each modelling rule, per service and source month."""
    keys = ["service_type", "source_month"]
    flagged, staged = {}, {}
    for feed, trips in trips_by_feed.items():
        is_taxi = feed in TAXI_FEEDS
        flagged[feed] = trips.withColumn(
            "no_vendor", col("vendorid").isNull() if is_taxi else lit(False)
        )
        staged[feed] = (
            deduplicate_trips(trips, feed, [*feed.names, "source_month"])
            if is_taxi
            else trips
        )

    boroughs = broadcast_if_small(zones.select("locationid", "borough"))
    outcome = (
        when(isnull("pulocationid") | isnull("dolocationid"), "null_location")
        .when(
            isnull("pickup_borough") | isnull("dropoff_borough"), "unmatched_location"
        )
        .when(
            lit(UNKNOWN_BOROUGH).isin(col("pickup_borough"), col("dropoff_borough")),
            "unknown_borough",
        )
        .otherwise("fact_rows")
    )
    row_outcomes = (
        union_services(staged)
        .join(boroughs.toDF("pulocationid", "pickup_borough"), "pulocationid", "left")
        .join(boroughs.toDF("dolocationid", "dropoff_borough"), "dolocationid", "left")
        .select(*keys, outcome.alias("fate"))
    )
    return (
        union_by_name(
            [union_services(flagged).select(*keys, "no_vendor"), row_outcomes]
        )
        .groupBy(*keys)
        .agg(
            count("no_vendor").alias("raw_rows"),
            count_if("no_vendor").alias("no_vendor"),
            (count_if(~col("no_vendor")) - count("fate")).alias("duplicates"),
            *[
                count_if(col("fate") == name).alias(name)
                for name in _STAGED_ROW_OUTCOMES
            ],
        )
    )


def find_key_conflicts(trips: DataFrame) -> DataFrame:
    """Find duplicate taxi trip keys and classify them as exact copies, revisions or different trips.

    A count over a narrow projection finds the duplicate keys. Their rows are then reduced to distinct
    versions, grouped by route and finally by key. Each step partially aggregates before its shuffle,
    so no single task has to process all the rows of a hot key.
    """
    keys = ["pickup_datetime", "vendorid", "service_type"]
    route_cols = ["dropoff_datetime", "pulocationid", "dolocationid"]
    keyed_trips = trips.dropna(subset=keys)
    key_counts = keyed_trips.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.min("source_month").alias("first_source_month"),
        F.max("source_month").alias("last_source_month"),
    )
    duplicate_keys = stored(key_counts.filter(col("row_count") > 1), "repeated-keys")
    versions = (
        prefilter_by_keys(keyed_trips, duplicate_keys, keys)
        .drop("source_month")
        .distinct()
    )
    routes = versions.groupBy(*keys, *route_cols).count()
    distinct_counts = routes.groupBy(*keys).agg(
        F.sum("count").alias("versions"), count("*").alias("routes")
    )
    return duplicate_keys.join(distinct_counts, keys).selectExpr(
        *reversed(keys),
        "row_count",
        "versions",
        "routes",
        "CASE WHEN versions = 1 THEN 'copies' WHEN routes = 1 THEN 'revised' ELSE 'different_trips' END AS conflict",
        "first_source_month",
        "last_source_month",
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds to charges for the same trip and amount. Each charge offsets at most one refund."""
    keys = [
        "service_type",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "amount",
    ]
    total_cents = to_cents("total_amount")
    payments = trips.filter(total_cents != 0).withColumns(
        {"amount": F.abs(total_cents), "is_refund": total_cents < 0}
    )
    refunds = stored(payments.filter("is_refund").select(*keys), "refunds")
    return (
        prefilter_by_keys(payments, refunds, keys)
        .groupBy(*keys)
        .agg(
            count_if("is_refund").alias("refunds"),
            count_if(~col("is_refund")).alias("charges"),
        )
        .filter(col("refunds") > 0)
        .withColumns(
            {
                "amount": from_cents("amount"),
                "unmatched_refunds": expr("greatest(refunds - charges, 0)"),
            }
        )
    )
