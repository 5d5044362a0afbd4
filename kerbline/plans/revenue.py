"""Full builds and incremental refreshes of the monthly revenue mart."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, to_date

from kerbline.feeds import TAXI_FEEDS, Feed
from kerbline.functions.numbers import MONEY_TYPE, exact_mean, exact_sum
from kerbline.functions.times import truncate_to_month
from kerbline.operators.services import union_by_name
from kerbline.plans.facts import build_narrow_taxi_facts
from kerbline.sources.partitions import PartitionedFolder, collect_distinct_periods

# Maps each revenue column, in output order, to the amount column that it sums.
_REVENUE_SUM_COLUMNS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}

# Dashboards depend on these column names, including the "montly" misspelling.
_AVG_PASSENGERS_COLUMN = "avg_montly_passenger_count"
_AVG_DISTANCE_COLUMN = "avg_montly_trip_distance"

_STORED_SCHEMA = ", ".join(
    [
        "revenue_zone string, revenue_month timestamp_ntz, service_type string",
        *[f"{name} {MONEY_TYPE}" for name in _REVENUE_SUM_COLUMNS],
        f"total_monthly_trips bigint, {_AVG_PASSENGERS_COLUMN} double, {_AVG_DISTANCE_COLUMN} double, pickup_month date",
    ]
)


def build_revenue_mart(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, trip counts and averages by pickup zone name, month and service, merging same-named zones."""
    grouped = facts.groupBy(
        col("pickup_zone").alias("revenue_zone"),
        truncate_to_month("pickup_datetime").alias("revenue_month"),
        "service_type",
    )
    mart = grouped.agg(
        *[
            exact_sum(facts, amount_col).alias(name)
            for name, amount_col in _REVENUE_SUM_COLUMNS.items()
        ],
        count("*").alias("total_monthly_trips"),
        avg("passenger_count").alias(_AVG_PASSENGERS_COLUMN),
        exact_mean(facts, "trip_distance").alias(_AVG_DISTANCE_COLUMN),
    )
    return mart.withColumn("revenue_month", col("revenue_month").cast("timestamp_ntz"))


def build_revenue_mart_from_landed(
    trips_by_feed: Mapping[Feed, DataFrame], zones: DataFrame
) -> DataFrame:
    """Build the mart directly from landed taxi trips, without materializing the fact table."""
    return build_revenue_mart(
        build_narrow_taxi_facts(
            trips_by_feed,
            zones,
            "passenger_count",
            "trip_distance",
            *_REVENUE_SUM_COLUMNS.values(),
        )
    )


class IncrementalMart:
    """A revenue mart stored under ``path`` with a copy of its source trips, both partitioned by pickup month.

    The data lake is partitioned by source month, and every file contains dates from other months.
    Finding a pickup month's rows there would require a full scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._months = PartitionedFolder(
            spark, f"{path}/mart", _STORED_SCHEMA, "pickup_month"
        )
        self._trips = {}
        for feed in TAXI_FEEDS:
            schema = f"{feed.landed_schema}, pickup_month date"
            self._trips[feed] = PartitionedFolder(
                spark, f"{path}/{feed.service}", schema, "pickup_month"
            )

    def read(self) -> DataFrame:
        """Read the mart as of the last refresh, with the same columns as `build_revenue_mart`."""
        return self._months.read().drop("pickup_month")

    def refresh(
        self, batch: Mapping[Feed, DataFrame], zones: DataFrame
    ) -> list[date | None]:
        """Ingest complete source months, then recompute and return the affected pickup months.

        Reloading a source month replaces its existing rows. Duplicates of a trip share a pickup
        time, so recomputing a month from its own rows gives the same result as a full rebuild.
        """
        incoming_trips, is_replaced = {}, {}
        for feed, trips in batch.items():
            incoming_trips[feed] = trips.filter("vendorid IS NOT NULL").withColumn(
                "pickup_month", truncate_to_month(feed.pickup)
            )
            is_replaced[feed] = col("source_month").isin(
                collect_distinct_periods(trips, "source_month")
            )
        replaced_trips = [
            self._trips[feed].read().filter(is_replaced[feed]) for feed in batch
        ]
        affected_months = collect_distinct_periods(
            union_by_name([*incoming_trips.values(), *replaced_trips]), "pickup_month"
        )

        current_trips = {
            feed: folder.read(affected_months) for feed, folder in self._trips.items()
        }
        for feed in batch:
            current_trips[feed] = (
                current_trips[feed]
                .filter(~is_replaced[feed])
                .unionByName(incoming_trips[feed])
            )
        # Write the mart first, so that a retry after a failure between the writes finds the same affected months.
        mart = build_revenue_mart_from_landed(current_trips, zones).withColumn(
            "pickup_month", to_date("revenue_month")
        )
        self._months.replace(mart.hint("rebalance", "pickup_month"), affected_months)
        for feed in batch:
            self._trips[feed].replace(
                current_trips[feed].hint("rebalance", "pickup_month"), affected_months
            )
        return affected_months
