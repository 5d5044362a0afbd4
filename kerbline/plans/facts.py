"""The zone dimension and the taxi and for-hire fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, replace

from kerbline.feeds import Feed
from kerbline.operators.joins import filter_known_zones, with_both_zones
from kerbline.operators.services import union_by_name
from kerbline.plans.staging import (
    DERIVED_FOR_HIRE_COLUMNS,
    DERIVED_TAXI_COLUMNS,
    stage_selected_columns,
)
from kerbline.sources import catalog

ZONE_COLUMNS = [
    f"{endpoint}_{attribute}"
    for endpoint in ("pickup", "dropoff")
    for attribute in ("locationid", "borough", "zone")
]


def build_zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, renaming the "Boro" service zone to "Green" after the cabs that serve it."""
    service_zone = replace("service_zone", lit("Boro"), lit("Green"))
    return zone_lookup.select(
        "locationid", "borough", "zone", service_zone.alias("service_zone")
    )


def _filter_and_rebalance_trips(
    trips: DataFrame, zones: DataFrame, derived_columns: Mapping[str, str]
) -> DataFrame:
    """Filter staged trips to known zones, rebalance by pickup day, then compute ``derived_columns``."""
    known_zone_trips = filter_known_zones(
        trips, zones, "pickup_locationid", "dropoff_locationid"
    )
    return catalog.rebalance_by_day(known_zone_trips).withColumns(
        {name: expr(sql) for name, sql in derived_columns.items()}
    )


def _enrich_with_zones(
    staged: Mapping[Feed, DataFrame], zones: DataFrame, gathered: bool = False
) -> DataFrame:
    labelled_trips = union_by_name(
        trips.withColumn("service_type", lit(feed.label))
        for feed, trips in staged.items()
    )
    return with_both_zones(
        (
            _filter_and_rebalance_trips(labelled_trips, zones, DERIVED_TAXI_COLUMNS)
            if gathered
            else labelled_trips
        ),
        zones,
    )


def taxi_facts(
    staged: Mapping[Feed, DataFrame], zones: DataFrame, gathered: bool = False
) -> DataFrame:
    """Return staged taxi trips that start and end in a known zone, enriched with service, boroughs and zones.

    Set ``gathered`` to rebalance by pickup day for a date-partitioned table. The surrogate key and
    labels are added after rebalancing because they would double the shuffle size.
    """
    facts = _enrich_with_zones(staged, zones, gathered)
    leading_columns = [
        "tripid",
        "vendorid",
        "service_type",
        "ratecodeid",
        *ZONE_COLUMNS,
    ]
    return facts.select(
        *leading_columns,
        *[name for name in facts.columns if name not in leading_columns],
    )


def build_narrow_taxi_facts(
    trips_by_feed: Mapping[Feed, DataFrame], zones: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the rows of `taxi_facts` directly from landed trips, for reports that need few columns.

    Service, pickup time and both zones are always included, in addition to ``extra_columns``.
    """
    selected_columns = {
        "pickup_datetime",
        "pickup_locationid",
        "dropoff_locationid",
        *extra_columns,
    }
    return _enrich_with_zones(
        {
            feed: stage_selected_columns(trips, feed, selected_columns)
            for feed, trips in trips_by_feed.items()
        },
        zones,
    )


def for_hire_facts(
    staged: DataFrame, zones: DataFrame, gathered: bool = False
) -> DataFrame:
    """Return staged for-hire trips that start and end in a known zone, enriched with boroughs and zones.

    Set ``gathered`` to rebalance by pickup day, as in `taxi_facts`.
    """
    trips = (
        _filter_and_rebalance_trips(staged, zones, DERIVED_FOR_HIRE_COLUMNS)
        if gathered
        else staged
    )
    leading_columns = [
        "tripid",
        "affiliated_base_number",
        "dispatching_base_num",
        "sr_flag",
    ]
    return with_both_zones(trips, zones).select(
        *leading_columns, *ZONE_COLUMNS, "pickup_datetime", "dropoff_datetime"
    )
