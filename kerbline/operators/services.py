"""Combine trips from multiple services into one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbline.feeds import Feed


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_services(trips_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union landed trips, adding ``service_type`` and standardizing on ``pickup_datetime`` and ``dropoff_datetime``."""
    return union_by_name(
        trips.withColumnsRenamed(
            {feed.pickup: "pickup_datetime", feed.dropoff: "dropoff_datetime"}
        ).select(lit(feed.label).alias("service_type"), "*")
        for feed, trips in trips_by_feed.items()
    )


def explode_trip_endpoints(trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each unioned trip into two rows of ``passthrough_cols``, ``is_pickup``, ``locationid`` and ``moment``."""
    stack_sql = "stack(2, true, pulocationid, pickup_datetime, false, dolocationid, dropoff_datetime)"
    return trips.selectExpr(
        *passthrough_cols, f"{stack_sql} AS (is_pickup, locationid, moment)"
    )
