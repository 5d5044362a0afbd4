"""Broadcast join helpers for small tables, mainly the zone lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

UNKNOWN_BOROUGH = "Unknown"

# Compared against compressed file size, so it leaves headroom for a tenfold expansion in memory.
BROADCAST_THRESHOLD_BYTES = 16 * 2**20


def _is_broadcastable(df: DataFrame, limit: int) -> bool:
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit
    )


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its underlying files total at most ``limit`` bytes.

    A larger DataFrame, or one of unknown size, falls back to a shuffle join, where adaptive
    execution splits skewed keys.
    """
    return broadcast(df) if _is_broadcastable(df, limit) else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose ``keys`` are not in ``keys_df``, to reduce the size of a later shuffle.

    Matching rows are always kept, including those with null keys. If ``keys_df`` exceeds the session's
    broadcast threshold, ``df`` is returned unfiltered.
    """
    if not _is_broadcastable(
        keys_df, df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return df
    key_hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_digest")))
    return df.join(key_hashes, xxhash64(*keys) == col("_digest"), "left_semi")


def known_zones(zones: DataFrame) -> DataFrame:
    """Return the zones with a known borough, marked for broadcast if small enough."""
    return broadcast_if_small(zones.filter(col("borough") != UNKNOWN_BOROUGH))


def filter_known_zones(
    df: DataFrame, zones: DataFrame, *location_cols: str
) -> DataFrame:
    """Keep the rows where every column in ``location_cols`` references a known zone."""
    zone_lookup = known_zones(zones)
    for location_col in location_cols:
        df = df.join(
            zone_lookup.select(col("locationid").alias(location_col)),
            location_col,
            "left_semi",
        )
    return df


def with_known_zone(
    df: DataFrame, zones: DataFrame, location_col: str, prefix: str, how: str = "inner"
) -> DataFrame:
    """Add ``{prefix}_borough`` and ``{prefix}_zone`` by joining to the known zones on ``location_col``."""
    zone_lookup = known_zones(zones).select("locationid", "borough", "zone")
    return df.join(
        zone_lookup.toDF(location_col, f"{prefix}_borough", f"{prefix}_zone"),
        location_col,
        how,
    )


def with_both_zones(
    trips: DataFrame, zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add borough and zone columns for ``pickup_locationid`` and ``dropoff_locationid``."""
    for prefix in ("pickup", "dropoff"):
        trips = with_known_zone(trips, zones, f"{prefix}_locationid", prefix, how)
    return trips
