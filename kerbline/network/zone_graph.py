"""Trips as directed edges between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.operators.joins import filter_known_zones


def get_inter_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips between two different known zones, with the pickup zone as ``a`` and the dropoff zone as ``b``."""
    edges = trips.withColumnsRenamed({"pulocationid": "a", "dolocationid": "b"})
    return filter_known_zones(edges.filter("a != b"), zones, "a", "b")
