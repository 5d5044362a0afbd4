"""Network analysis queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.feeds import FHV
from kerbline.network import affiliation, flow_rank, paths
from kerbline.sources.tables import LandedTables


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in each service's trip graph."""
    tables = LandedTables(spark, data_dir)
    return flow_rank.compute_flow_rank(tables.all_trips(), tables.zones())


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum travel times between all connected zones, including pairs with no direct trips."""
    tables = LandedTables(spark, data_dir)
    return paths.find_fastest_paths(tables.all_trips(), tables.zones())


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of for-hire bases that dispatch each other's vehicles."""
    return affiliation.find_affiliation_groups(LandedTables(spark, data_dir).trips(FHV))
