"""End-to-end pipeline from raw taxi files to the revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.feeds import TAXI_FEEDS
from kerbline.ingest.landing import backfill
from kerbline.plans.warehouse import Warehouse, with_inputs
from kerbline.sources.lake import Lake
from kerbline.sources.zones import read_zone_file


def build_mart_from_files(
    lake: Lake, source: str, zone_file: str, namespace: str
) -> DataFrame:
    """Land all taxi files in ``source``, publish the source tables, facts and mart, and return the mart."""
    backfill(lake, source, namespace, {feed.service: None for feed in TAXI_FEEDS})
    warehouse = Warehouse(lake.spark, source=namespace, target=namespace)
    warehouse.build(
        read_zone_file(lake.spark, zone_file), with_inputs("monthly_zone_revenue")
    )
    return warehouse.read("monthly_zone_revenue")
