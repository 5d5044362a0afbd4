"""Repairs schema drift in a lake whose monthly partitions were written with inferred types.

Type inference stores an ID column as integers in a month without nulls and as doubles in a month
with them. Spark cannot read such partitions together, even with an explicit schema.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull
from pyspark.sql.types import StructType

from kerbline.feeds import Feed
from kerbline.operators.services import union_by_name
from kerbline.session import run_concurrently, create_small_dataframe
from kerbline.sources.lake import Lake


def read_monthly_schemas(lake: Lake, feed: Feed) -> dict[str, StructType]:
    """Read each monthly partition's schema from its Parquet footers, with column names lowercased."""
    partition_paths = lake.trips(feed).partitions()

    def read_schema(path: str) -> StructType:
        df = lake.spark.read.parquet(path)
        return df.toDF(*map(str.lower, df.columns)).schema

    schemas = run_concurrently(
        lake.spark, [partial(read_schema, path) for path in partition_paths.values()]
    )
    return dict(zip(partition_paths, schemas, strict=True))


def repair(
    source_lake: Lake, target_lake: Lake, feed: Feed, table: str
) -> dict[str, StructType]:
    """Cast every month to the feed's schema, write it to ``target_lake`` and register it as ``table``.

    Returns each month's original schema. Months that share a schema are read in one scan, with no shuffle.
    """
    source = source_lake.trips(feed)
    partition_paths = source.partitions()
    schemas = read_monthly_schemas(source_lake, feed)
    paths_by_schema = defaultdict(list)
    for month, schema in schemas.items():
        paths_by_schema[schema.toDDL()].append(partition_paths[month])
    casts = [col(name).try_cast(dtype).alias(name) for name, dtype in feed.columns]
    scans = [
        source_lake.spark.read.schema(f"{schema}, source_month string")
        .option("basePath", source.path)
        .parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]
    if scans:
        target_lake.trips(feed).replace(
            union_by_name(scan.select(*casts, "source_month") for scan in scans),
            schemas,
        )
    target_lake.expose(feed, table)
    return schemas


def build_repair_report(
    schemas: Mapping[str, StructType], repaired: DataFrame
) -> DataFrame:
    """Report each month's original location ID types and the control totals of its ``repaired`` rows."""
    id_cols = ("pulocationid", "dolocationid")
    types = [
        (month, *[schema[name].dataType.simpleString() for name in id_cols])
        for month, schema in schemas.items()
    ]
    original_types = create_small_dataframe(
        repaired.sparkSession,
        types,
        "source_month string, pickup_type_before string, dropoff_type_before string",
    )
    control_totals = repaired.groupBy("source_month").agg(
        count("*").alias("row_count"),
        count_if(isnull("pulocationid")).alias("null_pickup_ids"),
        count_if(isnull("dolocationid")).alias("null_dropoff_ids"),
        expr("try_sum(try_add(nvl(pulocationid, 0), nvl(dolocationid, 0)))").alias(
            "id_sum"
        ),
    )
    return original_types.join(control_totals, "source_month")
