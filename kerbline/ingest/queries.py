"""Table maintenance queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.feeds import FHV, GREEN, YELLOW
from kerbline.ingest import for_hire
from kerbline.ingest.upsert import TripUpsertTable
from kerbline.session import create_small_dataframe
from kerbline.sources import catalog
from kerbline.sources.tables import LandedTables
from kerbline.workspace import generate_folder_path, create_unique_namespace


def fhv_partition_and_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the for-hire trips by pickup date, cluster them by affiliated base, and summarize each partition."""
    table = f"{create_unique_namespace(spark, 'trips')}.fhv_partitioned"
    for_hire.partition_and_cluster(LandedTables(spark, data_dir).trips(FHV), table)
    return for_hire.summarize_daily_partitions(spark.table(table))


def monthly_trip_upsert(
    spark: SparkSession, data_dir: str, first_load_until: str = "2019-12"
) -> DataFrame:
    """Upsert the yellow trips through ``first_load_until``, then the later months, and return the table."""
    trips = LandedTables(spark, data_dir).trips(YELLOW)
    table = TripUpsertTable(spark, generate_folder_path(spark, "keyed-trips"), YELLOW)
    table.merge(trips.filter(col("source_month") <= first_load_until))
    table.merge(trips.filter(col("source_month") > first_load_until))
    return table.read()


def empty_table_keep_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, truncate and reload a table of green trips, reporting its row count and columns at each stage."""
    trips = LandedTables(spark, data_dir).trips(GREEN)
    table = f"{create_unique_namespace(spark, 'trips')}.green_trips"

    def capture_state(stage: str) -> tuple[str, int, str]:
        df = spark.table(table)
        return stage, df.count(), ",".join(df.columns).lower()

    catalog.replace_table(trips, table)
    loaded = capture_state("loaded")
    catalog.empty_table(spark, table)
    truncated = capture_state("emptied")
    catalog.append_to_table(trips, table)
    states = [loaded, truncated, capture_state("reloaded")]
    return create_small_dataframe(
        spark, states, "stage string, row_count bigint, column_names string"
    )
