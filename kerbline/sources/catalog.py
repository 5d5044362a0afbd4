"""Manage namespaces, tables and views in the session catalog."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

PICKUP_DATE_COLUMN = "pickup_date"


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{location_clause}")


def replace_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a persistent view."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def replace_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partitioned_by: str | None = None,
) -> None:
    """Create or replace an external table. Raise ``ValueError`` if ``table`` exists and is not external."""
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} is not an external table, and replacing it would lose its rows"
        )
    clauses = [f"CREATE TABLE {table} ({schema}) USING {file_format}"]
    if options:
        pairs = ", ".join(
            f"{sql_string_literal(key)} = {sql_string_literal(value)}"
            for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({pairs})")
    if partitioned_by:
        clauses.append(f"PARTITIONED BY ({partitioned_by})")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(" ".join([*clauses, f"LOCATION {sql_string_literal(location)}"]))
    if partitioned_by:
        spark.catalog.recoverPartitions(table)


@contextmanager
def _staged_table_swap(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield the name of a staging table that replaces ``table`` only if the block succeeds."""
    staging_table = f"{table}_draft_{uuid4().hex}"
    try:
        yield staging_table
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Create or replace a managed table and read it back. A failed write leaves the existing table intact."""
    with _staged_table_swap(rows.sparkSession, table) as staging_table:
        rows.write.saveAsTable(staging_table, format="parquet")
    return rows.sparkSession.table(table)


def append_to_table(rows: DataFrame, table: str) -> None:
    """Append by column name, creating the table if it does not exist."""
    rows.write.saveAsTable(table, format="parquet", mode="append")


def empty_table(spark: SparkSession, table: str) -> None:
    """Truncate a managed table, preserving its schema and layout."""
    spark.sql(f"TRUNCATE TABLE {table}")


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn(PICKUP_DATE_COLUMN, to_date("pickup_datetime"))


def rebalance_by_day(trips: DataFrame) -> DataFrame:
    """Rebalance by pickup date as `replace_daily_table` does, so wide columns can be added after the shuffle."""
    return (
        _with_pickup_date(trips)
        .hint("rebalance", PICKUP_DATE_COLUMN)
        .drop(PICKUP_DATE_COLUMN)
    )


def replace_daily_table(
    trips: DataFrame, table: str, cluster_by: str | None = None, gathered: bool = False
) -> None:
    """Create or replace a table partitioned by pickup date; null pickup times get their own partition.

    Rebalancing writes a small partition to one file and splits a large one across many tasks. With
    ``cluster_by``, each file is sorted by that column so that filters on it can skip row groups.
    Set ``gathered`` to skip the shuffle if the trips are already rebalanced by day.
    A failed write leaves the existing table intact.
    """
    dated = _with_pickup_date(trips)
    rebalanced = dated if gathered else dated.hint("rebalance", PICKUP_DATE_COLUMN)
    sort_cols = [PICKUP_DATE_COLUMN, cluster_by] if cluster_by else [PICKUP_DATE_COLUMN]
    with _staged_table_swap(trips.sparkSession, table) as staging_table:
        # Create the table empty: an insert registers the partitions it writes, whereas CTAS would list them all twice.
        dated.limit(0).write.saveAsTable(
            staging_table, format="parquet", partitionBy=PICKUP_DATE_COLUMN
        )
        rebalanced.sortWithinPartitions(*sort_cols).write.insertInto(staging_table)
