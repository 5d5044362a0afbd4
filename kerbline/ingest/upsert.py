"""A keyed taxi trip table that applies later batches as upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbline.feeds import Feed
from kerbline.functions.times import truncate_to_month
from kerbline.sources.partitions import PartitionedFolder


class TripUpsertTable:
    """A table with one row per vendor and pickup time, stored at ``path`` and partitioned by pickup month."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self._feed = feed
        self._key = [feed.pickup, "vendorid"]
        schema = f"{feed.landed_schema}, first_source_month string, pickup_month date"
        self._months = PartitionedFolder(spark, path, schema, "pickup_month")

    def read(self) -> DataFrame:
        """Return the current trips, each with the ``first_source_month`` in which its key appeared."""
        return self._months.read().drop("pickup_month")

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of trips, keeping the version from the latest source month for each key.

        Rows with a null in any key column are dropped. Merges are idempotent and order-independent.
        """
        changes = batch.dropna(subset=self._key).withColumns(
            {
                "first_source_month": col("source_month"),
                "pickup_month": truncate_to_month(self._feed.pickup),
            }
        )
        self._months.merge(changes, self._resolve)

    def _resolve(self, versions: DataFrame) -> DataFrame:
        """Find each key's latest version and first month in one aggregation, which also deduplicates map-side."""
        # Inverting the hex digits makes later months sort first.
        latest_first = "translate(hex(source_month), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
        nulls_last = ", ".join(
            f"isnull({name}), {name}"
            for name in self._feed.names
            if name not in self._key
        )
        deduplicated = versions.groupBy(*self._key, "pickup_month").agg(
            expr(f"min(struct({latest_first}, {nulls_last}, source_month))").alias(
                "winner"
            ),
            F.min("first_source_month").alias("first_source_month"),
        )
        return (
            deduplicated.select("*", "winner.*")
            .select(*versions.columns)
            .hint("rebalance", "pickup_month")
        )
