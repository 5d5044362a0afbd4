"""A partitioned Parquet dataset with partition-level overwrite and upsert."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from kerbline.session import create_small_dataframe
from kerbline.sources import filesystem

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_periods(df: DataFrame, period_col: str | Column) -> list:
    """Collect the distinct values of a period column. The result size is bounded by the time range, not row count."""
    return [row[0] for row in df.select(period_col).distinct().collect()]


@dataclass(frozen=True)
class PartitionedFolder:
    """Parquet files under ``path``, partitioned by the calendar column ``period`` of ``schema``.

    New files are staged and committed only after every task succeeds, so a lost executor
    leaves the dataset unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    period: str
    compression: str = "snappy"

    def partitions(self) -> dict[str | None, str]:
        """Map each existing partition value, as a string or None, to its path."""
        partition_paths = {}
        for entry in filesystem.entries(self.spark, self.path):
            column, _, value = entry.name.partition("=")
            if column == self.period:
                partition_paths[
                    None if value == _NULL_PARTITION else unquote(value)
                ] = entry.path
        return partition_paths

    def read(self, periods: Collection | None = None) -> DataFrame:
        """Read the partitions for ``periods`` (default: all) without listing the files of other partitions."""
        paths = self._folders_of(periods)
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def write(self, df: DataFrame, within: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, or only its subpartitions if ``within`` columns are given."""
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.period, *within
        )
        writer.parquet(self.path, mode="overwrite", compression=self.compression)

    def replace(self, df: DataFrame, periods: Collection) -> None:
        """Overwrite the partitions for ``periods`` with ``df``, truncating those that receive no rows."""
        old_files = {
            path: filesystem.any_entry(self.spark, path)
            for path in self._folders_of(periods)
        }
        self.write(df)
        for path, old_file in old_files.items():
            # Dynamic overwrite replaces whole partitions, so an old file remains only if no rows were written there.
            if old_file and filesystem.exists(self.spark, old_file.path):
                df.drop(self.period).limit(0).write.parquet(
                    path, mode="overwrite", compression=self.compression
                )

    def merge(
        self, updates: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``updates``, reading and rewriting only the affected partitions.

        ``deduplicate`` receives the union of existing and new rows and returns one row per key.
        A key must always map to the same partition.
        """
        if filesystem.exists(self.spark, self.path):
            affected_periods = collect_distinct_periods(updates, self.period)
            if not affected_periods:
                return
            updates = updates.unionByName(self.read(affected_periods))
        self.write(deduplicate(updates))

    def _folders_of(self, periods: Collection | None) -> list[str]:
        if periods is not None and all(
            isinstance(period, (int, date)) for period in periods
        ):
            # Ints and dates need no escaping. Direct paths avoid listing years of hourly partitions per micro-batch.
            paths = [
                f"{self.path}/{self.period}={period}" for period in sorted(set(periods))
            ]
            return [path for path in paths if filesystem.exists(self.spark, path)]
        existing = self.partitions()
        requested = (
            existing
            if periods is None
            else {None if period is None else str(period) for period in periods}
        )
        return [path for period, path in existing.items() if period in requested]
