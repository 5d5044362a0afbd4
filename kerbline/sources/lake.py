"""Data lake of gzip Parquet files, partitioned by source month, with a separate schema per service."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from kerbline.feeds import Feed
from kerbline.sources import catalog, filesystem
from kerbline.sources.partitions import PartitionedFolder
from kerbline.sources.trip_files import BAD_LINE_SCHEMA, OTHER_FIELDS_TYPE

_LEDGER_SCHEMA = (
    "completed_in_run int, row_count bigint, bad_lines bigint, source_month string"
)


@dataclass(frozen=True)
class Lake:
    """The lake datasets under ``root``. Each month is a partition that can be overwritten independently."""

    spark: SparkSession
    root: str

    def trips(self, feed: Feed, with_others: bool = False) -> PartitionedFolder:
        """Return the feed's typed trips dataset.

        ``with_others`` adds ``other_fields``, which holds the unrecognised fields of months ingested by header.
        """
        return self._monthly(
            feed.service,
            feed.landed_schema + f", other_fields {OTHER_FIELDS_TYPE}" * with_others,
        )

    def quarantine(self, feed: Feed) -> PartitionedFolder:
        """Return the dataset of lines that failed to load."""
        return self._monthly(f"quarantine/{feed.service}", BAD_LINE_SCHEMA)

    def ledger(self, feed: Feed) -> PartitionedFolder:
        """Return the ledger, which has one row per month completed by a resumable backfill."""
        return self._monthly(f"ledger/{feed.service}", _LEDGER_SCHEMA)

    def expose(self, feed: Feed, table: str) -> None:
        """Create or replace an external table over all months of the feed."""
        trips = self.trips(feed)
        filesystem.make_folder(self.spark, trips.path)
        location = filesystem.qualify_path(self.spark, trips.path)
        catalog.replace_external_table(
            self.spark, table, location, feed.landed_schema, partitioned_by=trips.period
        )

    def _monthly(self, folder: str, schema: str) -> PartitionedFolder:
        return PartitionedFolder(
            self.spark,
            f"{self.root}/{folder}",
            schema,
            "source_month",
            compression="gzip",
        )
