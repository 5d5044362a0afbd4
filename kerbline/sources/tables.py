"""Readers for the landed tables, each stored as a ``NAME.parquet`` file or directory in a single folder."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.feeds import MODELLED_FEEDS, TAXI_FEEDS, Feed
from kerbline.operators.services import union_services
from kerbline.sources import catalog, filesystem
from kerbline.sources.topics import RECORD_SCHEMA, RecordArchive
from kerbline.sources.zones import ZONE_SCHEMA

FILE_SCHEMA = (
    "file_name string, service string, source_month string, header_line string"
)
FILE_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


@dataclass(frozen=True)
class LandedTables:
    """Reads the tables in ``folder`` with explicit schemas to avoid a schema inference pass."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def trips_path(self, feed: Feed) -> str:
        return self.path(f"{feed.service}_trips")

    def trips(self, feed: Feed) -> DataFrame:
        """Read one feed's landed trips, which are typed but not cleaned."""
        return self.spark.read.schema(feed.landed_schema).parquet(self.trips_path(feed))

    def by_feed(self, feeds: Iterable[Feed] = MODELLED_FEEDS) -> dict[Feed, DataFrame]:
        """Return a trips DataFrame for each feed, in that feed's schema."""
        return {feed: self.trips(feed) for feed in feeds}

    def taxi_trips(self) -> DataFrame:
        """Return the union of green and yellow trips."""
        return union_services(self.by_feed(TAXI_FEEDS))

    def all_trips(self) -> DataFrame:
        """Return the union of green, yellow and for-hire trips."""
        return union_services(self.by_feed())

    def zones(self) -> DataFrame:
        """Read the zone lookup table."""
        return self._read("zone_lookup", ZONE_SCHEMA)

    def files(self, series: str = "trip") -> DataFrame:
        """Read one row per monthly CSV file received. Files in the ``later`` series have varying layouts."""
        return self._read(f"{series}_files", FILE_SCHEMA)

    def lines(self, series: str = "trip") -> DataFrame:
        """Read the lines of the monthly CSV files, excluding headers."""
        return self._read(f"{series}_file_lines", FILE_LINE_SCHEMA)

    def records(self) -> DataFrame:
        """Read the archived records of the ride topics."""
        return self._read("ride_messages", RECORD_SCHEMA)

    def topics(self) -> RecordArchive:
        """Return the archived records as a streaming topic source."""
        return RecordArchive(self.spark, self.path("ride_messages"))

    def expose(self, namespace: str, feeds: Iterable[Feed] = MODELLED_FEEDS) -> None:
        """Register the trips as external source tables for the dimensional model."""
        for feed in feeds:
            location = filesystem.qualify_path(self.spark, self.trips_path(feed))
            catalog.replace_external_table(
                self.spark,
                f"{namespace}.{feed.source_table}",
                location,
                feed.landed_schema,
            )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
