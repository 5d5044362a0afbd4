"""Daily totals computed incrementally as monthly taxi files arrive in a folder."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower, to_date
from pyspark.sql.streaming import StreamingQuery

from kerbline.feeds import TAXI_FEEDS
from kerbline.functions.numbers import MONEY_TYPE, exact_sum
from kerbline.operators.services import union_services, union_by_name
from kerbline.session import run_concurrently
from kerbline.sources import trip_files
from kerbline.sources.batches import BatchFolder
from kerbline.sources.filesystem import FileEntry
from kerbline.streaming.runs import StreamRun


class DailyTotals:
    """Trip counts and revenue per taxi service and pickup date, stored under ``path`` along with rejected lines."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"service string, pickup_date date, trip_count bigint, total_amount {MONEY_TYPE}"
        self._spark = spark
        self._totals = BatchFolder(spark, f"{path}/totals", schema)
        self._bad_lines = BatchFolder(
            spark, f"{path}/bad_lines", trip_files.BAD_LINE_SCHEMA
        )

    def follow(self, folder: str, run: StreamRun) -> StreamingQuery:
        """Load each new file in ``folder`` once, using the same reader as the batch jobs.

        Each micro-batch appends one row per service and date, so the query needs no state or watermark.
        Late rows always count towards their pickup date, regardless of age.
        """
        files = trip_files.stream_new_files(self._spark, folder, TAXI_FEEDS)
        return run.start(files.writeStream.foreachBatch(self._load), "append")

    def read(self) -> DataFrame:
        """Return the daily totals across all files loaded so far."""
        grouped = self._totals.read().groupBy("service", "pickup_date")
        return grouped.agg(
            *[F.sum(name).alias(name) for name in ("trip_count", "total_amount")]
        )

    def bad_lines(self) -> DataFrame:
        """Return the rejected lines, each with its file name and rejection reason."""
        return self._bad_lines.read()

    def _load(self, batch_df: DataFrame, batch_no: int) -> None:
        files = [FileEntry(*row) for row in batch_df.collect()]
        with ExitStack() as stack:
            lines_by_feed = {}
            for feed in TAXI_FEEDS:
                feed_files = [
                    file for file in files if file.name.startswith(f"{feed.service}_")
                ]
                lines_by_feed[feed] = stack.enter_context(
                    trip_files.checked_lines(self._spark, feed_files, feed)
                )
            trips = union_services(
                {feed: lines_by_feed[feed].trips() for feed in lines_by_feed}
            )
            totals = (
                trips.filter("pickup_datetime IS NOT NULL")
                .groupBy(
                    lower("service_type").alias("service"),
                    to_date("pickup_datetime").alias("pickup_date"),
                )
                .agg(
                    count("*").alias("trip_count"),
                    exact_sum(trips, "total_amount").alias("total_amount"),
                )
            )
            rejects = union_by_name(
                lines.bad_lines() for lines in lines_by_feed.values()
            )
            writes = [
                partial(self._totals.append, totals, batch_no),
                partial(self._bad_lines.append, rejects, batch_no),
            ]
            run_concurrently(self._spark, writes)
