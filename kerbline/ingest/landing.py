"""Loads monthly CSV files into the lake, and lake partitions into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, lower, try_sum

from kerbline.feeds import TAXI_FEEDS, Feed, get_feed
from kerbline.functions.numbers import MONEY_TYPE, exact_sum
from kerbline.operators.services import union_services, union_by_name
from kerbline.session import run_concurrently, create_small_dataframe
from kerbline.sources import catalog, trip_files
from kerbline.sources.filesystem import FileEntry
from kerbline.sources.lake import Lake
from kerbline.sources.trip_files import (
    ALL_MONTHS,
    find_files,
    parse_file_month,
    list_source_months,
)

log = logging.getLogger(__name__)


def land_files(
    lake: Lake,
    feed: Feed,
    files: Sequence[FileEntry],
    strict: bool = False,
    by_header: bool = False,
) -> list[str]:
    """Load ``files`` into the lake, overwriting their monthly partitions, and return those months.

    Malformed lines are quarantined. With ``strict``, an unparseable timestamp fails the load before
    anything is overwritten. For ``by_header`` see `land_by_header`. Output files are sorted by pickup
    time so that a few outlier dates do not defeat data skipping.
    """
    months = sorted({parse_file_month(file) for file in files})
    with trip_files.checked_lines(lake.spark, files, feed, by_header) as lines:
        if strict:
            lines.require_readable_times()

        def write_trips() -> None:
            trips = lines.trips(with_others=by_header).sortWithinPartitions(
                "source_month", feed.pickup
            )
            lake.trips(feed).replace(trips, months)

        def quarantine_bad_lines() -> int:
            lake.quarantine(feed).replace(lines.bad_lines(), months)
            return lines.counts()[1]

        _, bad_line_count = run_concurrently(
            lake.spark, [write_trips, quarantine_bad_lines]
        )
    log.info(
        "landed %d %s months and quarantined %d bad lines",
        len(months),
        feed.service,
        bad_line_count,
    )
    return months


def build_landing_report(lake: Lake, feed: Feed, months: Sequence[str]) -> DataFrame:
    """Return the lake's ``row_count`` and ``bad_lines`` for each of ``months``, including empty months."""
    requested = create_small_dataframe(
        lake.spark, [(month,) for month in months], "source_month string"
    )
    valid = (
        lake.trips(feed).read(months).select("source_month", lit(True).alias("is_good"))
    )
    quarantined = (
        lake.quarantine(feed)
        .read(months)
        .select("source_month", lit(False).alias("is_good"))
    )
    return (
        union_by_name([requested, valid, quarantined])
        .groupBy("source_month")
        .agg(
            count_if("is_good").alias("row_count"),
            count_if(~col("is_good")).alias("bad_lines"),
        )
    )


def land_months(
    lake: Lake,
    source: str,
    service: str,
    year: int,
    months: Collection[int] = ALL_MONTHS,
    strict: bool = False,
) -> DataFrame:
    """Land a service's files from the ``source`` directory for the given months, and report row counts per month."""
    feed = get_feed(service)
    requested = list_source_months([year], months)
    landed = land_files(
        lake, feed, find_files(lake.spark, source, feed, requested), strict
    )
    if missing := sorted(set(requested) - set(landed)):
        log.warning("%s has no %s files for %s", source, service, ", ".join(missing))
    return build_landing_report(lake, feed, landed)


def land_by_header(
    lake: Lake,
    source: str,
    services: Iterable[str],
    months: Collection[str] | None = None,
) -> DataFrame:
    """Land files with reordered, added or dropped columns, and report row counts per service and month.

    Fields are mapped to columns using each file's header. Missing columns are null, and unknown columns
    are kept as strings in ``other_fields``, so all months of a service share one schema.
    """
    feeds = [get_feed(service) for service in services]

    def load_feed(feed: Feed) -> DataFrame:
        landed = land_files(
            lake, feed, find_files(lake.spark, source, feed, months), by_header=True
        )
        return build_landing_report(lake, feed, landed).select(
            lit(feed.service).alias("service"), "*"
        )

    return union_by_name(
        run_concurrently(lake.spark, [partial(load_feed, feed) for feed in feeds])
    )


def read_lake_trips(lake: Lake, feeds: Iterable[Feed] = TAXI_FEEDS) -> DataFrame:
    """Union the lake's trips for ``feeds``, with ``service`` and ``source_month`` as the first columns."""
    trips = union_services({feed: lake.trips(feed).read() for feed in feeds})
    other_cols = trips.drop("service_type", "source_month").columns
    return trips.select(
        lower("service_type").alias("service"), "source_month", *other_cols
    )


def publish_tables(lake: Lake, feed: Feed, table: str) -> DataFrame:
    """Create or replace ``{table}_external`` over the feed's lake files and ``table`` as a materialized copy."""
    lake.expose(feed, f"{table}_external")
    return catalog.replace_table(lake.spark.table(f"{table}_external"), table)


def backfill(
    lake: Lake, source: str, namespace: str, years: Mapping[str, Iterable[int] | None]
) -> None:
    """Land the given years for each service, or all its files if None, and publish ``{service}_all``."""
    months = {
        get_feed(service): None if selected is None else list_source_months(selected)
        for service, selected in years.items()
    }

    def load_feed(feed: Feed) -> None:
        land_files(lake, feed, find_files(lake.spark, source, feed, months[feed]))
        publish_tables(lake, feed, f"{namespace}.{feed.source_table}")

    catalog.create_namespace(lake.spark, namespace)
    run_concurrently(lake.spark, [partial(load_feed, feed) for feed in months])


def audit_source_tables(
    spark: SparkSession, namespace: str, services: Iterable[str]
) -> DataFrame:
    """Return monthly control totals for the backfilled tables, with the row counts of their external tables."""
    return union_by_name(
        _compute_control_totals(spark, namespace, get_feed(service))
        for service in services
    )


def _compute_control_totals(
    spark: SparkSession, namespace: str, feed: Feed
) -> DataFrame:
    table = f"{namespace}.{feed.source_table}"
    external = spark.table(f"{table}_external").select(
        "source_month", lit(True).alias("is_external")
    )
    df = union_by_name([spark.table(table), external])
    total_amount = (
        exact_sum(df, "total_amount")
        if "total_amount" in df.columns
        else lit(None).cast(MONEY_TYPE)
    )
    return df.groupBy(lit(feed.source_table).alias("table_name"), "source_month").agg(
        count_if(isnull("is_external")).alias("row_count"),
        count("is_external").alias("external_rows"),
        try_sum("pulocationid").alias("pickup_id_sum"),
        F.min(feed.pickup).alias("first_pickup"),
        F.max(feed.pickup).alias("last_pickup"),
        total_amount.alias("total_amount"),
    )


def resume_backfill(
    lake: Lake,
    source: str,
    service: str,
    months: Collection[str] | None = None,
    months_per_step: int = 24,
    run_no: int | None = None,
) -> list[str]:
    """Land the months not yet marked complete in the lake's ledger, and return them.

    A month is recorded in the ledger only after its files are written, and landing overwrites any
    existing data. A run can therefore be interrupted at any point, and the next one repeats at most
    one batch. The ledger records ``run_no``, which defaults to the highest recorded run plus one.
    """
    feed = get_feed(service)
    ledger = lake.ledger(feed)
    completed = {
        row.source_month: row.completed_in_run for row in ledger.read().collect()
    }
    run_no = run_no or max(completed.values(), default=0) + 1
    files = find_files(lake.spark, source, feed, months)
    pending = sorted({parse_file_month(file) for file in files} - set(completed))
    for start in range(0, len(pending), months_per_step):
        batch = pending[start : start + months_per_step]
        land_files(
            lake, feed, [file for file in files if parse_file_month(file) in batch]
        )
        ledger.write(
            build_landing_report(lake, feed, batch).withColumn(
                "completed_in_run", lit(run_no)
            )
        )
    return pending


def append_source_months(
    lake: Lake, service: str, months: Collection[str] | None, table: str
) -> int:
    """Append lake months (all if None) to ``table`` and return the number of rows added. Reruns add duplicates."""
    trips = lake.trips(get_feed(service)).read(months)
    catalog.append_to_table(trips, table)
    appended_count = trips.count()
    log.info("appended %d %s rows to %s", appended_count, service, table)
    return appended_count


def append_months(
    lake: Lake, service: str, year: int, months: Collection[int], table: str
) -> int:
    """Call `append_source_months` for the given months of one year."""
    return append_source_months(
        lake, service, list_source_months([year], months), table
    )


def table_totals(spark: SparkSession, table: str) -> Row:
    """Return ``table_rows`` and ``table_total_amount`` for a taxi table, to reconcile it after an append."""
    trips = spark.table(table)
    total_amount = exact_sum(trips, "total_amount")
    return trips.agg(
        count("*").alias("table_rows"), total_amount.alias("table_total_amount")
    ).first()
