"""Command-line interface for the jobs. Run with ``python -m kerbline COMMAND`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from kerbline.directory import discover_queries
from kerbline.feeds import MODELLED_FEEDS, TAXI_FEEDS, get_feed
from kerbline.ingest import (
    compaction,
    database_load,
    drift,
    for_hire,
    full_build,
    high_volume,
    landing,
)
from kerbline.ingest.upsert import TripUpsertTable
from kerbline.plans.revenue import IncrementalMart
from kerbline.plans.warehouse import MODELS, Warehouse, get_model_and_dependents
from kerbline.quality.staleness import reconcile_models
from kerbline.reports.database import standard_reports, summarise_table
from kerbline.session import build_session
from kerbline.sources.database import Database
from kerbline.sources.lake import Lake
from kerbline.sources.topics import FolderTopics, KafkaTopics, Topics
from kerbline.sources.trip_files import ALL_MONTHS, list_source_months
from kerbline.sources.zones import read_zone_file
from kerbline.streaming import metrics, rides
from kerbline.streaming.bases import BaseSessions, BaseStatus
from kerbline.streaming.cleaning import DistinctRides, LiveFacts
from kerbline.streaming.files import DailyTotals
from kerbline.streaming.follow_on import FollowOnRides
from kerbline.streaming.runs import StreamRun, append_to_files, await_all

PASSWORD_ENV_VAR = "KERBLINE_DB_PASSWORD"

_STREAMING_TABLES = {
    "distinct-rides": DistinctRides,
    "latest-counts": metrics.LatestCounts,
    "busiest-zones": metrics.BusiestZones,
    "base-sessions": BaseSessions,
    "base-status": BaseStatus,
    "follow-on-rides": FollowOnRides,
}
_TOPICS_HELP = (
    "kafka://HOST:PORT[?OPTION=VALUE&...], or a folder with a subfolder per topic"
)

_OPTIONS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "files": {"nargs": "+", "help": ".csv or .csv.gz files with a header"},
    "kind": {"choices": list(_STREAMING_TABLES)},
    "--data": {"required": True, "help": "folder of landed tables"},
    "--output": {"help": "write the result here as Parquet instead of showing it"},
    "--source": {"required": True, "help": "folder of monthly CSV files"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--path": {"required": True, "help": "folder that the job writes"},
    "--zones": {"required": True, "help": "the zone lookup as CSV"},
    "--service": {
        "required": True,
        "choices": [feed.service for feed in MODELLED_FEEDS],
    },
    "--taxi": {"required": True, "choices": [feed.service for feed in TAXI_FEEDS]},
    "--services": {
        "required": True,
        "nargs": "+",
        "choices": [feed.service for feed in MODELLED_FEEDS],
    },
    "--year": {"required": True, "type": int},
    "--years": {"required": True, "type": int, "nargs": "+"},
    "--months": {"type": int, "nargs": "+", "default": list(ALL_MONTHS)},
    "--strict": {"action": "store_true", "help": "fail on an unreadable time"},
    "--table": {"required": True},
    "--namespace": {"required": True},
    "--source-namespace": {
        "required": True,
        "help": "holds green_all, yellow_all and fhv_all",
    },
    "--select": {
        "choices": list(MODELS),
        "help": "build only this model and those that depend on it",
    },
    "--test-mode": {
        "action": "store_true",
        "help": "cut each staging model to ten rows",
    },
    "--url": {
        "required": True,
        "help": f"JDBC URL; a password is taken from ${PASSWORD_ENV_VAR}",
    },
    "--user": {},
    "--zone-table": {"required": True},
    "--same-day": {
        "required": True,
        "help": "count the trips that start and end on this day",
    },
    "--passenger-day": {
        "required": True,
        "help": "count this day's trips by passengers",
    },
    "--passengers": {"required": True, "type": float, "nargs": "+"},
    "--zone": {
        "required": True,
        "help": "find the largest tips of the trips from this zone",
    },
    "--rows-per-file": {"type": int, "default": 1_000_000},
    "--export-to": {"help": "replace this folder with the rides as Parquet"},
    "--export-files": {"type": int, "default": 12},
    "--no-analysis": {"action": "store_true"},
    "--trips": {"required": True, "help": "for-hire trips as Parquet"},
    "--limit": {"type": int, "help": "publish only this many trips, to try a consumer"},
    "--topics-at": {"required": True, "help": _TOPICS_HELP},
    "--publish-at": {"help": f"{_TOPICS_HELP}; by default where the topics are read"},
    "--topic": {"default": rides.RIDES_TOPIC},
    "--topics": {"nargs": "+", "default": [rides.RIDES_TOPIC]},
    "--metrics": {"action": "store_true"},
    "--mirror": {"action": "store_true", "help": "the default"},
    "--checkpoint": {
        "required": True,
        "help": "a later run with the same folder resumes from here",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "stop when all that has arrived is handled",
    },
    "--interval": {"default": "0 seconds", "help": "time between batches"},
    "--lateness": {
        "type": float,
        "help": "seconds that a record may lag, for the tables that drop late ones",
    },
    "--query-name": {},
    "--state-partitions": {"type": int, "help": "fixed by the first run"},
}
_STREAM_OPTIONS = (
    "--checkpoint",
    "--catch-up",
    "--interval",
    "--query-name",
    "--state-partitions",
)
_REPORT_OPTIONS = ("--same-day", "--passenger-day", "--passengers", "--zone")

_COMMANDS: dict[Callable, Sequence[str]] = {}


def _register_command(*options: str) -> Callable:
    """Register a function as a subcommand of the same name with the given options. Its result is printed."""

    def register(job: Callable) -> Callable:
        _COMMANDS[job] = options
        return job

    return register


def _open_topics(spark: SparkSession, location: str) -> Topics:
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopics(spark, url.netloc, dict(parse_qsl(url.query)))
    return FolderTopics(spark, location)


def _create_database_client(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        spark, args.url, {key: value for key, value in credentials.items() if value}
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> StreamRun:
    return StreamRun(
        spark,
        args.checkpoint,
        args.catch_up,
        args.interval,
        args.query_name,
        args.state_partitions,
    )


@_register_command("name", "--data", "--output")
def query(spark, args):
    """Run a model, report, check or analysis on a directory of landed tables."""
    result = discover_queries()[args.name](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


@_register_command("files", "--url", "--user", "--table", "--strict")
def load_database(spark, args):
    """Overwrite a database table with the valid records from CSV files."""
    result = database_load.load_files(
        _create_database_client(spark, args), args.table, args.files, args.strict
    )
    return result.bad_lines.groupBy("file_name", "reason").count()


@_register_command("--url", "--user", "--table", "--taxi")
def database_summary(spark, args):
    """Summarise a database table of taxi trips by pickup day."""
    return summarise_table(
        _create_database_client(spark, args), args.table, get_feed(args.taxi)
    ).orderBy("pickup_date")


@_register_command(
    "--url", "--user", "--table", "--zone-table", "--taxi", *_REPORT_OPTIONS
)
def database_reports(spark, args):
    """Run the four standard taxi reports on trip and zone tables in a database."""
    report_params = args.same_day, args.passenger_day, args.passengers, args.zone
    reports_df = standard_reports(
        _create_database_client(spark, args),
        args.table,
        args.zone_table,
        *report_params,
        get_feed(args.taxi),
    )
    return reports_df.orderBy("place", "report")


@_register_command("--source", "--lake", "--service", "--year", "--months", "--strict")
def land(spark, args):
    """Land monthly CSV files in the lake, overwriting those months."""
    return landing.land_months(
        Lake(spark, args.lake),
        args.source,
        args.service,
        args.year,
        args.months,
        args.strict,
    )


@_register_command("--source", "--lake", "--services", "--year", "--months")
def land_by_header(spark, args):
    """Land monthly CSV files whose columns change from month to month, matching fields by name."""
    months = list_source_months([args.year], args.months)
    return landing.land_by_header(
        Lake(spark, args.lake), args.source, args.services, months
    )


@_register_command("--path", "--rows-per-file")
def compact(spark, args):
    """Compact small files in a partitioned Parquet table and report the number of partitions rewritten."""
    return compaction.compact(spark, args.path, args.rows_per_file)


@_register_command("--lake", "--service", "--year", "--months", "--table")
def append(spark, args):
    """Append monthly lake partitions to a warehouse table."""
    return landing.append_months(
        Lake(spark, args.lake), args.service, args.year, args.months, args.table
    )


@_register_command("--source", "--lake", "--namespace", "--services", "--years")
def backfill(spark, args):
    """Backfill full years and publish an external and a materialized table per service."""
    landing.backfill(
        Lake(spark, args.lake),
        args.source,
        args.namespace,
        dict.fromkeys(args.services, args.years),
    )
    return landing.audit_source_tables(spark, args.namespace, args.services)


@_register_command("--source", "--lake", "--service")
def resume(spark, args):
    """Land the months that earlier runs of this command did not complete."""
    return landing.resume_backfill(Lake(spark, args.lake), args.source, args.service)


@_register_command("--lake", "--taxi", "--year", "--months", "--path")
def upsert(spark, args):
    """Upsert monthly lake partitions into a table keyed by vendor and pickup time."""
    feed = get_feed(args.taxi)
    updates_df = (
        Lake(spark, args.lake)
        .trips(feed)
        .read(list_source_months([args.year], args.months))
    )
    TripUpsertTable(spark, args.path, feed).merge(updates_df)


@_register_command("--lake", "--service", "--path", "--table")
def repair(spark, args):
    """Repair schema drift across months by copying to a new lake with consistent column types."""
    detected_drift = drift.repair(
        Lake(spark, args.lake),
        Lake(spark, args.path),
        get_feed(args.service),
        args.table,
    )
    return drift.build_repair_report(detected_drift, spark.table(args.table))


@_register_command("--source", "--namespace")
def for_hire_tables(spark, args):
    """Publish for-hire CSV files as an external, an unpartitioned and a day-partitioned table."""
    return for_hire.build_csv_warehouse(spark, args.source, args.namespace)


@_register_command("--source", "--path", "--table")
def for_hire_parquet(spark, args):
    """Convert for-hire CSV files to Parquet with string timestamps and floating-point ids."""
    return for_hire.convert_to_parquet(
        spark, args.source, args.path, args.table
    ).count()


@_register_command("--source", "--export-to", "--export-files", "--no-analysis")
def high_volume_rides(spark, args):
    """Report on the high-volume rides, export them as Parquet, or both."""
    result = high_volume.run(
        spark, args.source, not args.no_analysis, args.export_to, args.export_files
    )
    return result.count() if args.no_analysis else result


@_register_command(
    "--source-namespace", "--namespace", "--zones", "--select", "--test-mode"
)
def build(spark, args):
    """Build the dimensional model."""
    selected_models = [
        model
        for model in MODELS
        if not args.select or model in get_model_and_dependents(args.select)
    ]
    warehouse = Warehouse(spark, args.source_namespace, args.namespace)
    warehouse.build(read_zone_file(spark, args.zones), selected_models, args.test_mode)
    return warehouse.inventory(selected_models)


@_register_command("--source-namespace", "--namespace")
def reconcile(spark, args):
    """Show the months in which the source, fact and mart tables do not reconcile."""
    return reconcile_models(
        Warehouse(spark, args.source_namespace, args.namespace)
    ).filter("NOT in_step")


@_register_command("--lake", "--zones", "--year", "--months", "--path")
def refresh(spark, args):
    """Incrementally refresh a mart from newly landed months, recomputing only the affected pickup months."""
    months = list_source_months([args.year], args.months)
    trips_by_feed = {
        feed: Lake(spark, args.lake).trips(feed).read(months) for feed in TAXI_FEEDS
    }
    affected_months = IncrementalMart(spark, args.path).refresh(
        trips_by_feed, read_zone_file(spark, args.zones)
    )
    return sorted(map(str, affected_months))


@_register_command("--source", "--lake", "--zones", "--namespace")
def files_to_mart(spark, args):
    """Run the end-to-end pipeline from raw taxi files to the revenue mart."""
    return full_build.build_mart_from_files(
        Lake(spark, args.lake), args.source, args.zones, args.namespace
    )


@_register_command("--trips", "--topics-at", "--topic", "--limit")
def publish(spark, args):
    """Publish for-hire trips as ride messages."""
    trips = spark.read.parquet(args.trips)
    selected_trips = trips if args.limit is None else trips.limit(args.limit)
    rides.publish_rides(selected_trips, _open_topics(spark, args.topics_at), args.topic)


@_register_command(
    "--topics-at", "--publish-at", "--metrics", "--mirror", *_STREAM_OPTIONS
)
def relay(spark, args):
    """Mirror the rides topic, or publish its counts per ten-second window."""
    source = _open_topics(spark, args.topics_at)
    sink = _open_topics(spark, args.publish_at or args.topics_at)
    await_all(
        metrics.start_relay(source, sink, _run(spark, args), args.metrics, args.mirror)
    )


@_register_command("--topics-at", "--topics", "--path", *_STREAM_OPTIONS)
def follow(spark, args):
    """Append topic records to a table as decoded text."""
    records = rides.stream_topics_as_text(
        _open_topics(spark, args.topics_at), args.topics
    )
    await_all(append_to_files(records, args.path, _run(spark, args)))
    return (
        spark.read.schema(records.schema).parquet(args.path).orderBy(desc("msg_time"))
    )


@_register_command("kind", "--topics-at", "--path", "--lateness", *_STREAM_OPTIONS)
def keep(spark, args):
    """Maintain a streaming table from the ride topics."""
    start_stream = _STREAMING_TABLES[args.kind](spark, args.path).follow
    lateness_kwargs = (
        {} if args.lateness is None else {"lateness": timedelta(seconds=args.lateness)}
    )
    if lateness_kwargs and "lateness" not in inspect.signature(start_stream).parameters:
        raise ValueError(
            f"{args.kind} drops no late records, so it takes no --lateness"
        )
    await_all(
        start_stream(
            _open_topics(spark, args.topics_at), _run(spark, args), **lateness_kwargs
        )
    )


@_register_command("--topics-at", "--zones", "--path", *_STREAM_OPTIONS)
def keep_facts(spark, args):
    """Maintain a streaming for-hire fact table from the rides topic."""
    zones = read_zone_file(spark, args.zones)
    await_all(
        LiveFacts(spark, args.path).follow(
            _open_topics(spark, args.topics_at), zones, _run(spark, args)
        )
    )


@_register_command("--source", "--path", *_STREAM_OPTIONS)
def keep_totals(spark, args):
    """Update daily taxi totals as new files arrive in a directory."""
    await_all(DailyTotals(spark, args.path).follow(args.source, _run(spark, args)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Taxi and for-hire trip analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active SparkSession if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    result = args.job(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, DataFrame):
        result.show(100, truncate=40)
    elif result is not None:
        print(result)
