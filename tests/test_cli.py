"""End-to-end tests that chain CLI commands as an operator would, using synthetic files and dummy passwords."""

from __future__ import annotations

import shlex

import pytest

from kerbline.cli import PASSWORD_ENV_VAR, main
from kerbline.feeds import ALL_FEEDS, FHV
from kerbline.ingest.high_volume import ZONE_FILE
from kerbline.streaming.cleaning import LiveFacts
from kerbline.streaming.files import DailyTotals
from kerbline.streaming.metrics import LatestCounts
from tests.support import (
    make_csv_line,
    collect_sorted_rows,
    make_trips_df,
    write_monthly_file,
    write_zones,
    make_zones_df,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns stdout with spaces removed."""
    for feed in ALL_FEEDS:
        write_monthly_file(
            tmp_path / "in",
            feed,
            "2019-01",
            [make_csv_line(feed), make_csv_line(feed), "bad"],
        )
    write_zones(tmp_path / "in" / ZONE_FILE)

    def run_command(command: str) -> str:
        main(shlex.split(command.replace("~", str(tmp_path))))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_lake_commands(spark, run, namespace, tmp_path):
    assert "|2019-01|2|1|" in run(
        "land --source ~/in --lake ~/lake --service green --year 2019 --months 1 2"
    )
    assert (
        run(
            f"append --lake ~/lake --service green --year 2019 --table {namespace}.green"
        )
        == "2\n"
    )
    assert run("resume --source ~/in --lake ~/lake --service fhv") == "['2019-01']\n"
    assert "|bigint|2|" in run(
        f"repair --lake ~/lake --service fhv --path ~/repaired --table {namespace}.repaired"
    )
    run("upsert --lake ~/lake --taxi green --year 2019 --path ~/keyed")
    assert spark.read.parquet(str(tmp_path / "keyed")).count() == 1
    assert (
        run(f"refresh --lake ~/lake --zones ~/in/{ZONE_FILE} --year 2019 --path ~/mart")
        == "['2019-01-01']\n"
    )
    assert "|yellow|2019-01|2|1|" in run(
        "land-by-header --source ~/in --lake ~/lake --services yellow --year 2019"
    )
    assert run("compact --path ~/lake/yellow --rows-per-file 1") == "1\n"


def test_warehouse_commands(run, namespace):
    load_args = f"--source ~/in --lake ~/lake --namespace {namespace}"
    zone_args = f"--zones ~/in/{ZONE_FILE}"
    assert "|Quay,Old|" in run(f"files-to-mart {load_args} {zone_args}")
    assert "|fhv_all|2019-01|2|2|" in run(
        f"backfill {load_args} --services fhv --years 2019"
    )
    output = run(
        f"build --source-namespace {namespace} --namespace {namespace} {zone_args} --select stg_fhv_trips"
    )
    assert "|fact_fhv_trips|table|2|" in output
    assert "monthly_zone_revenue" not in output
    assert "false" not in run(
        f"reconcile --source-namespace {namespace} --namespace {namespace}"
    )


def test_for_hire_commands(run, namespace):
    assert f"{namespace}.fhv_partitioned" in run(
        f"for-hire-tables --source ~/in --namespace {namespace}"
    )
    assert (
        run(f"for-hire-parquet --source ~/in --path ~/loose --table {namespace}.loose")
        == "2\n"
    )
    assert "|rides_on_day|1|15|2|" in run("high-volume-rides --source ~/in")
    assert (
        run("high-volume-rides --source ~/in --no-analysis --export-to ~/export")
        == "3\n"
    )


def test_database_commands(spark, run, namespace, monkeypatch):
    # Dummy value: the embedded database accepts any password.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    db_args = (
        f"--url jdbc:derby:memory:{namespace};create=true --user loader --table trips"
    )
    assert "|field_count|1|" in run(
        f"load-database ~/in/green_tripdata_2019-01.csv.gz {db_args}"
    )
    assert "|2019-01-15|2|2|" in run(f"database-summary {db_args} --taxi green")
    make_zones_df(spark).write.jdbc(
        f"jdbc:derby:memory:{namespace}", "zones", properties={"user": "loader"}
    )
    report_args = (
        "--same-day 2019-01-15 --passenger-day 2019-01-15 --passengers 2 --zone Astoria"
    )
    assert "|same_day_trips|1|2|" in run(
        f"database-reports {db_args} --zone-table zones --taxi green {report_args}"
    )


def test_stream_commands(spark, run, tmp_path):
    trips = make_trips_df(
        spark,
        FHV,
        [{"pulocationid": 1, "dolocationid": 1, "affiliated_base_number": "Q1"}] * 5,
    )
    trips.withColumn("PUlocationID", trips.pulocationid.cast("double")).write.parquet(
        str(tmp_path / "trips")
    )
    stream_args = "--topics-at ~/topics --catch-up --checkpoint ~/checkpoints"
    run("publish --trips ~/trips --topics-at ~/topics --limit 3")
    run(f"relay {stream_args}/mirror")
    run(f"relay {stream_args}/metrics --metrics")
    for _ in range(2):
        assert (
            run(
                f"follow {stream_args}/follow --topics rides_mirror --path ~/seen"
            ).count("|rides_mirror|1|")
            == 3
        )
    run(f"keep latest-counts {stream_args}/counts --path ~/counts")
    counts = LatestCounts(spark, str(tmp_path / "counts")).read()
    assert collect_sorted_rows(counts.select("pulocationid", "ride_count")) == [(1, 3)]
    run(f"keep-facts {stream_args}/facts --zones ~/in/{ZONE_FILE} --path ~/live")
    run(
        "keep-totals --source ~/in --path ~/live --catch-up --checkpoint ~/checkpoints/totals"
    )
    assert [
        table(spark, str(tmp_path / "live")).read().count()
        for table in (LiveFacts, DailyTotals)
    ] == [3, 2]
    run(
        f"keep distinct-rides {stream_args}/distinct --path ~/distinct --lateness 86400"
    )
    with pytest.raises(ValueError, match="no --lateness"):
        run(f"keep follow-on-rides {stream_args}/pairs --path ~/pairs --lateness 1")
