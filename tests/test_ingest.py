"""Tests for the ingestion jobs, using small monthly files with synthetic malformed lines."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from kerbline.definitions import load_sql_definition
from kerbline.feeds import FHV, GREEN, HIGH_VOLUME, YELLOW
from kerbline.ingest import drift, for_hire, full_build, high_volume, landing
from kerbline.ingest.upsert import TripUpsertTable
from kerbline.sources import catalog
from kerbline.sources.lake import Lake
from kerbline.sources.tables import LandedTables
from kerbline.sources.trip_files import UnreadableTimeError
from tests.support import (
    assert_same_rows,
    make_csv_line,
    list_parquet_files,
    collect_sorted_rows,
    run_sql,
    make_trips_df,
    write_monthly_file,
    write_zones,
)

PICKUP = datetime(2019, 1, 15, 8)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


def test_landing_reports_valid_and_invalid_counts_for_selected_months(
    inbox, lake, caplog
):
    valid_line = make_csv_line(GREEN, vendorid="2.0")
    write_monthly_file(
        inbox,
        GREEN,
        "2019-01",
        [valid_line, valid_line, "", " ", "1,2", ",".join(GREEN.names)],
    )
    write_monthly_file(inbox, GREEN, "2019-01", [valid_line], suffix="_late.csv")
    write_monthly_file(inbox, GREEN, "2019-01", [valid_line], suffix=".csv.tmp")
    write_monthly_file(inbox, GREEN, "2019-02", [])
    write_monthly_file(inbox, GREEN, "2019-04", [valid_line])
    write_monthly_file(inbox, YELLOW, "2019-01", [make_csv_line(YELLOW)])

    report = landing.land_months(lake, str(inbox), "green", 2019, [1, 2, 3])

    assert collect_sorted_rows(report) == [("2019-01", 3, 3), ("2019-02", 0, 0)]
    assert "no green files for 2019-03" in caplog.text
    assert (
        collect_sorted_rows(lake.trips(GREEN).read().select("vendorid", GREEN.pickup))
        == [(2, PICKUP)] * 3
    )
    assert collect_sorted_rows(lake.quarantine(GREEN).read().select("reason")) == [
        ("field_count",),
        ("field_count",),
        ("header",),
    ]
    for path in list_parquet_files(lake.trips(GREEN).path):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "GZIP"
        assert pq.read_schema(path).names == GREEN.names


def test_landing_overwrites_selected_partitions_even_without_valid_rows(inbox, lake):
    write_monthly_file(inbox, GREEN, "2019-01", [make_csv_line(GREEN)])
    write_monthly_file(inbox, GREEN, "2019-02", [make_csv_line(GREEN), "bad"])
    write_monthly_file(inbox, GREEN, "2019-03", [make_csv_line(GREEN)])
    landing.land_months(lake, str(inbox), "green", 2019)
    january_files = list_parquet_files(lake.trips(GREEN).partitions()["2019-01"])

    write_monthly_file(inbox, GREEN, "2019-02", [make_csv_line(GREEN)] * 2)
    write_monthly_file(inbox, GREEN, "2019-03", ["bad"])
    report = landing.land_months(lake, str(inbox), "green", 2019, [2, 3])
    assert collect_sorted_rows(report) == [("2019-02", 2, 0), ("2019-03", 0, 1)]
    assert january_files
    assert (
        list_parquet_files(lake.trips(GREEN).partitions()["2019-01"]) == january_files
    )


def test_strict_landing_fails_only_on_invalid_timestamps(inbox, lake):
    write_monthly_file(
        inbox,
        YELLOW,
        "2019-01",
        [make_csv_line(YELLOW, pickup=""), make_csv_line(YELLOW, extra="x")],
    )
    landing.land_months(lake, str(inbox), "yellow", 2019, strict=True)
    write_monthly_file(
        inbox,
        YELLOW,
        "2019-01",
        [make_csv_line(YELLOW, vendorid="x", dropoff="2019-02-30 00:00:00")],
    )
    with pytest.raises(UnreadableTimeError, match="2019-02-30"):
        landing.land_months(lake, str(inbox), "yellow", 2019, strict=True)
    assert lake.trips(YELLOW).read().count() == 1


def test_landing_rejects_invalid_arguments(inbox, lake, namespace):
    with pytest.raises(ValueError, match="unknown service"):
        landing.backfill(lake, str(inbox), namespace, {"green": [2019], "tram": [2019]})
    with pytest.raises(ValueError, match="months run"):
        landing.land_months(lake, str(inbox), "green", 2019, [13])
    with pytest.raises(FileNotFoundError):
        landing.land_months(lake, str(inbox), "green", 2019)


def test_landing_handles_crlf_and_byte_order_mark(inbox, lake):
    inbox.mkdir()
    (inbox / "fhv_tripdata_2019-01.csv").write_text(
        f"\ufeffheader\r\n{make_csv_line(FHV)}\r\n\r\n{make_csv_line(FHV)}"
    )
    assert collect_sorted_rows(landing.land_months(lake, str(inbox), "fhv", 2019)) == [
        ("2019-01", 2, 0)
    ]
    assert collect_sorted_rows(
        lake.trips(FHV).read().select("affiliated_base_number")
    ) == [("N",), ("N",)]


def test_backfill_uses_consistent_schema_and_is_idempotent(
    spark, inbox, lake, namespace
):
    write_monthly_file(inbox, FHV, "2019-01", [make_csv_line(FHV, pulocationid="12")])
    write_monthly_file(
        inbox,
        FHV,
        "2019-02",
        [make_csv_line(FHV, pulocationid="12.0"), make_csv_line(FHV, pulocationid="")],
    )
    write_monthly_file(inbox, FHV, "2020-01", [make_csv_line(FHV)])
    write_monthly_file(inbox, HIGH_VOLUME, "2019-01", [make_csv_line(FHV)])
    for _ in range(2):
        landing.backfill(lake, str(inbox), namespace, {"fhv": [2019], "green": [2019]})
        assert collect_sorted_rows(
            landing.audit_source_tables(spark, namespace, ["fhv", "green"])
        ) == [
            ("fhv_all", "2019-01", 1, 1, 12, PICKUP, PICKUP, None),
            ("fhv_all", "2019-02", 2, 2, 12, PICKUP, PICKUP, None),
        ]
    assert (
        spark.catalog.getTable(f"{namespace}.fhv_all_external").tableType == "EXTERNAL"
    )
    assert spark.catalog.getTable(f"{namespace}.fhv_all").tableType == "MANAGED"


def test_failed_backfill_resumes_without_data_loss_or_duplicates(inbox, lake):
    write_monthly_file(inbox, YELLOW, "2019-01", [make_csv_line(YELLOW), "bad"])
    write_monthly_file(inbox, YELLOW, "2019-03", [])
    (inbox / "yellow_tripdata_2019-02.csv.gz").write_bytes(b"this is not gzip")
    with pytest.raises(Exception, match="2019-02"):
        landing.resume_backfill(lake, str(inbox), "yellow", months_per_step=1)
    january_files = list_parquet_files(lake.trips(YELLOW).partitions()["2019-01"])
    uncommitted_trips = [{"source_month": "2019-02"}, {"source_month": "2019-03"}]
    lake.trips(YELLOW).write(make_trips_df(lake.spark, YELLOW, uncommitted_trips))

    write_monthly_file(inbox, YELLOW, "2019-02", [make_csv_line(YELLOW)] * 2)
    assert landing.resume_backfill(lake, str(inbox), "yellow") == ["2019-02", "2019-03"]
    assert landing.resume_backfill(lake, str(inbox), "yellow") == []
    assert collect_sorted_rows(lake.ledger(YELLOW).read()) == [
        (1, 1, 1, "2019-01"),
        (2, 0, 0, "2019-03"),
        (2, 2, 0, "2019-02"),
    ]
    assert lake.trips(YELLOW).read().count() == 3
    assert (
        list_parquet_files(lake.trips(YELLOW).partitions()["2019-01"]) == january_files
    )


def test_append_reads_only_selected_partitions_and_does_not_deduplicate(
    spark, lake, namespace
):
    months = ["2019-01", "2019-01", "2019-02", "2020-01"]
    lake.trips(GREEN).write(
        make_trips_df(spark, GREEN, [{"source_month": month} for month in months])
    )
    list_parquet_files(lake.trips(GREEN).partitions()["2020-01"])[0].write_bytes(
        b"would fail any read"
    )
    table = f"{namespace}.green"
    assert [
        landing.append_months(lake, "green", 2019, selected, table)
        for selected in ([7], [1, 2], [1])
    ] == [0, 3, 2]
    assert collect_sorted_rows(spark.table(table).groupBy("source_month").count()) == [
        ("2019-01", 4),
        ("2019-02", 1),
    ]


def test_truncating_table_preserves_schema(spark, namespace):
    loaded_df = catalog.replace_table(
        make_trips_df(spark, GREEN, [{}]), f"{namespace}.green"
    )
    catalog.empty_table(spark, f"{namespace}.green")
    assert spark.table(f"{namespace}.green").dtypes == loaded_df.dtypes
    assert spark.table(f"{namespace}.green").isEmpty()


def test_all_for_hire_layouts_return_same_results(spark, inbox, namespace):
    lines = [
        make_csv_line(FHV, pickup="2019-03-31 00:00:00", affiliated_base_number="Q1"),
        make_csv_line(FHV, pickup="2019-03-31 00:00:01", affiliated_base_number="q1"),
        make_csv_line(
            FHV, pickup="", pulocationid="", dolocationid="", affiliated_base_number=""
        ),
        make_csv_line(FHV, sr_flag="x", affiliated_base_number="Q9"),
    ]
    write_monthly_file(inbox, FHV, "2019-03", lines)
    write_monthly_file(inbox, FHV, "2019-04", lines, suffix=".csv.tmp")
    write_monthly_file(inbox, HIGH_VOLUME, "2019-03", lines)
    for _ in range(2):
        layouts = for_hire.build_csv_warehouse(spark, str(inbox), namespace)
    comparison_df = for_hire.compare_layouts(spark, layouts, "2019-03-01", "2019-03-31")
    assert collect_sorted_rows(comparison_df) == [
        (layout, 3, 2, 1, 1) for layout in ("external", "partitioned", "plain")
    ]


def test_parquet_conversion_keeps_timestamps_as_strings(spark, inbox, lake, namespace):
    lines = [
        make_csv_line(FHV, pickup="never", pulocationid="12.5"),
        make_csv_line(FHV, pulocationid="x"),
    ]
    write_monthly_file(inbox, FHV, "2019-01", lines)
    converted_df = for_hire.convert_to_parquet(
        spark, str(inbox), lake.root, f"{namespace}.fhv"
    )
    assert collect_sorted_rows(converted_df) == [
        ("N", "never", "2019-01-15 08:00:00", 12.5, 1.0, 2.5, "N", "2019-01")
    ]


def test_jobs_reject_overwriting_source_files_or_managed_tables(
    spark, inbox, lake, namespace
):
    write_monthly_file(inbox, HIGH_VOLUME, "2021-06", [make_csv_line(HIGH_VOLUME)])
    with pytest.raises(ValueError, match="source files"):
        high_volume.run(spark, str(inbox), destination=str(inbox.parent))
    managed_df = catalog.replace_table(
        make_trips_df(spark, FHV, [{}]), f"{namespace}.fhv"
    )
    with pytest.raises(ValueError, match="not an external table"):
        lake.expose(FHV, f"{namespace}.fhv")
    assert managed_df.count() == high_volume.read_rides(spark, str(inbox)).count() == 1


def test_repairs_schema_drift_across_months(spark, lake, tmp_path, namespace):
    january_df = make_trips_df(spark, FHV, [{"pulocationid": 3, "dolocationid": 4}] * 2)
    february_trip = {"dolocationid": 1, "source_month": "2019-02"}
    february_df = make_trips_df(
        spark, FHV, [{"pulocationid": 7, **february_trip}, february_trip]
    )
    lake.trips(FHV).write(january_df)
    lake.trips(FHV).write(
        february_df.withColumn(
            "PUlocationID", expr("nvl(double(pulocationid), double('NaN'))")
        )
    )
    detected_types = drift.repair(
        lake, Lake(spark, str(tmp_path / "repaired")), FHV, f"{namespace}.fhv"
    )
    assert spark.table(f"{namespace}.fhv").dtypes == january_df.dtypes
    assert collect_sorted_rows(
        drift.build_repair_report(detected_types, spark.table(f"{namespace}.fhv"))
    ) == [
        ("2019-01", "bigint", "bigint", 2, 0, 0, 14),
        ("2019-02", "double", "bigint", 2, 1, 0, 9),
    ]


def test_upserts_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    trips = LandedTables(spark, awkward_dir).trips(YELLOW)
    table = TripUpsertTable(spark, str(tmp_path), YELLOW)
    for months in (
        ["2020-01", "n/a [50%]"],
        ["2019-01", "2019-09"],
        ["1999-01"],
        ["2019-02", "2019-13", "2019-01"],
    ):
        table.merge(trips.filter(col("source_month").isin(months)))
    assert_same_rows(
        table.read(), run_sql(load_sql_definition("monthly_trip_upsert"), awkward_dir)
    )


def test_build_mart_from_files_is_idempotent(inbox, lake, tmp_path, namespace):
    green_lines = [
        make_csv_line(GREEN),
        make_csv_line(GREEN, fare_amount="9"),
        make_csv_line(GREEN, vendorid="2"),
    ]
    write_monthly_file(inbox, GREEN, "2019-01", green_lines)
    write_monthly_file(
        inbox,
        YELLOW,
        "2019-02",
        [
            make_csv_line(YELLOW, pickup=""),
            make_csv_line(YELLOW, dolocationid="2"),
            "bad",
        ],
    )
    for _ in range(2):
        mart = full_build.build_mart_from_files(
            lake, str(inbox), write_zones(tmp_path / "zones.csv"), namespace
        )
        assert collect_sorted_rows(
            mart.select(*mart.columns[:4], "total_monthly_trips")
        ) == [
            ("Quay, Old", datetime(2019, 1, 1), "Green", Decimal(5), 2),
            ("Quay, Old", None, "Yellow", Decimal("2.5"), 1),
        ]
