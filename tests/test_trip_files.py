"""Tests for consistent line reading across trip files and header-based field mapping. Malformed lines are synthetic."""

from __future__ import annotations

import gzip
from itertools import cycle
from uuid import uuid4

import pytest
from pyspark.sql.functions import map_from_entries, spark_partition_id

from kerbline.feeds import FHV, GREEN, YELLOW
from kerbline.ingest import for_hire, high_volume, landing
from kerbline.session import settings_applied
from kerbline.sources import trip_files
from kerbline.sources.lake import Lake
from kerbline.streaming.files import DailyTotals
from kerbline.streaming.runs import StreamRun, await_all
from tests.support import (
    make_csv_line,
    get_physical_plan,
    collect_sorted_rows,
    write_monthly_file,
)

HEADER = ",".join(GREEN.names).title()
GOOD_LINES = [
    make_csv_line(GREEN, store_and_fwd_flag=f"{uuid4()}\uffff") for _ in range(300)
]
BAD_LINES = [
    " ",
    "\t",
    "\0zeroed",
    '"open',
    "#",
    "back\\",
    "é" * 4000,
    f"{make_csv_line(GREEN)}\uffff,1",
    HEADER,
    HEADER,
]


def write_lines(path, lines, line_endings=("\n",)) -> str:
    path.parent.mkdir(exist_ok=True)
    content = "".join(
        line + ending for line, ending in zip(lines, cycle(line_endings))
    ).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


@pytest.mark.parametrize("suffix", [".csv", ".csv.gz"])
@pytest.mark.parametrize(
    "ends",
    [["\n"], ["\r\n"], ["\n", "\r\n", "\r", "\r\n"]],
    ids=["lf", "crlf", "mixed"],
)
def test_whole_file_split_and_streaming_reads_return_the_same_lines(
    spark, tmp_path, suffix, ends
):
    path = write_lines(
        tmp_path / "in" / f"green_tripdata_2019-01{suffix}",
        [f"\ufeff{HEADER}", *GOOD_LINES, "", *BAD_LINES],
        ends,
    )
    files = trip_files.resolve_files(spark, [path])
    for bytes_per_task in (None, 3000):
        with settings_applied(
            spark, {"spark.sql.files.maxPartitionBytes": str(bytes_per_task or 2**27)}
        ):
            lines_df = trip_files.read_lines(spark, files, bytes_per_task)
            assert collect_sorted_rows(lines_df) == [
                (files[0].name, line, "2019-01")
                for line in sorted(GOOD_LINES + BAD_LINES)
            ]
    assert lines_df.select(spark_partition_id()).distinct().count() > 1

    totals = DailyTotals(spark, str(tmp_path / "totals"))
    await_all(
        totals.follow(
            str(tmp_path / "in"),
            StreamRun(spark, str(tmp_path / "checkpoint"), catch_up=True),
        )
    )
    assert collect_sorted_rows(totals.read().select("trip_count")) == [
        (len(GOOD_LINES),)
    ]
    assert collect_sorted_rows(totals.bad_lines().select("line_text")) == [
        (line,) for line in sorted(BAD_LINES)
    ]


def test_lines_are_validated_after_repartitioning(spark, tmp_path, namespace):
    files = trip_files.resolve_files(
        spark, [write_monthly_file(tmp_path, FHV, "2019-01", [make_csv_line(FHV)])]
    )
    view = for_hire.build_csv_warehouse(spark, str(tmp_path), namespace)["external"]
    for trips in (
        trip_files.parse_valid_trips(trip_files.read_lines(spark, files), FHV),
        spark.table(view),
    ):
        pre_shuffle, _, post_shuffle = get_physical_plan(trips).partition(") Exchange")
        assert (
            pre_shuffle.count(") Scan text") == 1
            and "RLIKE" not in pre_shuffle
            and "RLIKE" in post_shuffle
        )


def test_checked_lines_reads_source_file_once(spark, tmp_path):
    files = trip_files.resolve_files(
        spark,
        [write_monthly_file(tmp_path, FHV, "2019-01", [make_csv_line(FHV), "bad"])],
    )
    with trip_files.checked_lines(spark, files, FHV) as lines:
        assert lines.counts() == (1, 1)
        (tmp_path / files[0].name).write_bytes(b"would fail any read")
        lines.require_readable_times()
        assert lines.trips().count() == lines.bad_lines().count() == 1


def test_reordered_columns_are_mapped_by_header(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    fields = make_csv_line(YELLOW, pulocationid="7", tip_amount="9").split(",")
    write_lines(
        tmp_path / "yellow_tripdata_2019-01.csv",
        [",".join(YELLOW.names), ",".join(fields)],
    )
    reversed_column_lines = [
        ",".join(YELLOW.names[::-1]).upper(),
        ",".join(fields[::-1]),
    ]
    write_lines(tmp_path / "yellow_tripdata_2019-01_b.csv", reversed_column_lines)
    landing.land_months(lake, str(tmp_path), "yellow", 2019, [1])
    first, second = collect_sorted_rows(lake.trips(YELLOW).read())
    assert first == second


def test_landing_by_header_keeps_unknown_fields_and_leaves_missing_ones_null(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    header = '"Note, free",PULocationID,pulocationid, sr_flag'
    write_lines(
        tmp_path / "fhv_tripdata_2021-01.csv.gz",
        [header, '"a,""b",12.0,x,', ",x,1,1", "1,1,1"],
    )
    write_lines(tmp_path / "fhv_tripdata_2021-02.csv", ["SR_Flag", "1"])
    write_lines(tmp_path / "fhv_tripdata_2021-03.csv", [])
    report = landing.land_by_header(lake, str(tmp_path), ["fhv"])
    assert collect_sorted_rows(report) == [
        ("fhv", "2021-01", 1, 2),
        ("fhv", "2021-02", 1, 0),
        ("fhv", "2021-03", 0, 0),
    ]
    landing.land_by_header(lake, str(tmp_path), ["fhv"], ["2021-02"])
    trips = lake.trips(FHV, with_others=True).read()
    trips = trips.select("pulocationid", "sr_flag", map_from_entries("other_fields"))
    unknown_fields = [("note, free", 'a,"b'), ("pulocationid", "x"), (" sr_flag", None)]
    assert collect_sorted_rows(trips) == [(12, None, unknown_fields), (None, 1, [])]


def test_high_volume_reader_ignores_extra_trailing_fields(spark, tmp_path):
    write_lines(
        tmp_path / "fhvhv_tripdata_2021-06.csv",
        ["any header", '"Q,""1",,,3,4,1,Q2' + ",x" * 100_000],
    )
    assert collect_sorted_rows(high_volume.read_rides(spark, str(tmp_path))) == [
        ('Q,"1', None, None, 3, 4, 1, "Q2")
    ]


def test_unicode_noncharacters_do_not_truncate_high_volume_lines(spark, tmp_path):
    # Synthetic record with deliberately corrupted fields.
    write_lines(
        tmp_path / "fhvhv_tripdata_2021-06.csv",
        ["any header", "Q\uffff1,,,3\uffff,4,1,Q\ufffe1"],
    )
    expected = ("Q\uffff1", None, None, None, 4, 1, "Q\ufffe1")
    assert collect_sorted_rows(high_volume.read_rides(spark, str(tmp_path))) == [
        expected
    ]
