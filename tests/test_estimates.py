"""Tests that compare sketches and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from kerbline.estimates import queries, sampling, sketches
from tests.support import get_reference_rows, collect_sorted_rows


def test_approx_distinct_bases_are_within_five_percent(spark, data_dir):
    bases = defaultdict(list)
    for ride in get_reference_rows("stg_fhv_trips", data_dir):
        if ride["pickup_datetime"] and ride["affiliated_base_number"]:
            day = ride["pickup_datetime"].date()
            for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]:
                bases[period].append(ride["affiliated_base_number"])
    rows = collect_sorted_rows(queries.approx_distinct_bases(spark, data_dir))
    assert Counter(row[:3] for row in rows) == Counter(
        (*period, len(values)) for period, values in bases.items()
    )
    for grain, start, _, estimate in rows:
        assert estimate == pytest.approx(len(set(bases[grain, start])), rel=0.05, abs=2)


def test_daily_sketches_have_bounded_size_and_merge_over_date_range(spark):
    rides = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2019-01-01' + make_dt_interval(int(id DIV 100000)) AS pickup_datetime",
        "string(id % 150000) AS affiliated_base_number",
    )
    daily_sketches_df = sketches.daily_base_sketches(rides)
    assert max(len(row.bases) for row in daily_sketches_df.collect()) < 17_000
    estimate_df = sketches.estimate_bases_between(
        daily_sketches_df, date(2019, 1, 1), date(2019, 1, 2)
    )
    assert collect_sorted_rows(estimate_df) == [
        (200_000, pytest.approx(150_000, rel=0.05))
    ]


def test_approx_fare_percentiles_are_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for trip in get_reference_rows("pooled_taxi_trips", data_dir):
        if (
            trip["pickup_datetime"]
            and trip["total_amount"] is not None
            and math.isfinite(trip["total_amount"])
        ):
            amounts[
                trip["service_type"], trip["pickup_datetime"].date().replace(day=1)
            ].append(trip["total_amount"])
    rows = collect_sorted_rows(queries.approx_fare_percentiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*group, len(values)) for group, values in amounts.items()
    )
    for service, month, count, *estimates in rows:
        sorted_amounts = sorted(amounts[service, month])
        rank_tolerance = 0.002 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def assert_reports_heavy_routes(result_df, exact_counts):
    total = exact_counts.total()
    rows = collect_sorted_rows(result_df)
    assert {row[:2] for row in rows} >= {
        route for route, count in exact_counts.items() if count > 0.002 * total
    }
    for origin, destination, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[origin, destination] >= 0.001 * total
        assert abs(estimate - exact_counts[origin, destination]) <= 0.001 * total


def test_finds_frequent_routes(spark, data_dir):
    routes = [
        (trip["pulocationid"], trip["dolocationid"])
        for trip in get_reference_rows("pooled_trips", data_dir)
    ]
    exact_counts = Counter(route for route in routes if None not in route)
    assert_reports_heavy_routes(
        queries.approx_heavy_routes(spark, data_dir), exact_counts
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    trips = spark.range(0, 300_000, 1, 5).selectExpr(
        "IF(id % 3 = 0, -bigint(sqrt(id % 40000)), id) AS pulocationid",
        "id % 3 AS dolocationid",
    )
    assert_reports_heavy_routes(
        sketches.find_frequent_routes(trips), Counter(collect_sorted_rows(trips))
    )


def test_sample_is_subset_of_source_with_exact_stratum_sizes(spark, data_dir):
    sample = queries.stratified_trip_sample(spark, data_dir)
    trips = [
        tuple(map(trip.get, sample.columns[:-1]))
        for trip in get_reference_rows("pooled_taxi_trips", data_dir)
    ]
    rows = collect_sorted_rows(sample)
    sizes = Counter(trip[:2] for trip in trips)
    assert Counter(row[:2] for row in rows) == {
        stratum: math.ceil(size / 100) for stratum, size in sizes.items()
    }
    assert Counter(repr(row[:-1]) for row in rows) <= Counter(map(repr, trips))
    assert all(
        row[-1] == sizes[row[:2]] / math.ceil(sizes[row[:2]] / 100) for row in rows
    )


def test_sample_is_deterministic_and_unbiased_for_duplicates(spark, tmp_path):
    path = str(tmp_path / "rows")
    range_df = spark.range(0, 90_001, 1, 3)
    range_df.selectExpr(
        "string(NULL) AS kind", "IF(id % 3 = 0, -1, id) AS value"
    ).write.parquet(path)
    source_df = sampling.with_row_address_id(spark.read.parquet(path))

    def sample_values(df, seed):
        return [
            value
            for _, value, _ in collect_sorted_rows(
                sampling.stratified_sample(df, ["kind"], 100, seed)
            )
        ]

    sample = sample_values(source_df, seed=1)
    assert len(sample) == 901
    assert sample.count(-1) == pytest.approx(300, abs=50)
    assert sum(value > 45_000 for value in sample) == pytest.approx(300, abs=50)
    assert sample_values(source_df.repartition(5), seed=1) == sample
    assert sample_values(source_df, seed=2) != sample
