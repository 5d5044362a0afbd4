"""Boundary-case tests for the reports, with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

from kerbline.feeds import FHV, GREEN
from kerbline.operators.services import union_services
from kerbline.quality.files import check_feed_completeness
from kerbline.reports import fleet, routes
from kerbline.session import create_small_dataframe
from kerbline.sources.tables import FILE_LINE_SCHEMA, FILE_SCHEMA
from tests.support import collect_sorted_rows, make_trips_df, make_zones_df

SECONDS_PER_DAY = 86_400


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after 2019-01-02 00:00, or None if `seconds` is None."""
    return (
        None if seconds is None else datetime(2019, 1, 2) + timedelta(seconds=seconds)
    )


def trip(start: float | None, end: float | None, **overrides) -> dict:
    return {
        "pickup": at(start),
        "dropoff": at(end),
        "pulocationid": 1,
        "dolocationid": 1,
        **overrides,
    }


def make_unioned_trips_df(spark, trips, feed=GREEN):
    return union_services({feed: make_trips_df(spark, feed, trips)})


def test_peak_concurrency_treats_trips_as_half_open_intervals(spark):
    spans = [
        (-60, 100),
        (0, 100),
        (100, 200),
        (100, 200),
        (7200, 7200 + SECONDS_PER_DAY),
        (SECONDS_PER_DAY, SECONDS_PER_DAY + 1),
        (SECONDS_PER_DAY, SECONDS_PER_DAY + 1),
    ]
    invalid_spans = [(50, 50), (50, 40), (50, 51 + SECONDS_PER_DAY), (50, None)]
    assert collect_sorted_rows(
        fleet.peak_concurrent_trips(
            make_unioned_trips_df(
                spark, [trip(*span) for span in spans + invalid_spans]
            )
        )
    ) == [
        ("Green", date(2019, 1, 1), 1, at(-60), 1),
        ("Green", date(2019, 1, 2), 2, at(0), 4),
        ("Green", date(2019, 1, 3), 3, at(SECONDS_PER_DAY), 2),
    ]


def test_next_pickup_matches_from_one_second_to_one_hour_after_dropoff(spark):
    dropoffs = [trip(None, end) for end in (-1, 0.9, 3000, 3000, 3600.1)] + [
        trip(None, 0, dolocationid=5)
    ]
    pickups = [trip(3600.5, None), trip(3600.5, None), trip(3601, None, pulocationid=2)]
    pickups.append(trip(20, -10, pulocationid=3, dolocationid=3))
    assert collect_sorted_rows(
        fleet.wait_for_next_pickup(
            make_unioned_trips_df(spark, dropoffs + pickups), make_zones_df(spark)
        )
    ) == [
        (1, 0, 3, 3, 1600),
        (1, 1, 1, 0, None),
        (1, 23, 1, 0, None),
        (3, 23, 1, 1, 30),
    ]


def test_trips_are_poolable_within_five_minutes_on_the_same_route(spark):
    pickups = [(1, -150), (1, 150), (1, 150), (1, 450.000001), (1, None), (2, 150)]
    schema = (
        "pickup_locationid long, dropoff_locationid long, pickup_datetime timestamp_ntz"
    )
    facts = create_small_dataframe(
        spark, [(1, destination, at(start)) for destination, start in pickups], schema
    )
    assert collect_sorted_rows(routes.poolable_trips(facts)) == [(1, 1, 4, 3, 3)]


def test_shared_ride_chains_merge_overlapping_rides_across_days_but_not_adjacent_rides(
    spark,
):
    spans = [
        ("Q1", -100, SECONDS_PER_DAY - 100),
        (" q1", 0, 10),
        ("Q1", SECONDS_PER_DAY - 101, SECONDS_PER_DAY + 50),
        ("Q1", SECONDS_PER_DAY + 50, SECONDS_PER_DAY + 60),
    ]
    rides = [
        trip(start, end, dispatching_base_num=base, sr_flag=1.0)
        for base, start, end in [*spans, (" ", 0, 9)]
    ]
    rides += [
        rides[1],
        trip(SECONDS_PER_DAY + 40, SECONDS_PER_DAY + 55, dispatching_base_num="Q1"),
    ]
    assert collect_sorted_rows(
        fleet.shared_ride_chains(make_unioned_trips_df(spark, rides, FHV))
    ) == [
        ("Q1", at(-100), at(SECONDS_PER_DAY + 50), 4),
        ("Q1", at(SECONDS_PER_DAY + 50), at(SECONDS_PER_DAY + 60), 1),
    ]


def test_fare_outliers_lie_beyond_three_iqr_on_routes_with_at_least_ten_trips(spark):
    fares = [3.99, 4.0, 10.0, 11.0, 11.0, 11.0, 11.0, 12.0, 18.0, 18.01]
    trips = [trip(0, 1, fare_amount=fare) for fare in [*fares, 0.004, -50.0, math.inf]]
    trips += [
        trip(0, 1, fare_amount=fare, dolocationid=2) for fare in [*fares[:8], 900.0]
    ]
    outliers = routes.fare_outliers_by_route(make_unioned_trips_df(spark, trips))
    outliers = outliers.select("fare_amount", "fare_q1", "fare_q3", "route_trips")
    assert collect_sorted_rows(outliers) == [
        (Decimal("3.99"), 10, 12, 10),
        (Decimal("18.01"), 10, 12, 10),
    ]


def test_feed_completeness_reports_every_monthly_state(spark):
    line_counts = {
        "2019-11.csv": 8,
        "2019-12.csv.gz": 4,
        "2020-01.csv": 1,
        "2020-01.csv.tmp": 9,
    }
    line_counts |= {"2020-03.tmp": 5, "2020-04.csv": 0}
    files = create_small_dataframe(
        spark,
        [(name, "green", name[:7], "header") for name in line_counts],
        FILE_SCHEMA,
    )
    lines = [
        (name, number, "line" if number else "")
        for name, count in line_counts.items()
        for number in range(count + 1)
    ]
    report = check_feed_completeness(
        files, create_small_dataframe(spark, lines, FILE_LINE_SCHEMA)
    )
    states = [
        state for _, state in collect_sorted_rows(report.select("month", "state"))
    ]
    assert states == ["ok", "ok", "thin", "missing", "broken", "empty"]
