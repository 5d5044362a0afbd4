"""Tests for the ML models: exact fits are compared with NumPy, and predictions are evaluated on holdout trips."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from kerbline.definitions import load_sql_definition
from kerbline.feeds import FHV, GREEN
from kerbline.learning import (
    anomalies,
    boroughs,
    clusters,
    forecast,
    queries,
    tariff,
    trip_models,
)
from kerbline.learning.features import filter_plausible_trips
from kerbline.operators.services import union_services
from kerbline.sources.tables import LandedTables
from tests.support import (
    get_reference_rows,
    collect_sorted_rows,
    run_sql,
    make_trips_df,
    make_zones_df,
)


def load_taxi_trips(data_dir) -> pd.DataFrame:
    trips = (
        run_sql(load_sql_definition("pooled_trips"), data_dir)
        .to_pandas()
        .query("service_type != 'FHV'")
    )
    return trips.assign(minutes=trips.duration / 60, day=trips.pickup_datetime.dt.day)


def plausible(trips: pd.DataFrame) -> pd.DataFrame:
    return trips.query("1 <= minutes <= 180 and 0 < trip_distance <= 100")


def green(spark, trips):
    return union_services({GREEN: make_trips_df(spark, GREEN, trips)})


def ride(start, minutes, miles, fare, **overrides):
    times = {"pickup": start, "dropoff": start + timedelta(minutes=minutes)}
    return {
        **times,
        "trip_distance": miles,
        "fare_amount": fare,
        "ratecodeid": 1,
        "payment_type": 1,
        **overrides,
    }


def test_tariffs_match_numpy_least_squares(spark, data_dir):
    trips = plausible(load_taxi_trips(data_dir)).query(
        "ratecodeid == 1 and 0 < fare_amount <= 500"
    )
    expected = []
    for (service, year), group in trips.groupby(
        ["service_type", trips.pickup_datetime.dt.year]
    ):
        if len(group) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group.trip_distance, group.minutes]
            )
            coefficients, rss, *_ = np.linalg.lstsq(design_matrix, group.fare_amount)
            estimates = [*coefficients, math.sqrt(rss[0] / len(group))]
            expected.append(
                (
                    service,
                    year,
                    len(group),
                    *[pytest.approx(value, rel=1e-8) for value in estimates],
                )
            )
    assert collect_sorted_rows(queries.fare_model(spark, data_dir)) == expected


def test_tariff_is_null_when_fit_is_not_unique(spark):
    meter_readings = [(1 + n % 7, 1.0 + n % 5) for n in range(30)]
    trips = [
        ride(datetime(2017, 1, 1), minutes, miles, 3 + 2 * miles + minutes / 2)
        for minutes, miles in meter_readings
    ]
    trips += [ride(datetime(2018, 1, 1), 3 * n, 0.1 * n, 5.0 + n) for n in range(1, 31)]
    trips += [ride(datetime(2019, 1, 1), n, 0.1, 5.0 + n) for n in range(1, 31)]
    trips += [
        ride(datetime(2020, 1, 1), n, 0.1 * n * n, 5.0 if n < 30 else math.nan)
        for n in range(1, 31)
    ]
    assert collect_sorted_rows(tariff.fit_tariffs(green(spark, trips))) == [
        (
            "Green",
            2017,
            30,
            *[pytest.approx(value, abs=1e-6) for value in (3, 2, 0.5, 0)],
        ),
        ("Green", 2018, 30, None, None, None, None),
        ("Green", 2019, 30, None, None, None, None),
    ]


def test_duration_model_halves_median_baseline_mae(spark, data_dir):
    trips = plausible(load_taxi_trips(data_dir))
    scored = queries.trip_duration_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(scored.actual_minutes) == sorted(trips.query("day > 24").minutes)
    assert scored.predicted_minutes.between(1, 180).all()
    if len(scored) >= 1000:
        baseline_mae = (
            (scored.actual_minutes - trips.query("day <= 24").minutes.median())
            .abs()
            .mean()
        )
        assert (
            scored.actual_minutes - scored.predicted_minutes
        ).abs().mean() <= baseline_mae / 2


def test_tip_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    holdout_filter = "payment_type == 1 and day > 24 and 0 < fare_amount < inf and 0 <= tip_amount < inf"
    trips = load_taxi_trips(data_dir).query(holdout_filter)
    scored = queries.generous_tip_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(scored.fare_amount) == sorted(trips.fare_amount)
    tip_cents, fare_cents = (
        np.floor(trips[name] * 100 + 0.5) for name in ("tip_amount", "fare_amount")
    )
    assert scored.generous.sum() == (100 * tip_cents >= 18 * fare_cents).sum()
    assert scored.probability.between(0, 1).all()
    if len(scored) >= 1000:
        positives = scored.generous.sum()
        u_statistic = (
            scored.probability.rank()[scored.generous].sum()
            - positives * (positives + 1) / 2
        )
        assert u_statistic / positives / (len(scored) - positives) >= 0.68
        assert scored.probability.mean() == pytest.approx(
            scored.generous.mean(), abs=0.03
        )


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    trips = LandedTables(spark, awkward_dir).taxi_trips()
    perturbed = trips.withColumn(
        "tip_amount", expr("tip_amount * IF(day(pickup_datetime) > 24, 9, 1)")
    )
    before, after = (
        collect_sorted_rows(trip_models.predict_holdout_tips(df).select("probability"))
        for df in (trips, perturbed)
    )
    assert before
    assert np.allclose(before, after)


def test_unseen_location_does_not_reuse_another_zones_coefficient(spark):
    def make_trips(zone_durations):
        rides = [
            ride(datetime(2019, 1, 1), minutes, 2.0, 9.0) | {"pulocationid": zone}
            for zone, minutes in zone_durations
        ]
        return filter_plausible_trips(green(spark, rides))

    model = trip_models.fit_duration_model(make_trips([(99, 80), (1, 5)] * 100))
    scored = trip_models.with_predicted_minutes(
        make_trips([(1, 9), (99, 9), (301, 9), (999, 9)]), model
    )
    fast, slow, *unseen = (
        minutes
        for _, minutes in collect_sorted_rows(
            scored.select("pulocationid", "predicted_minutes")
        )
    )
    assert (fast, slow, *unseen) == pytest.approx((5, 80, 20, 20), rel=0.1)


@pytest.mark.parametrize("training", [[], [0.0], [5.0, 5.0]])
def test_trip_models_handle_empty_or_tiny_training_sets(spark, training):
    trips = [
        ride(datetime(2019, 1, 2), 10, 2.0, 10.0, tip_amount=tip) for tip in training
    ]
    df = green(
        spark,
        [
            *trips,
            ride(
                datetime(2019, 1, 30),
                20,
                9.0,
                30.0,
                tip_amount=1.0,
                pulocationid=-(2**50),
            ),
        ],
    )
    assert (
        1 <= trip_models.predict_holdout_durations(df).first().predicted_minutes <= 180
    )
    assert 0 <= trip_models.predict_holdout_tips(df).first().probability <= 1


def test_borough_model_beats_majority_class_baseline(spark, data_dir):
    borough_by_zone = {
        zone["locationid"]: zone["borough"]
        for zone in get_reference_rows("known_zones", data_dir)
    }
    rides = [
        (ride["pickup_datetime"].day, borough_by_zone.get(ride["pickup_locationid"]))
        for ride in get_reference_rows("stg_fhv_trips", data_dir)
        if ride["pickup_datetime"]
    ]
    training_counts = Counter(
        borough for day, borough in rides if borough and day <= 24
    )
    rows = queries.missing_pickup_borough_model(spark, data_dir).collect()
    assert (
        Counter(row.actual_borough for row in rows)
        == Counter(borough for _, borough in rides) - training_counts
    )
    assert all(row.predicted_borough in training_counts for row in rows)
    assert all(
        row.row_kind == ("test" if row.actual_borough else "impute") for row in rows
    )
    holdout = [row for row in rows if row.actual_borough]
    if len(holdout) >= 1000:
        accuracy = np.mean(
            [row.predicted_borough == row.actual_borough for row in holdout]
        )
        assert (
            accuracy
            >= np.mean(
                [
                    row.actual_borough == training_counts.most_common(1)[0][0]
                    for row in holdout
                ]
            )
            + 0.3
        )


def test_infers_pickup_borough_from_single_borough_base(spark):
    base_zones = [("Q1", 1)] * 60 + [("Q2", 3)] * 30 + [(" q2", None), ("Q9", 5)]
    rides = [
        {
            "pickup": datetime(2019, 1, 1),
            "dispatching_base_num": base,
            "pulocationid": zone,
        }
        for base, zone in base_zones
    ]
    inferred = boroughs.infer_pickup_boroughs(
        make_trips_df(spark, FHV, rides), make_zones_df(spark)
    )
    assert collect_sorted_rows(
        inferred.select("dispatching_base_num", "predicted_borough")
    ) == [(" q2", "South"), ("Q9", "North")]


def assert_clusters_converged(clustered, data_dir):
    known_zones = {
        zone["locationid"] for zone in get_reference_rows("known_zones", data_dir)
    }
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for trip in get_reference_rows("pooled_trips", data_dir):
        if trip["pickup_datetime"] and trip["pulocationid"] in known_zones:
            hourly_counts[trip["pulocationid"]][trip["pickup_datetime"].hour] += 1
    shares = {
        zone: counts / counts.sum()
        for zone, counts in hourly_counts.items()
        if counts.sum() >= 20
    }
    rows = collect_sorted_rows(clustered)
    members = defaultdict(list)
    assert [row[:3] for row in rows] == [
        (zone, hourly_counts[zone].sum(), hourly_counts[zone].argmax())
        for zone in sorted(shares)
    ]
    for zone, _, _, cluster in rows:
        members[cluster].append(zone)
    assert len(members) == min(4, len(set(map(tuple, shares.values()))))
    centroids = {
        cluster: np.mean([shares[zone] for zone in zones], axis=0)
        for cluster, zones in members.items()
    }
    for zone, _, _, cluster in rows:
        distances = {
            label: np.linalg.norm(shares[zone] - centroid)
            for label, centroid in centroids.items()
        }
        assert cluster == min(members[cluster])
        assert distances[cluster] <= min(distances.values()) + 1e-9


def test_clustering_converges_and_is_deterministic(spark, data_dir):
    clustered = queries.zone_demand_clusters(spark, data_dir)
    assert_clusters_converged(clustered, data_dir)
    assert collect_sorted_rows(
        queries.zone_demand_clusters(spark, data_dir)
    ) == collect_sorted_rows(clustered)


def test_zones_with_same_hourly_profile_share_a_cluster(spark):
    pickups = [(1, 8), (2, 23), (3, 8)] * 20
    trips = [
        {"pickup": datetime(2019, 1, 1, hour), "pulocationid": zone}
        for zone, hour in pickups
    ]
    clustered = clusters.cluster_zones_by_demand(
        green(spark, trips), make_zones_df(spark)
    )
    assert collect_sorted_rows(clustered) == [
        (1, 20, 8, 1),
        (2, 20, 23, 2),
        (3, 20, 8, 1),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    known_zones = {
        zone["locationid"] for zone in get_reference_rows("known_zones", data_dir)
    }
    counts = Counter(
        (trip["pulocationid"], trip["pickup_datetime"].date())
        for trip in get_reference_rows("pooled_taxi_trips", data_dir)
        if trip["pickup_datetime"] and trip["pulocationid"] in known_zones
    )
    active_zones = sorted(
        {zone for zone, day in counts if date(2019, 1, 1) <= day <= date(2020, 12, 3)}
    )
    days = [
        (date(2020, 12, 4) + timedelta(n), date(2020, 11, 27) + timedelta(n % 7))
        for n in range(28)
    ]
    rows = collect_sorted_rows(queries.zone_demand_forecast(spark, data_dir))
    expected = [
        (zone, day, counts[zone, day], counts[zone, baseline_day])
        for zone in active_zones
        for day, baseline_day in days
    ]
    assert [row[:4] for row in rows] == expected
    if rows:
        actual, naive, predicted = np.array([row[2:] for row in rows]).T
        assert (predicted >= 0).all()
        assert np.mean((predicted - actual) ** 2) < np.mean((naive - actual) ** 2)


def test_forecast_fits_trend_and_weekly_seasonality_ignoring_outliers_and_future_data(
    spark,
):
    daily_counts = spark.range(140).selectExpr(
        "TIMESTAMP_NTZ '2020-01-06' + make_dt_interval(int(id)) AS pickup_datetime",
        "1L AS pulocationid",
        "int((1000 + 35 * (id DIV 7)) * IF(id % 7 = 6, 0.5, 1) * IF(id IN (108, 120), 30, 1)) AS pickups",
    )
    trips = daily_counts.withColumn("copy", explode(sequence(lit(1), "pickups")))
    rows = collect_sorted_rows(
        forecast.forecast_demand(
            trips, make_zones_df(spark), date(2020, 1, 6), date(2020, 4, 26)
        )
    )
    expected = [
        (1000 + 35 * (day // 7)) * (0.5 if day % 7 == 6 else 1)
        for day in range(112, 140)
    ]
    assert [row[-1] for row in rows] == pytest.approx(expected, rel=0.03)


def test_every_trip_gets_an_anomaly_score(spark, data_dir):
    scores = (
        queries.trip_anomaly_scores(spark, data_dir).toArrow().to_pandas().anomaly_score
    )
    assert len(scores) == len(load_taxi_trips(data_dir))
    assert (np.isfinite(scores) & (scores >= 0)).all()
    if len(scores) >= 10_000:
        assert 0.9 < (scores < 4).mean() < 0.999


def test_injected_anomalies_get_the_highest_scores(spark):
    rng = Random(5)

    def make_trip(
        miles=3.0,
        minutes=12.0,
        fare=12.0,
        tip=2.0,
        tolls=0.0,
        unexplained=0.0,
        **overrides,
    ):
        miles, minutes, fare, tip = (
            value * rng.uniform(0.97, 1.03) for value in (miles, minutes, fare, tip)
        )
        charges = {
            "tip_amount": tip,
            "tolls_amount": tolls,
            "total_amount": fare + tip + tolls + unexplained,
        }
        return ride(
            datetime(2019, 1, 1, 9),
            minutes,
            miles,
            fare,
            pulocationid=1,
            dolocationid=2,
            **charges,
            **overrides,
        )

    anomaly_cases = {
        "distance_for_route": {"miles": 900.0},
        "duration_for_distance_and_hour": {"minutes": 2000.0},
        "fare_for_meter": {"fare": 400.0},
        "tip_for_fare": {"tip": 300.0},
        "surcharges_for_route": {"tolls": 500.0},
        "total_for_charges": {"unexplained": 40.0},
    }
    trips = (
        [make_trip() for _ in range(400)]
        + [
            make_trip(**params, source_month=name)
            for name, params in anomaly_cases.items()
        ]
        + [{}]
    )
    flagged = anomalies.score_anomalies(green(spark, trips)).where("anomaly_score > 4")
    assert collect_sorted_rows(flagged.select("source_month", "main_signal")) == [
        (name, name) for name in sorted(anomaly_cases)
    ]


def test_earliest_days_of_long_history_affect_forecast(spark):
    def forecast_with(old_pickups):
        pickups = [
            datetime(2020, 12, 3) - timedelta(days) for days in range(60)
        ] + old_pickups
        trips = green(
            spark, [{"pickup": pickup, "pulocationid": 1} for pickup in pickups]
        )
        rows = collect_sorted_rows(
            forecast.forecast_demand(
                trips, make_zones_df(spark), date(2019, 1, 1), date(2020, 12, 3)
            )
        )
        return {day: predicted for _, day, _, _, predicted in rows}

    tuesday = date(2020, 12, 8)
    assert (
        forecast_with([datetime(2019, 1, 1)] * 20)[tuesday] > forecast_with([])[tuesday]
    )
