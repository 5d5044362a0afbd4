"""Queries that train and apply the models on a directory of landed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.feeds import FHV
from kerbline.learning import (
    anomalies,
    boroughs,
    clusters,
    forecast,
    tariff,
    trip_models,
)
from kerbline.sources.tables import LandedTables


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tariff to metered fares for each taxi service and year."""
    return tariff.fit_tariffs(LandedTables(spark, data_dir).taxi_trips())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations, in minutes, for holdout taxi trips."""
    return trip_models.predict_holdout_durations(
        LandedTables(spark, data_dir).taxi_trips()
    )


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a generous tip for holdout taxi trips paid by card."""
    return trip_models.predict_holdout_tips(LandedTables(spark, data_dir).taxi_trips())


def missing_pickup_borough_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pickup borough for for-hire trips where it is missing, and for labelled holdout trips."""
    tables = LandedTables(spark, data_dir)
    return boroughs.infer_pickup_boroughs(tables.trips(FHV), tables.zones())


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by daily demand profile, such as commuter and nightlife zones."""
    tables = LandedTables(spark, data_dir)
    return clusters.cluster_zones_by_demand(tables.all_trips(), tables.zones())


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 1, 1),
    last_day: date = date(2020, 12, 3),
) -> DataFrame:
    """Return forecast and actual taxi pickups per zone for the four weeks after ``last_day``."""
    tables = LandedTables(spark, data_dir)
    return forecast.forecast_demand(
        tables.taxi_trips(), tables.zones(), first_day, last_day
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each taxi trip relative to comparable trips."""
    return anomalies.score_anomalies(LandedTables(spark, data_dir).taxi_trips())
