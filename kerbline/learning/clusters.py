"""Clusters zones by their hourly pickup distribution using k-means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbline.operators.in_task import solve_in_task
from kerbline.reports.demand import filter_known_zone_pickups

_RESTARTS = 10
_MAX_ITERATIONS = 1000


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _run_kmeans(
    points: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means to convergence with k-means++ initialization, and return the inertia and cluster labels."""
    centroids = points[[rng.integers(len(points))]]
    labels = None
    for _ in range(_MAX_ITERATIONS):
        while len(centroids) < clusters:
            sq_distances = _squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        new_labels = _squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return _squared_distances(points, centroids).min(axis=1).sum(), labels


def _fit_best_clustering(
    profiles: pd.DataFrame, clusters: int, seed: int
) -> pd.DataFrame:
    profiles = profiles.sort_values("locationid")
    points = np.stack(profiles.pop("features").tolist())
    clusters = min(clusters, len(np.unique(points, axis=0)))
    rng = np.random.default_rng(seed)
    _, labels = min(
        (_run_kmeans(points, clusters, rng) for _ in range(_RESTARTS)),
        key=lambda run: run[0],
    )
    return profiles.assign(prediction=labels)


def cluster_zones_by_demand(
    trips: DataFrame,
    zones: DataFrame,
    clusters: int = 4,
    min_pickups: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster zones with at least ``min_pickups`` by their share of pickups in each hour of the day.

    Spark aggregates the trips into one profile per known zone, and a single task clusters the profiles.
    Each cluster is identified by its smallest location ID.
    """
    hourly = (
        filter_known_zone_pickups(trips, zones)
        .groupBy("locationid", F.hour("pickup_datetime").alias("hour"))
        .count()
    )
    counts_by_hour = expr(
        f"array({', '.join(f'sum(IF(hour = {hour}, count, 0))' for hour in range(24))})"
    )
    profiles = (
        hourly.groupBy("locationid")
        .agg(F.sum("count").alias("pickups"), counts_by_hour.alias("hours"))
        .where(col("pickups") >= min_pickups)
        .selectExpr(
            "locationid",
            "pickups",
            "int(array_position(hours, array_max(hours)) - 1) AS peak_hour",
            "transform(hours, in_hour -> in_hour / pickups) AS features",
        )
    )
    schema = "locationid bigint, pickups bigint, peak_hour int, prediction bigint"
    assignments = solve_in_task(
        profiles, _fit_best_clustering, schema, clusters=clusters, seed=seed
    )
    return assignments.selectExpr(
        "locationid",
        "pickups",
        "peak_hour",
        "min(locationid) OVER (PARTITION BY prediction) AS cluster_id",
    )
