"""All-pairs shortest paths between zones by travel time, over routes observed in the trip data."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbline.functions.times import trip_duration_seconds
from kerbline.network.zone_graph import get_inter_zone_trips
from kerbline.operators.in_task import MAX_ZONES_PER_TASK, solve_in_task
from kerbline.operators.ranking import exact_quantiles
from kerbline.operators.services import union_by_name
from kerbline.workspace import stored

_UNREACHABLE = 2**62 - 1


def _floyd_warshall_costs(legs: pd.DataFrame) -> pd.DataFrame:
    """Compute all-pairs shortest path costs in memory with the Floyd-Warshall algorithm."""
    endpoint_indices, nodes = pd.factorize(pd.concat([legs["a"], legs["b"]]))
    cost = np.full((len(nodes), len(nodes)), _UNREACHABLE)
    cost[tuple(endpoint_indices.reshape(2, -1))] = legs["cost"]
    for via in range(len(nodes)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    np.fill_diagonal(cost, _UNREACHABLE)
    a, b = np.nonzero(cost < _UNREACHABLE)
    paths = pd.DataFrame({"a": nodes[a], "b": nodes[b], "cost": cost[a, b]})
    return paths.merge(
        legs[["a", "b", "direct_seconds"]].astype({"direct_seconds": "Int64"}),
        how="left",
    )


def _bellman_ford_costs(legs: DataFrame, cost_per_second: int) -> DataFrame:
    """Run Bellman-Ford from all origins at once, extending only the paths that improved in the previous iteration."""
    paths = frontier = stored(legs, "legs")
    next_legs = paths.select("a", "b", "cost").toDF("b", "next", "leg_cost")
    num_legs = 1
    while not frontier.isEmpty():
        extended_paths = (
            frontier.join(next_legs, "b")
            .where("a != next")
            .selectExpr("a", "next AS b", "cost + leg_cost AS cost")
        )
        min_aggs = [F.min(name).alias(name) for name in ("cost", "direct_seconds")]
        best_paths = (
            union_by_name([paths, extended_paths]).groupBy("a", "b").agg(*min_aggs)
        )
        paths = stored(best_paths, "paths")
        num_legs = num_legs + 1
        frontier = paths.where(col("cost") % cost_per_second == num_legs)
    return paths


def find_fastest_paths(
    trips: DataFrame,
    zones: DataFrame,
    min_trips: int = 3,
    task_zones: int = MAX_ZONES_PER_TASK,
) -> DataFrame:
    """Find the minimum travel time for each pair of connected zones, and the fewest legs that achieve it.

    A leg is a direct route with at least ``min_trips`` trips, weighted by their median duration.
    """
    durations = (
        get_inter_zone_trips(trips, zones)
        .select("a", "b", trip_duration_seconds().alias("seconds"))
        .where(col("seconds") > 0)
    )
    routes = exact_quantiles(
        durations, ["a", "b"], "seconds", {"direct_seconds": Fraction(1, 2)}
    )

    # A shortest path has fewer legs than there are zones, so one integer cost can order paths by time, then leg count.
    zone_count = zones.count()
    cost_per_second = zone_count + 1
    cost = (col("direct_seconds") * cost_per_second + 1).alias("cost")
    legs = routes.where(col("value_count") >= min_trips).select(
        "a", "b", cost, "direct_seconds"
    )
    if zone_count <= task_zones:
        paths = solve_in_task(
            legs,
            _floyd_warshall_costs,
            "a bigint, b bigint, cost bigint, direct_seconds bigint",
        )
    else:
        paths = _bellman_ford_costs(legs, cost_per_second)
    return paths.selectExpr(
        "a AS from_locationid",
        "b AS to_locationid",
        f"cost DIV {cost_per_second} AS total_seconds",
        f"int(cost % {cost_per_second}) AS legs",
        "direct_seconds",
    )
