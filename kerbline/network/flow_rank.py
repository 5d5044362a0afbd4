"""Weighted PageRank of the zones in each service's trip graph.

The rank of dangling nodes (zones with no departures) is redistributed uniformly, like the random jump. The
scores are therefore proportional to the solution of ``x = 1 + damping * inflow(x)``, with no special case needed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from kerbline.feeds import ALL_FEEDS
from kerbline.network.zone_graph import get_inter_zone_trips
from kerbline.operators.in_task import MAX_ZONES_PER_TASK, solve_in_task
from kerbline.operators.joins import known_zones
from kerbline.operators.ranking import share_of_group_total
from kerbline.workspace import stored

_INFLOW_SCHEMA = "service_type string, locationid bigint, inflow double"


def _solve_inflow_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    endpoint_indices, nodes = pd.factorize(
        pd.concat([edges["b"], edges["a"]]), sort=True
    )
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    transition_matrix[tuple(endpoint_indices.reshape(2, -1))] = edges["share"]
    inflow = np.linalg.solve(
        np.eye(len(nodes)) - transition_matrix, transition_matrix.sum(axis=1)
    )
    return pd.DataFrame(
        {
            "service_type": edges["service_type"].iloc[0],
            "locationid": nodes,
            "inflow": inflow,
        }
    )


def _solve_inflow_with_joins(edges: DataFrame, steps: int) -> DataFrame:
    edges = stored(edges, "flow-shares")
    edges_with_inflow = edges.withColumn("inflow", lit(0.0))
    for _ in range(steps):
        by_target = edges_with_inflow.groupBy(
            "service_type", col("b").alias("locationid")
        )
        inflow = stored(
            by_target.agg(expr("sum(share * (1 + nvl(inflow, 0))) AS inflow")), "inflow"
        )
        edges_with_inflow = edges.join(
            inflow.withColumnRenamed("locationid", "a"), ["service_type", "a"], "left"
        )
    return inflow


def compute_flow_rank(
    trips: DataFrame,
    zones: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    task_zones: int = MAX_ZONES_PER_TASK,
) -> DataFrame:
    """Compute the PageRank of every known zone for each service with inter-zone trips. Scores sum to 1 per service."""
    edges = get_inter_zone_trips(trips, zones).groupBy("service_type", "a", "b").count()
    edges = edges.withColumn(
        "share", damping * share_of_group_total("count", "service_type", "a")
    )
    if zones.count() <= task_zones:
        inflow = stored(
            solve_in_task(
                edges, _solve_inflow_in_memory, _INFLOW_SCHEMA, keys=["service_type"]
            ),
            "inflow",
        )
    else:
        inflow = _solve_inflow_with_joins(
            edges, steps=math.ceil(math.log(tolerance, damping))
        )

    service = explode(lit([feed.label for feed in ALL_FEEDS])).alias("service_type")
    score = share_of_group_total(
        1 + coalesce("inflow", lit(0.0)), "service_type"
    ).alias("score")
    return (
        known_zones(zones)
        .select(service, "locationid", "zone")
        .join(inflow.select("service_type").distinct(), "service_type", "left_semi")
        .join(inflow, ["service_type", "locationid"], "left")
        .select("service_type", "locationid", "zone", score)
    )
