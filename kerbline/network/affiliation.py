"""Affiliation groups of for-hire bases that dispatch each other's vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from kerbline.functions.codes import base_number
from kerbline.operators.components import connected_components
from kerbline.operators.in_task import MAX_EDGES_PER_TASK
from kerbline.operators.joins import broadcast_if_small
from kerbline.workspace import stored


def _parse_base_number(col_name: str) -> Column:
    """Return the base number if it is a letter followed by digits, or null for anything else, such as free text."""
    return when(base_number(col_name).rlike(r"\A[A-Z][0-9]+\z"), base_number(col_name))


def find_affiliation_groups(
    trips: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each base with its affiliation group's id (the lowest base number), size and total dispatched trips."""
    raw_pair_counts = trips.groupBy(
        "dispatching_base_num", "affiliated_base_number"
    ).count()
    pairs = stored(
        raw_pair_counts.select(
            _parse_base_number("dispatching_base_num").alias("a"),
            _parse_base_number("affiliated_base_number").alias("b"),
            "count",
        ),
        "base-pairs",
    )
    members = (
        pairs.selectExpr("stack(2, a, count, b, 0L) AS (node, trips)")
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("trips").alias("trips"))
        .join(connected_components(pairs, task_edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    members = stored(members, "base-networks")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("trips").alias("group_trips"),
    )
    enriched = members.join(
        broadcast_if_small(stored(groups, "base-groups")), "component"
    )
    return enriched.select(
        col("node").alias("base_number"), "group_id", "group_size", "group_trips"
    )
