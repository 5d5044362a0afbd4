"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from kerbline.operators.in_task import MAX_EDGES_PER_TASK, solve_in_task
from kerbline.workspace import stored


def find_min_connected_nodes(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given edge endpoints ``a`` and ``b``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_components_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    endpoint_indices, nodes = pd.factorize(
        pd.concat([edges["a"], edges["b"]]), sort=True
    )
    return pd.DataFrame(
        {
            "node": nodes,
            "component": nodes[
                find_min_connected_nodes(*endpoint_indices.reshape(2, -1), len(nodes))
            ],
        }
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints ``a`` and ``b`` with their labels. ``labels`` must have two columns: node, then label."""
    for endpoint in ("a", "b"):
        edges = (
            edges.join(labels.toDF(endpoint, "label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for every node with an ``a``-``b`` edge to another node.

    Each round contracts every node into its minimum-hash neighbour. This shrinks any graph by a
    constant factor, so long chains need few rounds, and a hub's adjacency list is never collected.
    Once at most ``task_edges`` edges remain, the rest is solved in a single task.
    """
    undirected_edges = edges.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    undirected_edges = stored(undirected_edges.distinct(), "links")
    if undirected_edges.count() <= task_edges:
        node_type = undirected_edges.schema["a"].dataType.simpleString()
        return solve_in_task(
            undirected_edges,
            _find_components_in_memory,
            f"node {node_type}, component {node_type}",
        )

    neighbours = undirected_edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    representative = min_by(
        "neighbour", struct(xxhash64(lit(seed), "neighbour"), "neighbour")
    )
    labels = stored(
        neighbours.groupBy("node").agg(representative.alias("into")), "merges"
    )
    contracted_components = connected_components(
        relabel_edges(undirected_edges, labels), task_edges, seed + 1
    ).toDF("into", "component")
    return labels.join(contracted_components, "into", "left").select(
        "node", coalesce("component", "into").alias("component")
    )
