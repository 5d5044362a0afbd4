"""Tests for the graph algorithms against brute-force references, in both single-task and distributed modes."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from random import Random

import pytest
from kerbline.network import flow_rank, paths, queries
from kerbline.operators.components import connected_components
from kerbline.session import create_small_dataframe
from kerbline.sources.tables import LandedTables
from tests.support import get_reference_rows, collect_sorted_rows


def load_zone_boroughs(data_dir):
    return {
        zone["locationid"]: zone["borough"]
        for zone in get_reference_rows("known_zones", data_dir)
    }


def load_inter_zone_trips(data_dir):
    known_zones = load_zone_boroughs(data_dir)
    trips = [
        (
            trip["service_type"],
            trip["pulocationid"],
            trip["dolocationid"],
            trip["duration"],
        )
        for trip in get_reference_rows("pooled_trips", data_dir)
    ]
    return [
        (service, src, dst, seconds)
        for service, src, dst, seconds in trips
        if src != dst and src in known_zones and dst in known_zones
    ]


def find_reachable_nodes(start, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = frontier = {start}
    while (
        frontier := {neighbour for node in frontier for neighbour in neighbours[node]}
        - visited
    ):
        visited = visited | frontier
    return frozenset(visited)


def assert_is_fixed_point(ranks, data_dir, damping, error):
    nodes = load_zone_boroughs(data_dir)
    trip_counts = Counter(trip[:3] for trip in load_inter_zone_trips(data_dir))
    scores = {
        (service, node): score for service, node, _, score in collect_sorted_rows(ranks)
    }
    services = {service for service, _, _ in trip_counts}
    assert set(scores) == {(service, node) for service in services for node in nodes}
    departures = Counter(trip[:2] for trip in trip_counts.elements())
    inflow = Counter()
    for (service, src, dst), count in trip_counts.items():
        inflow[service, dst] += scores[service, src] * count / departures[service, src]
    for service in services:
        dangling_mass = sum(
            scores[service, node] for node in nodes if not departures[service, node]
        )
        assert sum(scores[service, node] for node in nodes) == pytest.approx(1)
        for node in nodes:
            expected = (1 - damping + damping * dangling_mass) / len(
                nodes
            ) + damping * inflow[service, node]
            assert scores[service, node] == pytest.approx(expected, abs=error)


def test_flow_rank_is_the_pagerank_fixed_point(spark, data_dir):
    assert_is_fixed_point(
        queries.zone_flow_rank(spark, data_dir), data_dir, damping=0.85, error=1e-12
    )


def test_distributed_flow_rank_converges_within_tolerance(spark, awkward_dir):
    tables = LandedTables(spark, awkward_dir)
    ranks = flow_rank.compute_flow_rank(
        tables.all_trips(), tables.zones(), damping=0.2, tolerance=1e-5, task_zones=0
    )
    assert_is_fixed_point(ranks, awkward_dir, damping=0.2, error=1e-5)


def dijkstra_paths(data_dir):
    durations = defaultdict(list)
    graph = defaultdict(dict)
    shortest_paths = []
    for _, src, dst, seconds in load_inter_zone_trips(data_dir):
        if seconds and seconds > 0:
            durations[src, dst].append(seconds)
    for (src, dst), seconds in durations.items():
        if len(seconds) >= 3:
            graph[src][dst] = sorted(seconds)[math.ceil(len(seconds) / 2) - 1]
    for origin in list(graph):
        queue, settled = [(0, 0, origin)], {}
        while queue:
            seconds, hops, node = heapq.heappop(queue)
            if node not in settled:
                settled[node] = (seconds, hops)
                for neighbour, weight in graph[node].items():
                    heapq.heappush(queue, (seconds + weight, hops + 1, neighbour))
        shortest_paths += [
            (origin, node, *cost, graph[origin].get(node))
            for node, cost in settled.items()
            if node != origin
        ]
    return sorted(shortest_paths)


def test_fastest_paths_match_dijkstra(spark, data_dir):
    assert collect_sorted_rows(
        queries.zone_fastest_paths(spark, data_dir)
    ) == dijkstra_paths(data_dir)


def test_distributed_fastest_paths_match_dijkstra(spark, sample_dir):
    tables = LandedTables(spark, sample_dir)
    assert collect_sorted_rows(
        paths.find_fastest_paths(tables.all_trips(), tables.zones(), task_zones=0)
    ) == dijkstra_paths(sample_dir)


def modularity(edges, community_by_node):
    community_degrees = Counter(
        community_by_node[node] for edge in edges for node in edge
    )
    internal_edges = sum(community_by_node[a] == community_by_node[b] for a, b in edges)
    return internal_edges / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in community_degrees.values()
    )


@pytest.mark.parametrize("task_edges", [1000, 8])
def test_connected_components_handle_long_chain_hub_and_degenerate_edges(
    spark, task_edges
):
    chain = Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(200, leaf) for leaf in range(201, 400)],
        (500, 501),
        (501, 500),
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, (7, 7), (900, 900), (None, 3)], "a bigint, b bigint"
    )
    components = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(edges_df, task_edges)
    ):
        components[component].add(node)
    assert set(map(frozenset, components.values())) == {
        find_reachable_nodes(node, edges) for node in (0, 200, 500)
    }
    assert all(component in members for component, members in components.items())
