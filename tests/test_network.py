"""Tests for the zone graph algorithms against single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median_low

import numpy as np
import pytest

from meterbook.analytics import network
from tests.support import as_dict, to_multiset, trip, make_valid_trips_df


def make_route_trips(spark, edges):
    """Build trips from (origin, destination, seconds) edges, plus trips that routes must exclude."""
    rows = [
        trip(minutes=seconds / 60, pulocationid=src, dolocationid=dst)
        for src, dst, seconds in edges
    ]
    return make_valid_trips_df(
        spark, [*rows, trip(pulocationid=None), trip(pulocationid=77, minutes=0)]
    )


def generate_random_edges(seed, num_zones, num_edges):
    rng = random.Random(seed)
    randrange = rng.randrange
    return [
        (randrange(num_zones - 3), randrange(num_zones), randrange(1, 5))
        for _ in range(num_edges)
    ]


@pytest.mark.parametrize(
    "legs",
    [
        generate_random_edges(1, 12, 60) + [(5, 5, 1)] * 30,
        [(n, n + 1, 1) for n in range(11)] + [(11, 1, 1)],
        [(0, n, 1) for n in range(1, 12)],
    ],
    ids=["random", "tail and cycle", "dead ends"],
)
def test_flow_rank_matches_reference_pagerank(spark, legs):
    adjacency = np.zeros((12, 12))
    for src, dst, _ in legs:
        adjacency[src, dst] += 1
    pickups = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        pickups > 0, 0.85 * adjacency / np.maximum(pickups, 1) + 0.15 / 12, 1 / 12
    )
    expected = np.linalg.matrix_power(transition_matrix, 500)[0]

    ranks = (
        network.flow_rank(make_route_trips(spark, legs))
        .orderBy("location_id")
        .collect()
    )
    assert [row.score for row in ranks] == pytest.approx(expected, abs=1e-9)
    assert [row.pickups for row in ranks] == list(adjacency.sum(axis=1))
    assert [row.dropoffs for row in ranks] == list(adjacency.sum(axis=0))


def test_travel_times_match_dijkstra(spark):
    chain = [(n, n + 1, 0.5) for n in range(100, 119)]
    edges = (
        generate_random_edges(2, 15, 70)
        + [(0, 0, 9)] * 20
        + [(0, 100, 1), (500, 0, 1)]
        + chain
    )
    durations = defaultdict(list)
    for src, dst, seconds in edges:
        durations[src, dst].append(int(seconds))
    shortest_paths, queue = {}, [(0, 0, 0)]
    while queue:
        seconds, hops, zone = heapq.heappop(queue)
        if zone not in shortest_paths:
            shortest_paths[zone] = (seconds, hops)
            for (src, dst), edge_durations in durations.items():
                if src == zone:
                    heapq.heappush(
                        queue, (seconds + median_low(edge_durations), hops + 1, dst)
                    )

    zones = {zone for edge in edges for zone in edge[:2]}
    expected = {(zone, 0, *shortest_paths.get(zone, (None, None))): 1 for zone in zones}
    assert to_multiset(network.travel_times(make_route_trips(spark, edges))) == expected
    assert shortest_paths[119] == (1, 20) and 500 not in shortest_paths


def test_catchments_handle_long_chains_and_cycles(spark):
    chain = [(n + 1, n, 1) for n in range(1, 30)]
    cycle = [(100 + n, 100 + (n + 1) % 17, 1) for n in range(17)] + [(50, 105, 1)]
    catchments_df = network.catchments(
        make_route_trips(spark, [*chain, *cycle, (200, 200, 1)])
    )
    assert to_multiset(
        catchments_df, "catchment_id", "catchment_zones", "catchment_trips"
    ) == {
        (1, 30, 29): 30,
        (50, 18, 18): 18,
        (200, 1, 1): 1,
    }


def compute_modularity(edges, community_by_zone):
    internal_edge_count = sum(
        community_by_zone[src] == community_by_zone[dst] for src, dst, _ in edges
    )
    community_degrees = Counter(
        community_by_zone[zone] for edge in edges for zone in edge[:2]
    )
    return internal_edge_count / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in community_degrees.values()
    )


def test_service_areas_recover_known_communities(spark):
    rng = random.Random(4)
    communities = [range(0, 6), range(10, 18), range(20, 24), range(30, 32)]
    edges = [
        (src, dst, 1) for zones in communities for src, dst in combinations(zones, 2)
    ] * 4
    zones = [zone for community in communities for zone in community]
    edges += [(*rng.sample(zones[:-2], 2), 1) for _ in range(25)] + [(99, 99, 1)]

    areas_df = network.service_areas(make_route_trips(spark, edges))
    expected = {
        zone: community[0] for community in communities for zone in community
    } | {99: 99}
    assert as_dict(areas_df, "location_id", "community_id") == expected
    assert compute_modularity(edges, expected) > 0.4
    isolated_zone = areas_df.filter("location_id = 99").first()
    assert (
        isolated_zone.community_zones,
        isolated_zone.community_trips,
        isolated_zone.inside_share,
    ) == (1, 1, 1.0)


@pytest.mark.parametrize(
    "analysis",
    [
        network.flow_rank,
        network.travel_times,
        network.catchments,
        network.service_areas,
    ],
)
def test_empty_graph_returns_empty_result(spark, analysis):
    assert analysis(make_route_trips(spark, [])).isEmpty()
