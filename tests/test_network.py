"""Test the graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, collect_rows, sql, make_trip
from tripmart.network.balancing import route_matrix_balancing
from tripmart.network.catchments import assign_catchments, find_main_destinations
from tripmart.network.communities import communities, zone_communities
from tripmart.network.flow_rank import compute_pagerank, zone_flow_rank
from tripmart.network.rebalancing import empty_drives, fleet_rebalancing_plan
from tripmart.network.shortest_paths import build_route_legs, find_fastest_paths
from tripmart.schemas import ZONES

FEBRUARY_FILTER = "strftime(tpep_pickup_datetime, '%Y-%m') = '2025-02'"
JANUARY_FILTER = "strftime(tpep_pickup_datetime, '%Y-%m') = '2025-01'"


def count_trips_by_route(data_dir, condition="true"):
    query = f"""SELECT pulocationid, dolocationid, count(*) FROM trips
               WHERE pulocationid + dolocationid IS NOT NULL AND {condition} GROUP BY ALL"""
    return Counter(
        {(pu, do): count for pu, do, count in collect_rows(sql(data_dir, query))}
    )


def compute_stationary_distribution(route_counts):
    nodes = sorted({node for route in route_counts for node in route})
    counts = np.array(
        [[route_counts[src, dst] for dst in nodes] for src in nodes], dtype=float
    )
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * counts / counts.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 500)[0]))


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    scores = dict(collect_rows(zone_flow_rank(spark, data_dir)))
    assert scores == pytest.approx(
        compute_stationary_distribution(count_trips_by_route(data_dir)), rel=1e-4
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_handles_dangling_nodes_rank_sinks_and_disconnected_components(spark):
    routes = [
        (1, 2),
        (1, 2),
        (1, 3),
        (3, 4),
        (4, 3),
        (5, 5),
        (6, 7),
        (7, 8),
        (8, 9),
        (9, 1),
    ]
    trips_df = create_df(
        spark, [make_trip(pu=pu, do=do) for pu, do in [*routes, (None, 1), (20, None)]]
    )
    scores = dict(collect_rows(compute_pagerank(trips_df)))
    assert scores == pytest.approx(
        compute_stationary_distribution(Counter(routes)), rel=1e-4
    )


def test_balancing_matches_twenty_iterations_of_proportional_fitting(spark, data_dir):
    base = count_trips_by_route(data_dir, JANUARY_FILTER)
    actual = count_trips_by_route(data_dir, FEBRUARY_FILTER)
    expected = {route: float(count) for route, count in base.items()}
    for axis in (0, 1) * 20:
        targets, marginals = Counter(), Counter()
        for route, count in actual.items():
            targets[route[axis]] += count
        for route, value in expected.items():
            marginals[route[axis]] += value
        for route, value in expected.items():
            expected[route] = (
                value and value * targets[route[axis]] / marginals[route[axis]]
            )
    assert_same_rows(
        route_matrix_balancing(spark, data_dir),
        [
            (*route, base[route], actual[route], value)
            for route, value in expected.items()
        ],
    )


def modularity(route_counts, membership):
    total_weight = route_counts.total()
    internal_weight = 0
    community_degrees = Counter()
    for (pu, do), count in route_counts.items():
        internal_weight += count * (membership[pu] == membership[do])
        community_degrees[membership[pu]] += count
        community_degrees[membership[do]] += count
    return internal_weight / total_weight - sum(
        (count / (2 * total_weight)) ** 2 for count in community_degrees.values()
    )


def max_modularity_gain(route_counts, membership):
    total_weight = route_counts.total()
    weights_by_node = defaultdict(Counter)
    community_degrees = Counter()
    for (pu, do), count in route_counts.items():
        for src, dst in ((pu, do), (do, pu)):
            weights_by_node[src][membership[dst]] += count
            community_degrees[membership[src]] += count
    return max(
        (weights[target] - weights[current]) / total_weight
        - weights.total()
        * (community_degrees[target] - community_degrees[current] + weights.total())
        / (2 * total_weight**2)
        for weights, current in (
            (weights_by_node[node], membership[node]) for node in weights_by_node
        )
        for target in community_degrees
    )


def test_community_modularity_beats_boroughs_and_is_locally_optimal(spark, data_dir):
    route_counts = count_trips_by_route(data_dir, "pulocationid <> dolocationid")
    rows = collect_rows(zone_communities(spark, data_dir))
    membership = {location: label for location, _, label in rows}
    boroughs = collect_rows(
        sql(data_dir, "SELECT locationid, borough FROM zone_lookup")
    )
    degrees = Counter(node for route in route_counts.elements() for node in route)

    assert sorted(row[:2] for row in rows) == sorted(degrees.items())
    assert all(
        membership[label] == label <= location for location, label in membership.items()
    )
    assert modularity(route_counts, membership) >= modularity(
        route_counts, defaultdict(lambda: None, boroughs)
    )
    assert max_modularity_gain(route_counts, membership) <= 0.001


def test_community_detection_finds_cliques_across_boroughs(spark):
    cliques = [(1, 2, 3, 4), (5, 6, 7, 8)]
    routes = [(pu, do) for clique in cliques for pu in clique for do in clique] * 3 + [
        (4, 5)
    ]
    trips_df = create_df(spark, [make_trip(pu=pu, do=do) for pu, do in routes])
    zones_df = create_df(
        spark, [(n, "Odd" if n % 2 else "Even", "", "") for n in range(1, 8)], ZONES
    )
    membership = {
        row[0]: row[2]
        for row in collect_rows(communities(trips_df.repartition(5), zones_df))
    }
    assert membership == {
        location: clique[0] for clique in cliques for location in clique
    }


def reference_min_mileage(edge_lengths, flow):
    """Return the minimum mileage by cancelling negative-cost cycles in ``flow`` until none remain."""
    flow, nodes = Counter(flow), {src for src, _ in edge_lengths}
    while True:
        costs = {
            edge: -length if flow[edge[::-1]] else length
            for edge, length in edge_lengths.items()
        }
        distance = dict.fromkeys(nodes, 0)
        predecessor = {}
        for _ in nodes:
            cycle_node = None
            for (src, dst), cost in costs.items():
                if distance[src] + cost < distance[dst]:
                    distance[dst], predecessor[dst], cycle_node = (
                        distance[src] + cost,
                        src,
                        dst,
                    )
            if cycle_node is None:
                return sum(count * edge_lengths[edge] for edge, count in flow.items())
        for _ in nodes:
            cycle_node = predecessor[cycle_node]
        cycle = [(predecessor[cycle_node], cycle_node)]
        while cycle[-1][0] != cycle_node:
            cycle.append((predecessor[cycle[-1][0]], cycle[-1][0]))
        bottleneck = min(flow[edge[::-1]] for edge in cycle if costs[edge] < 0)
        for edge in cycle:
            if costs[edge] < 0:
                flow[edge[::-1]] -= bottleneck
            else:
                flow[edge] += bottleneck


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_rebalancing_balances_every_location_with_near_optimal_mileage(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    trips_sql = f"""SELECT pulocationid, dolocationid, trip_distance FROM trips
                WHERE {FEBRUARY_FILTER} AND pulocationid <> dolocationid AND trip_distance > 0"""
    distances, surplus = defaultdict(list), Counter()
    for pu, do, distance in collect_rows(sql(data_dir, trips_sql)):
        distances[pu, do].append(distance)
        distances[do, pu].append(distance)
        surplus.update({pu: -1, do: 1})
    medians = {
        edge: sorted(values)[(len(values) - 1) // 2]
        for edge, values in distances.items()
    }

    plan = collect_rows(fleet_rebalancing_plan(spark, data_dir))
    assert sorted(row[:3] for row in plan) == sorted(
        (*edge, m) for edge, m in medians.items()
    )
    for src, dst, _, count in plan:
        assert count >= 0
        surplus.update({src: -count, dst: count})
    assert not any(surplus.values())
    edge_lengths = {edge: round(median * 100) for edge, median in medians.items()}
    flow = {(src, dst): count for src, dst, _, count in plan}
    assert sum(
        flow[edge] * edge_lengths[edge] for edge in flow
    ) <= 1.05 * reference_min_mileage(edge_lengths, flow)


def test_rebalancing_with_ratio_one_is_optimal_for_disconnected_components(spark):
    rng, trips, edge_lengths = random.Random(0), [], {}
    for component in range(0, 600, 10):
        for u, v in rng.sample(
            list(combinations(range(component, component + 7), 2)), 9
        ):
            edge_lengths[u, v] = edge_lengths[v, u] = rng.randint(0, 9)
            route = rng.sample([u, v], 2)
            distance = edge_lengths[u, v] / 100 + 0.001
            trips += [make_trip(None, *route, trip_distance=distance)] * rng.randint(
                1, 20
            )
    plan = collect_rows(empty_drives(create_df(spark, trips), allowed_ratio=1))
    surplus = Counter(trip["dolocationid"] for trip in trips)
    surplus.subtract(trip["pulocationid"] for trip in trips)
    for src, dst, _, count in plan:
        assert count >= 0
        surplus.update({src: -count, dst: count})
    assert not any(surplus.values())
    for component in range(60):
        flow = {
            (src, dst): count for src, dst, _, count in plan if src // 10 == component
        }
        lengths = {edge: edge_lengths[edge] for edge in flow}
        assert sum(
            flow[edge] * lengths[edge] for edge in flow
        ) == reference_min_mileage(lengths, flow)


def test_rebalancing_uses_multi_hop_paths_when_shorter(spark):
    edges = [(1, 3, 9.0)] * 4 + [
        (1, 2, 1.0),
        (2, 1, 1.0),
        (2, 3, 1.0),
        (3, 2, 1.0),
        (7, 8, 2.0),
    ]
    trips_df = create_df(
        spark, [make_trip(pu=pu, do=do, trip_distance=miles) for pu, do, miles in edges]
    )
    plan_df = empty_drives(trips_df).filter("cars > 0")
    assert_same_rows(plan_df, [(3, 2, 1.0, 4), (2, 1, 1.0, 4), (8, 7, 2.0, 1)])


def test_fastest_paths_have_no_hop_limit_and_break_ties_by_fewest_hops(spark):
    edges = [(n, n + 1, 100) for n in range(20)] + [(0, 20, 5000), (0, 2, 200)]
    trips = [make_trip(pu=pu, do=do, seconds=seconds) for pu, do, seconds in edges] * 3
    trips_df = create_df(spark, trips + [make_trip(pu=20, do=0)] * 2)
    paths = {
        row[:2]: row[2:]
        for row in collect_rows(find_fastest_paths(build_route_legs(trips_df)))
    }
    assert len(paths) == 21 * 20 // 2
    assert paths[0, 2] == (200, 1)
    assert paths[0, 20] == (2000, 19)


def test_catchments_handle_long_paths_ending_in_cycles_or_sinks(spark):
    path_edges = [(n, n + 1) for n in range(1, 70)]
    cycle_edges = [(100 + n, 100 + (n + 1) % 30) for n in range(30)] + [(99, 115)]
    trips_df = create_df(
        spark, [make_trip(pu=pu, do=do) for pu, do in path_edges + cycle_edges]
    )
    catchments_df = assign_catchments(
        find_main_destinations(trips_df, create_df(spark, [], ZONES))
    )
    assert Counter(row[2:] for row in collect_rows(catchments_df)) == {
        (1, 70): 70,
        (99, 31): 31,
    }


@pytest.mark.parametrize(
    "query",
    [zone_flow_rank, route_matrix_balancing, zone_communities, fleet_rebalancing_plan],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
