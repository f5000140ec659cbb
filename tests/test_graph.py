"""Tests comparing the graph algorithms with reference implementations on synthetic graphs."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from skytally.network.airlines import network_overlap
from skytally.network.airports import airport_communities, detect_traffic_communities
from skytally.operators.graph import connected_components, page_rank, shortest_paths
from skytally.statements import expand_includes
from tests.builders import to_multiset, make_df, make_landed_df, leg
from tests.comparison import run_sql


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = Random(1).sample(range(1000), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    cycle = nodes[900:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle[:1]),
    ]
    components_df = connected_components(
        make_df(spark, "source int, target int", edges * 2)
    )
    assert dict(components_df.collect()) == {
        n: min(component) for component in (chain, star, cycle) for n in component
    }


def test_connected_components_are_computed_per_graph(spark):
    edges_df = make_df(
        spark, "graph string, source int, target int", [("x", 1, 2), ("y", 3, 2)]
    )
    expected = [("x", 1, 1), ("x", 2, 1), ("y", 2, 2), ("y", 3, 2)]
    assert to_multiset(connected_components(edges_df, ["graph"])) == Counter(expected)


@pytest.mark.parametrize("dead_ends", [0, 4])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    num_nodes, rng = 12, np.random.default_rng(1)
    weights = rng.integers(1, 9, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.5
    )
    weights[:dead_ends] = 0
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    weights[:dead_ends] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = page_rank(
        make_df(spark, "source int, target int, weight long", edges), iterations=7
    )
    assert dict(ranks_df.collect()) == pytest.approx(dict(enumerate(scores)), abs=1e-14)


def test_shortest_paths_minimises_hops_and_distance_independently(spark):
    chain_edges = [(node, node + 1, 1.0) for node in range(14)]
    edges = [*chain_edges, (0, 12, 100.0), (5, 5, 0.0), (13, 0, 1.0), (99, 0, 1.0)]
    paths_df = shortest_paths(
        make_df(spark, "source int, target int, length double", edges),
        make_df(spark, "start int", [(0,)]),
    )
    expected = [
        (node, node if node < 12 else node - 11, float(node)) for node in range(15)
    ]
    assert to_multiset(paths_df, "node", "hops", "distance") == Counter(expected)


def test_network_overlap_when_route_airlines_span_multiple_slices(spark):
    airline_codes = [f"A{index:03d}" for index in range(150)]
    flights_df = make_landed_df(
        spark,
        "flight",
        [leg(code, "AAA", "BBB", airline_icao=code) for code in airline_codes],
    )
    actual = to_multiset(
        network_overlap(flights_df), "airline_a", "airline_b", "shared_routes"
    )
    assert actual == Counter((*pair, 1) for pair in combinations(airline_codes, 2))


def test_community_detection_recovers_planted_communities(spark):
    rng = Random(4)
    regions = [[f"{letter}{index:02d}" for index in range(15)] for letter in "ABCD"]
    all_airports = sum(regions, [])
    routes = [rng.sample(region, 2) for region in regions for _ in range(120)]
    routes += [rng.sample(all_airports, 2) for _ in range(25)]
    invalid_rows = [
        leg(None, "A00", "ZZZ"),
        leg("x", "A00", "A00"),
        leg("y", "N/A", "B00"),
    ]
    rows = [
        leg(str(index), *route) for index, route in enumerate(routes)
    ] + invalid_rows

    airports_by_community = defaultdict(list)
    for row in (
        detect_traffic_communities(make_landed_df(spark, "flight", rows))
        .orderBy("iata")
        .collect()
    ):
        airports_by_community[row.community_iata].append(row.iata)
    assert list(airports_by_community.values()) == regions


def test_communities_have_higher_modularity_than_timezone_areas(spark, medium_dir):
    sql = "SELECT airport_a, airport_b, count(DISTINCT id) FROM {{ legs }} GROUP BY ALL"
    routes = [
        tuple(row.values())
        for row in run_sql(expand_includes(sql), medium_dir).to_pylist()
    ]

    def compute_modularity(labels: dict) -> float:
        volume, internal_weight = Counter(), 0
        for a, b, flight_count in routes:
            volume[labels.get(a)] += flight_count
            volume[labels.get(b)] += flight_count
            internal_weight += 2 * flight_count * (labels.get(a) == labels.get(b))
        return internal_weight / volume.total() - sum(
            (v / volume.total()) ** 2 for v in volume.values()
        )

    timezone_areas = run_sql(
        "SELECT iata, split_part(timezone_name, '/', 1) FROM airports", medium_dir
    )
    communities = dict(
        airport_communities(spark, medium_dir)
        .select("iata", "community_iata")
        .collect()
    )
    assert communities.keys() == {code for route in routes for code in route[:2]}
    assert compute_modularity(communities) > max(
        0.6, compute_modularity(dict(zip(*timezone_areas.to_pydict().values())))
    )
