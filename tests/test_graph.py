import math
import random
from collections import Counter

import numpy as np
import pytest

from snapgraph import load_registry
from snapgraph.graph.communities import communities
from snapgraph.graph.components import islands, label_components
from snapgraph.graph.hops import compute_hop_distances
from snapgraph.graph.indexed import build_partner_graph
from snapgraph.graph.layout import layout
from snapgraph.graph.pagerank import pagerank
from tests import brute_force
from tests.helpers import (
    EXPORT_SCHEMA,
    to_export_cells,
    make_df,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)


def make_edge_row(division, organizations, weight=1):
    row = {"division": division, "organizations": organizations}
    return to_export_cells(row | {"organization_types": ["t"] * weight})


# Covers a hub with a long chain attached, skewed weights, two isolated components, and a name
# used for both a division and an organization.
EDGE_CASE_ROWS = [
    make_edge_row("hub", [f"leaf {n}" for n in range(60)] + ["tail 0"], weight=40),
    *(make_edge_row(f"step {n}", [f"tail {n}", f"tail {n + 1}"]) for n in range(12)),
    make_edge_row("alone", ["alone"], weight=900),
    make_edge_row(" ", ["hub"]),
]


def make_graph(spark, rows, **options):
    return build_partner_graph(
        load_registry(make_df(spark, rows, EXPORT_SCHEMA)), **options
    )


def collect_by_node(df):
    return {(row.pop("node_type"), row.pop("name")): row for row in collect_dicts(df)}


@pytest.fixture(scope="module")
def sample_rows(sample_folder):
    return read_table_rows(sample_folder, "partnerships")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def network(request, spark, sample_rows):
    """Return a graph with heavily sharded hubs and the equivalent plain Python adjacency map."""
    rows = sample_rows if request.param == "sample" else EDGE_CASE_ROWS
    return make_graph(spark, rows, degree_per_shard=25), brute_force.neighbors(rows)


def test_connected_components(spark, network):
    _, neighbors = network
    edges = [
        (a[1], b[1]) for a in neighbors for b in neighbors[a] if a[0] == "division"
    ]
    actual = collect_by_node(
        islands(make_df(spark, edges, "division string, organization string"))
    )
    assert actual.keys() == neighbors.keys()
    for node, row in actual.items():
        component = brute_force.shortest_distances(neighbors, node)
        sizes = Counter(node_type for node_type, _ in component)
        assert list(row.values()) == [
            min(component)[1],
            sizes["division"],
            sizes["org"],
        ]


def test_connected_components_of_long_chains(spark):
    node_ids = random.Random(0).sample(range(3000), 3000)
    edges = [(a, b) for a, b in zip(node_ids, node_ids[2:], strict=False)]
    labels = dict(
        collect_tuples(
            label_components(make_df(spark, edges, "src bigint, dst bigint"))
        )
    )
    chain_labels = [{labels[node] for node in node_ids[parity::2]} for parity in (0, 1)]
    assert (
        len(chain_labels[0]) == len(chain_labels[1]) == 1
        and chain_labels[0] != chain_labels[1]
    )


def test_pagerank_matches_exact_solution(network):
    graph, neighbors = network
    nodes = list(neighbors)
    weights = np.array([[neighbors[a][b] for b in nodes] for a in nodes], dtype=float)
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    actual = collect_by_node(pagerank(graph))
    assert [actual[node]["score"] for node in nodes] == pytest.approx(
        expected, rel=0.001
    )
    assert [actual[node]["degree"] for node in nodes] == list(weights.sum(axis=0))
    assert sum(row["score"] for row in actual.values()) == pytest.approx(1, abs=1e-12)


def test_hop_distances(network):
    graph, neighbors = network
    start = min(
        neighbors, key=lambda node: (node[0], -neighbors[node].total(), node[1])
    )
    hops = brute_force.shortest_distances(neighbors, start)
    expected = {node: {"hops": hops.get(node), "via": None} for node in neighbors}
    for node in hops.keys() - {start}:
        expected[node]["via"] = min(n for n in neighbors[node] if hops[n] < hops[node])[
            1
        ]
    assert collect_by_node(compute_hop_distances(graph)) == expected


def test_hop_distances_from_explicit_start_node(spark):
    graph = make_graph(spark, EDGE_CASE_ROWS)
    reachable_df = compute_hop_distances(graph, "hub", node_type="org").dropna(
        subset="hops"
    )
    assert collect_tuples(reachable_df) == [
        ("division", "", 1, "hub"),
        ("org", "hub", 0, None),
    ]
    with pytest.raises(ValueError, match="nowhere"):
        compute_hop_distances(graph, "nowhere")


def modularity(neighbors, community):
    total_weight = sum(edges.total() for edges in neighbors.values())
    internal_weight, degrees = 0, Counter()
    for node, edges in neighbors.items():
        degrees[community[node]] += edges.total()
        internal_weight += sum(
            w for other, w in edges.items() if community[other] == community[node]
        )
    return internal_weight / total_weight - sum(
        (degree / total_weight) ** 2 for degree in degrees.values()
    )


def test_community_modularity_beats_per_division_baseline(network):
    graph, neighbors = network
    actual = collect_by_node(communities(graph))
    community = {node: row["community"] for node, row in actual.items()}
    baseline = {
        node: (
            node
            if node[0] == "division"
            else min(edges, key=lambda d, e=edges: (-e[d], d))
        )
        for node, edges in neighbors.items()
    }
    margin = 0.15 if len(neighbors) > 500 else 0
    assert modularity(neighbors, community) >= modularity(neighbors, baseline) + margin
    for label, size in Counter(community.values()).items():
        members = {node for node in community if community[node] == label}
        assert members <= brute_force.shortest_distances(neighbors, min(members)).keys()
        assert {actual[node]["community_size"] for node in members} == {size}


@pytest.mark.parametrize(
    "algorithm", [communities, lambda graph: layout(graph, max_iterations=3)]
)
def test_results_do_not_depend_on_partitioning(request, spark, odd_folder, algorithm):
    rows = read_table_rows(odd_folder, "partnerships")
    expected = collect_tuples(algorithm(make_graph(spark, rows)))
    request.getfixturevalue("like_a_cluster")
    assert (
        collect_tuples(algorithm(make_graph(spark, rows[::-1], degree_per_shard=3)))
        == expected
    )


def collect_positions(df):
    return {node: (row["x"], row["y"]) for node, row in collect_by_node(df).items()}


@pytest.fixture(scope="module")
def first(spark, sample_rows):
    return layout(make_graph(spark, sample_rows))


def test_layout_is_stable_after_convergence(spark, sample_rows, first):
    positions = collect_positions(first)
    resumed_df = layout(
        make_graph(spark, sample_rows), first, tolerance=0, max_iterations=32
    )
    assert first.first().settled and not resumed_df.first().settled
    new_positions = collect_positions(resumed_df)
    radius = np.mean([math.hypot(*point) for point in positions.values()])
    assert (
        np.mean([math.dist(positions[node], new_positions[node]) for node in positions])
        < 0.1 * radius
    )


def test_layout_has_short_edges_no_overlap_and_stable_updates(
    spark, sample_rows, first
):
    neighbors = brute_force.neighbors(sample_rows)
    positions = collect_positions(first)
    points = np.array(list(positions.values()))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    edge_length = np.mean(
        [math.dist(positions[a], positions[b]) for a in neighbors for b in neighbors[a]]
    )
    assert positions.keys() == neighbors.keys() and np.abs(points).max() <= 1
    assert edge_length < 0.4 * distances.mean()
    assert np.percentile(np.sort(distances)[:, 1], 5) > 0.1 / math.sqrt(len(positions))

    division = min(neighbors)
    extended_graph = make_graph(
        spark, [*sample_rows, make_edge_row(f" {division[1]}", ["newcomer"])]
    )
    updated = collect_positions(layout(extended_graph, previous=first))
    assert (
        np.mean([math.dist(positions[node], updated[node]) for node in positions])
        < 0.02
    )
    assert math.dist(updated["org", "newcomer"], updated[division]) < edge_length
