"""Test the layout's multilevel grids and graph coarsening against exact all-pairs sums."""

from collections import Counter

import numpy as np
import pytest

from snapgraph.graph.coarsening import coarsen
from snapgraph.graph.layout import _make_optimizer, layout
from snapgraph.graph.mesh import Mesh
from tests.helpers import make_df, collect_dicts, collect_tuples
from tests.test_graph import EDGE_CASE_ROWS, make_graph, make_edge_row


def make_clustered_points():
    """Return positions and degrees: a third clustered, a few on the boundary, the rest uniform."""
    rng = np.random.default_rng(1)
    boundary = [(-1, -1), (1, 1), (1, 0)]
    positions = np.vstack(
        [rng.normal(0.25, 0.02, (200, 2)), rng.uniform(-1, 1, (400, 2)), boundary]
    )
    return positions, rng.integers(1, 9, len(positions))


def compute_repulsion(spark, mesh):
    positions, degrees = make_clustered_points()
    rows = zip(range(len(positions)), degrees.tolist(), *positions.T.tolist())
    points_df = make_df(spark, rows, "node bigint, degree bigint, x double, y double")
    forces_df = mesh.with_push(points_df, points_df, int(degrees.sum()))
    return np.array(collect_tuples(forces_df, "node", "push_x", "push_y"))[:, 1:]


def test_finer_grids_reduce_force_error_for_dense_cluster(spark):
    positions, degrees = make_clustered_points()
    offsets = positions[:, None] - positions
    squared_distances = (offsets**2).sum(axis=2, keepdims=True) + np.eye(
        len(positions)
    )[..., None]
    exact = (offsets / squared_distances * degrees[:, None]).sum(axis=1) / degrees.sum()

    def relative_error(mesh):
        return (
            np.abs(compute_repulsion(spark, mesh) - exact).mean() / np.abs(exact).mean()
        )

    fine_mesh = Mesh(2048)
    assert fine_mesh.sizes == [32, 256, 2048]
    assert relative_error(fine_mesh) < 0.1 and relative_error(Mesh(32)) > 0.5


def test_forces_do_not_depend_on_tile_boundaries(spark):
    small = Mesh(160, tile_cells=24)
    large = Mesh(160, tile_cells=150)
    assert small.sizes == large.sizes
    assert compute_repulsion(spark, small) == pytest.approx(
        compute_repulsion(spark, large), abs=1e-9
    )


@pytest.mark.parametrize("resolution", [8, 192, 193, 10**5, 10**7])
def test_finest_grid_meets_resolution_and_coarsest_fits_one_tile(resolution):
    mesh = Mesh(resolution)
    assert (
        mesh.sizes[0] <= mesh.tile_cells
        and resolution <= mesh.sizes[-1] < 1.1 * resolution
    )


def test_coarsening_preserves_weight_between_and_within_groups(spark):
    levels = coarsen(
        make_graph(spark, EDGE_CASE_ROWS, degree_per_shard=3), max_nodes=10
    )
    assert len(levels) > 1 and 0 < levels[-1].coarse.n_nodes <= 10
    for level in levels:
        leaders, weights, degrees = (
            dict(collect_tuples(level.leaders)),
            Counter(),
            Counter(),
        )
        arcs = collect_tuples(level.fine.arcs, "src", "dst", "weight")
        assert leaders.items() <= {(src, dst) for src, dst, _ in arcs}
        for src, dst, weight in arcs:
            weights[leaders[src], leaders[dst]] += weight
            degrees[leaders[src]] += weight
        connected_nodes = {src for src, dst in weights if src != dst}
        assert collect_tuples(
            level.coarse.arcs, "src", "dst", "dst_degree", "weight"
        ) == sorted(
            (src, dst, degrees[dst], weights[src, dst])
            for src, dst in weights
            if src in connected_nodes
        )
        assert collect_tuples(level.coarse.nodes, "node", "degree") == sorted(
            (node, degrees[node]) for node in connected_nodes
        )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, [make_edge_row(f"d{n}", [f"o{n}"]) for n in range(12)]],
    ids=["chain", "islands"],
)
def test_layout_positions_every_node_at_any_coarsening_depth(spark, rows):
    graph = make_graph(spark, rows)
    positions = collect_dicts(layout(graph, max_iterations=1, sketch_nodes=10))
    assert (
        len({(row["node_type"], row["name"]) for row in positions})
        == len(positions)
        == graph.n_nodes
    )
    assert all(
        abs(row["x"]) <= 1 and abs(row["y"]) <= 1 and not row["settled"]
        for row in positions
    )


def test_single_task_forces_match_tiled_forces(spark):
    positions, degrees = make_clustered_points()
    mesh = Mesh(160, tile_cells=24)
    actual = mesh.array_push(int(degrees.sum()))(positions, degrees)
    assert actual == pytest.approx(compute_repulsion(spark, mesh), abs=1e-9)


def test_single_task_layout_matches_distributed_with_fewer_queries(spark, monkeypatch):
    rows = [make_edge_row(f"d{n}", [f"o{n}"], weight=9) for n in range(12)]
    rows += [
        make_edge_row(f"d{n}", [f"o{(n + k) % 12}" for k in (1, 2, 3, 4)])
        for n in range(12)
    ]
    graph = make_graph(spark, rows)
    original_with_push = Mesh.with_push
    calls = []
    monkeypatch.setattr(
        Mesh, "with_push", lambda *args: calls.append(1) or original_with_push(*args)
    )

    def run_layout(sketch_nodes):
        calls.clear()
        layout_df = layout(graph, max_iterations=3, sketch_nodes=sketch_nodes)
        return np.array(
            [row[1:] for row in collect_tuples(layout_df, "name", "x", "y")]
        ), len(calls)

    # The 12 groups have 108 arcs, which is between 10**2 and 11**2.
    (distributed, n_distributed_calls), (single_task, n_single_task_calls) = run_layout(
        10
    ), run_layout(11)
    assert (n_distributed_calls, n_single_task_calls) == (6, 3)
    assert single_task == pytest.approx(distributed, abs=1e-5)


def test_layout_converges_despite_oscillation_around_heavy_edge(spark):
    rows = [
        make_edge_row("hub", [f"leaf {n}" for n in range(300)]),
        make_edge_row("hub", ["giant"], weight=3000),
    ]
    assert layout(make_graph(spark, rows), max_iterations=100).first().settled


def test_step_size_decay_alone_does_not_count_as_convergence():
    step_sizes = []

    def oscillating_step(step_size):
        step_sizes.append(step_size)
        return 0.003 * step_size, 0.006 * step_size

    assert not _make_optimizer(tolerance=0.002, max_iterations=100)(oscillating_step)
    assert len(step_sizes) == 100 and step_sizes[-1] < 0.5
