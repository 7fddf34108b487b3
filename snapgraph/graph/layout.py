"""Force-directed layout for networks too large to lay out in a browser.

Springs pull each node toward its neighbors, nodes repel each other in proportion to their degree,
and gravity keeps disconnected components in view. Repulsion is approximated on grids
(:mod:`mesh`) rather than summed pairwise.

All forces derive from one energy function, which damping reduces, so the layout converges without
a cooling schedule. Most iterations would be spent moving whole clusters past each other, so a
small coarsened graph is laid out first (:mod:`coarsening`), and each finer graph is initialized
from the coarser layout. Around a node of very high degree, full steps overshoot and oscillate
indefinitely, so the step size is reduced when that happens.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.graph.coarsening import Contraction, coarsen
from snapgraph.graph.indexed import Graph
from snapgraph.graph.mesh import FIXED_POINT_SCALE, Mesh, make_force_kernel
from snapgraph.llm.support.cluster import checkpoint_and_cleanup
from snapgraph.operators.frames import observe_metrics
from snapgraph.operators.network import NODE_KEY
from snapgraph.sources.scratch import release

REPULSION, MOMENTUM = 0.2, 0.6

# Without springs, repulsion and gravity would spread the nodes evenly over a disc of this radius.
RADIUS = 0.8

_AXES = ("x", "y")

# Nodes start with zero velocity, so they get this many iterations to accelerate before convergence counts.
_WARMUP_ITERATIONS = 5

# Oscillation: the speed has not fallen to _PROGRESS of its best within _PATIENCE iterations, while
# the velocity changes by over _SWING of the speed per iteration. The step size is then scaled by _BRAKE.
_PROGRESS, _PATIENCE, _SWING, _BRAKE = 0.9, 10, 0.3, 0.7

# Iterations on the coarsest graph are cheap, so it takes many small steps with high momentum.
_SKETCH_STEPS, _SKETCH_STEP, _SKETCH_MOMENTUM = 250, 0.6, 0.93

# A coarse node is rigid, whereas its members could move independently. Softer springs compensate.
_COARSE_LAYOUT_STIFFNESS = 0.8

# Runs one iteration with the given step size; returns the mean speed and mean velocity change.
_StepFunction = Callable[[float], tuple[float, float]]

# Calls a step function repeatedly and returns whether the layout converged.
_Optimizer = Callable[[_StepFunction], bool]


def layout(
    graph: Graph,
    previous: DataFrame | None = None,
    *,
    tolerance: float = 0.002,
    max_iterations: int = 1000,
    sketch_nodes: int = 1024,
) -> DataFrame:
    """Compute deterministic ``x`` and ``y`` coordinates between -1 and 1 for each node.

    Iterates until the mean displacement is below ``tolerance`` or ``max_iterations`` is reached;
    the ``settled`` column indicates convergence. The finest grid has four cells per node at any
    graph size. Only the coarsest graph, of at most ``sketch_nodes`` nodes, is collected to the
    driver. A coarsened graph with at most ``sketch_nodes`` squared directed edges is laid out in a
    single task. Larger ones are distributed, as is the full network regardless of its size.

    If a ``previous`` layout is given, existing nodes are warm-started from it. This allows resuming
    an unconverged layout and keeps positions stable from one upload to the next.
    """
    optimizer = _make_optimizer(tolerance, max_iterations)
    if previous is None:
        contractions = coarsen(graph, sketch_nodes)
        coarse_positions = _compute_coarse_layout(contractions[-1].coarse)
        for contraction in reversed(contractions):
            initial_positions = _inherit_positions(
                contraction,
                _rotate(
                    coarse_positions,
                    _compute_rotation_angle(contraction, coarse_positions),
                ),
            )
            if (
                contraction.fine is not graph
                and contraction.fine.arcs.count() <= sketch_nodes**2
            ):
                state = _run_simulation_in_task(
                    contraction.fine, initial_positions, optimizer
                )
            else:
                state, converged = _run_simulation(
                    contraction.fine, initial_positions, optimizer
                )
            contraction.release()
            release(coarse_positions)
            coarse_positions = state
    else:
        initial_positions = graph.nodes.join(
            previous.select(*NODE_KEY, *_AXES), list(NODE_KEY), "left"
        )
        state, converged = _run_simulation(graph, initial_positions, optimizer)
    return graph.named(state).select(
        *NODE_KEY, "degree", *_AXES, F.lit(converged).alias("settled")
    )


def _build_mesh(graph: Graph) -> Mesh:
    return Mesh(max(8, math.ceil(2 * math.sqrt(graph.n_nodes))))


def _noise_sql(salt: str) -> str:
    return f"(xxhash64(node_type, name, '{salt}') / pow(2, 63))"


def _random_coordinate_sql(axis: str) -> str:
    return f"{0.875 * RADIUS}D * {_noise_sql(axis)}"


def _offset(graph: Graph, axis: str) -> str:
    """Return SQL for a small deterministic jitter between a node and its spring anchor point.

    The jitter separates nodes with identical neighbors, which no grid is fine enough to do.
    """
    spacing = min(0.1, 1.5 / math.sqrt(max(graph.n_nodes, 1)))
    return f"{spacing}D * {_noise_sql('offset ' + axis)}"


def _compute_coarse_layout(graph: Graph) -> DataFrame:
    """Lay out a small graph on the driver with dense matrices; return ``node``, ``x`` and ``y``."""
    nodes = graph.nodes.selectExpr(
        "node", "degree", *map(_random_coordinate_sql, _AXES)
    ).toArrow()
    node_ids, degree, *coordinates = (
        column.to_numpy() for column in nodes.sort_by("node").columns
    )
    edges = graph.arcs.select("src", "dst", "weight").toArrow()
    src, dst = (
        np.searchsorted(node_ids, edges[endpoint].to_numpy())
        for endpoint in ("src", "dst")
    )
    spring_weights = np.zeros((len(node_ids), len(node_ids)))
    spring_weights[src, dst] = edges["weight"].to_numpy() / degree[src]

    positions = np.column_stack(coordinates)
    velocity = 0.0
    force_kernel = make_force_kernel(_build_mesh(graph).blur)
    mass = degree / max(graph.total_degree, 1)
    for _ in range(_SKETCH_STEPS):
        squared_norms = (positions**2).sum(axis=1)
        pair_weights = mass * force_kernel(
            squared_norms[:, None] + squared_norms - 2 * positions @ positions.T
        )
        repulsion = (
            positions * pair_weights.sum(axis=1, keepdims=True)
            - pair_weights @ positions
        )
        forces = _COARSE_LAYOUT_STIFFNESS * (
            spring_weights @ positions - positions
        ) + REPULSION * (repulsion - positions / RADIUS**2)
        new_positions = np.clip(
            positions + _SKETCH_MOMENTUM * velocity + _SKETCH_STEP * forces, -1, 1
        )
        positions, velocity = new_positions, new_positions - positions
    return graph.nodes.sparkSession.createDataFrame(
        pa.table([node_ids, *positions.T], ["node", *_AXES])
    )


def _inherit_positions(
    contraction: Contraction, coarse_positions: DataFrame
) -> DataFrame:
    """Return the finer graph's nodes, with each division at its coarse node's position plus jitter."""
    leader_positions = coarse_positions.select(F.col("node").alias("leader"), *_AXES)
    division_positions = (
        contraction.leaders.filter(contraction.fine.is_division("node"))
        .join(leader_positions, "leader")
        .drop("leader")
    )
    jittered = {
        axis: F.expr(f"{axis} + {_offset(contraction.fine, axis)}") for axis in _AXES
    }
    return contraction.fine.nodes.join(division_positions, "node", "left").withColumns(
        jittered
    )


def _compute_rotation_angle(
    contraction: Contraction, coarse_positions: DataFrame
) -> float:
    """Return the rotation of the coarse layout that minimizes the finer graph's spring energy.

    Offsets do not rotate with the layout, which would otherwise drift slowly toward this angle.
    """
    with_targets = _with_spring_targets(
        contraction.fine,
        _initialize_positions(
            contraction.fine, _inherit_positions(contraction, coarse_positions)
        ),
    )
    torque = "(x - target_x) * offset_y - (y - target_y) * offset_x"
    tension = "(x - target_x) * offset_x + (y - target_y) * offset_y"
    sum_exprs = (
        f"sum(CAST(degree * ({term}) AS DECIMAL(38, 15)))" for term in (torque, tension)
    )
    return math.atan2(
        *(total or 0 for total in with_targets.selectExpr(*sum_exprs).first())
    )


def _rotate(points: DataFrame, angle: float) -> DataFrame:
    x = F.col("x")
    y = F.col("y")
    cos = math.cos(angle)
    sin = math.sin(angle)
    return points.withColumns({"x": x * cos - y * sin, "y": x * sin + y * cos})


def _make_optimizer(tolerance: float, max_iterations: int) -> _Optimizer:
    """Build an optimizer that iterates to convergence, scaling the tolerance with the step size."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def optimize(step_fn: _StepFunction) -> bool:
        step_size = 1.0
        best_speed = math.inf
        last_reset = 0
        for iteration in range(1, max_iterations + 1):
            speed, velocity_change = step_fn(step_size)
            if iteration >= _WARMUP_ITERATIONS and speed < tolerance * step_size:
                return True
            if speed < _PROGRESS * best_speed:
                best_speed, last_reset = speed, iteration
            elif (
                iteration - last_reset >= _PATIENCE and velocity_change > _SWING * speed
            ):
                step_size = _BRAKE * step_size
                best_speed = speed
                last_reset = iteration
        return False

    return optimize


def _run_simulation(
    graph: Graph, initial_positions: DataFrame, optimizer: _Optimizer
) -> tuple[DataFrame, bool]:
    """Run the distributed force simulation; return the final state and whether it converged."""
    magnitudes = {"speed": "hypot(speed_x, speed_y)", "change": "change"}
    metrics = {
        name: F.expr(f"sum(bigint({magnitude} * {FIXED_POINT_SCALE}))")
        for name, magnitude in magnitudes.items()
    }

    def run_step(step_size: float) -> tuple[float, float]:
        nonlocal state
        next_state, observation = observe_metrics(
            _apply_forces(cached_graph, state, step_size), **metrics
        )
        state, previous_state = checkpoint_and_cleanup(next_state.drop("change")), state
        release(previous_state)
        totals, divisor = observation.get, FIXED_POINT_SCALE * graph.n_nodes
        return totals["speed"] / divisor, totals["change"] / divisor

    with graph.resident() as cached_graph:
        state = checkpoint_and_cleanup(
            _initialize_positions(cached_graph, initial_positions)
        )
        converged = not graph.n_nodes or optimizer(run_step)
    return state, converged


def _run_simulation_in_task(
    graph: Graph, initial_positions: DataFrame, optimizer: _Optimizer
) -> DataFrame:
    """Single-task :func:`_run_simulation` for small graphs, where shuffle overhead would dominate."""
    compute_repulsion = _build_mesh(graph).array_push(graph.total_degree)

    def simulate(nodes: pa.Table, edges: pa.Table) -> pa.Table:
        node_ids, degree, *state_columns = (
            column.to_numpy() for column in nodes.sort_by("node").columns
        )
        positions, offset, velocity = np.hsplit(np.column_stack(state_columns), 3)
        *endpoints, weight = (column.to_numpy() for column in edges.columns)
        src, dst = np.searchsorted(node_ids, endpoints)

        def run_step(step_size: float) -> tuple[float, float]:
            nonlocal positions, velocity
            anchors = np.trunc((positions - offset) * FIXED_POINT_SCALE).T
            neighbor_means = [
                np.bincount(dst, weight * anchor[src]) / degree for anchor in anchors
            ]
            target = np.column_stack(neighbor_means) / FIXED_POINT_SCALE + offset
            forces = (
                target
                - positions
                + REPULSION
                * (compute_repulsion(positions, degree) - positions / RADIUS**2)
            )
            new_positions = np.clip(
                positions + MOMENTUM * velocity + step_size * forces, -1, 1
            )
            positions, velocity, velocity_change = (
                new_positions,
                new_positions - positions,
                new_positions - positions - velocity,
            )
            return np.hypot(*velocity.T).mean(), np.hypot(*velocity_change.T).mean()

        optimizer(run_step)
        return pa.table([node_ids, *positions.T], ["node", *_AXES])

    edges = graph.arcs.select("src", "dst", "weight")
    cogrouped = (
        _initialize_positions(graph, initial_positions)
        .groupBy()
        .cogroup(edges.groupBy())
    )
    return checkpoint_and_cleanup(
        cogrouped.applyInArrow(simulate, "node bigint, x double, y double")
    )


def _initialize_positions(graph: Graph, initial_positions: DataFrame) -> DataFrame:
    """Fill in missing positions: divisions pseudo-randomly, organizations among their divisions."""
    filled = initial_positions.selectExpr(
        "node",
        "degree",
        f"x IS NOT NULL OR node < {graph.n_divisions} AS is_placed",
        *(
            f"coalesce({axis}, {_random_coordinate_sql(axis)}) AS {axis}"
            for axis in _AXES
        ),
        *(f"{_offset(graph, axis)} AS offset_{axis}" for axis in _AXES),
    )
    return _with_spring_targets(graph, filled).selectExpr(
        "node",
        "degree",
        *(
            f"{_clamp_sql(f'if(is_placed, {axis}, target_{axis})')} AS {axis}"
            for axis in _AXES
        ),
        *(f"offset_{axis}" for axis in _AXES),
        *(f"0D AS speed_{axis}" for axis in _AXES),
    )


def _clamp_sql(coordinate: str) -> str:
    return f"least(greatest({coordinate}, -1D), 1D)"


def _with_spring_targets(graph: Graph, state: DataFrame) -> DataFrame:
    """Add ``target_x`` and ``target_y``, the equilibrium position of each node's springs."""
    state_columns = [name for name in state.columns if name not in ("node", "degree")]
    aggregated = graph.send(state).agg(
        *(
            F.expr(f"max(if(src = dst, {name}, NULL)) AS {name}")
            for name in state_columns
        ),
        *(
            F.expr(
                f"sum(weight * bigint(({axis} - offset_{axis}) * {FIXED_POINT_SCALE})) AS sum_{axis}"
            )
            for axis in _AXES
        ),
    )
    target_exprs = (
        f"sum_{axis} / degree / {FIXED_POINT_SCALE} + offset_{axis} AS target_{axis}"
        for axis in _AXES
    )
    return aggregated.selectExpr(*state.columns, *target_exprs)


def _apply_forces(graph: Graph, state: DataFrame, step_size: float) -> DataFrame:
    """Move each node by its momentum and ``step_size`` times its net force; add velocity ``change``."""

    def next_position_sql(axis: str) -> str:
        attraction = f"{step_size}D * target_{axis} - {step_size}D * {axis}"
        repulsion = f"{step_size * REPULSION}D * (push_{axis} - {axis} / {RADIUS**2}D)"
        return _clamp_sql(
            f"{axis} + {MOMENTUM}D * speed_{axis} + {attraction} + {repulsion}"
        )

    with_forces = _build_mesh(graph).with_push(
        _with_spring_targets(graph, state), state, graph.total_degree
    )
    return with_forces.selectExpr(
        "node",
        "degree",
        *(f"{next_position_sql(axis)} AS {axis}" for axis in _AXES),
        *(f"offset_{axis}" for axis in _AXES),
        *(f"{next_position_sql(axis)} - {axis} AS speed_{axis}" for axis in _AXES),
        f"hypot({next_position_sql('x')} - x - speed_x, {next_position_sql('y')} - y - speed_y) AS change",
    )
