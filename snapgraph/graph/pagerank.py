"""Weighted PageRank with a guaranteed per-node error bound."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.graph.indexed import Graph
from snapgraph.operators.frames import scalar_aggregate
from snapgraph.operators.network import NODE_KEY
from snapgraph.sources.scratch import materialize, release

_STEPS_PER_CHECKPOINT = 5


def pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each node's ``degree`` and ``score``, accurate to a relative ``tolerance``.

    Scores sum to 1. The graph is bipartite, so divisions and organizations are updated alternately
    with over-relaxation (the cyclic Chebyshev method of Golub and Varga, 1961). This takes less
    than a third of the joins that power iteration needs.

    The solver computes each node's ``level``: its score times the node count, divided by its degree.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    initial_level = graph.n_nodes / max(graph.total_degree, 1)
    state = graph.nodes.select("node", "degree", F.lit(initial_level).alias("level"))
    if graph.n_nodes:
        with graph.resident() as cached_graph:
            # Tighten the tolerance, since normalizing the scores to sum to 1 can double the error.
            state = _solve(cached_graph, state, damping, tolerance / (2 + tolerance))
    raw_score = F.col("level") * F.col("degree")
    score = (raw_score / scalar_aggregate(state, F.sum(raw_score))).alias("score")
    return graph.named(state.select("node", score)).select(*NODE_KEY, "degree", "score")


def _solve(
    graph: Graph, state: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    last_checkpoint = state
    for step, relaxation_factor in enumerate(_relaxation_factors(damping), 1):
        side_filter = f"dst {'<' if step % 2 else '>='} {graph.n_divisions}"
        state = _compute_residuals(
            graph, state, damping, along=f"{side_filter} OR src = dst"
        ).selectExpr(
            "node",
            "degree",
            f"level + {relaxation_factor}D * coalesce(residual, 0) AS level",
        )
        if step % _STEPS_PER_CHECKPOINT:
            continue
        state = materialize(state)
        release(last_checkpoint)
        last_checkpoint = state
        # The convergence check costs as much as a step, so skip it until it is likely to pass.
        expected_error = convergence_rate**step / (1 - damping)
        if (
            expected_error < tolerance
            and _compute_error_bound(graph, state, damping) < tolerance
        ):
            return state
        if expected_error < 1e-30:
            break
    raise ValueError(
        f"A tolerance of {tolerance:.0e} is beyond floating point precision"
    )


def _relaxation_factors(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        # Round down so that later steps use identical literals and hit Spark's codegen cache.
        yield math.floor(factor * 1000) / 1000


def _compute_residuals(
    graph: Graph, state: DataFrame, damping: float, along: str = "true"
) -> DataFrame:
    """Add each node's ``residual``, which is null if it received no messages from its neighbors."""
    aggregated = graph.send(state, along).agg(
        F.expr("max(if(src = dst, level, NULL)) AS level"),
        F.expr("sum(if(src = dst, NULL, level * weight)) AS inflow"),
    )
    implied_level = f"({1 - damping}D + {damping}D * inflow) / degree"
    return aggregated.selectExpr(
        "node", "degree", "level", f"{implied_level} - level AS residual"
    )


def _compute_error_bound(graph: Graph, state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of any node's level.

    If no residual exceeds ``max_ratio * (1 - damping) * (1 / degree + min_level)``, then each
    level's error is at most ``max_ratio`` times the sum of its true value and ``min_level``.
    """
    min_level = F.greatest(scalar_aggregate(state, F.min("level")), F.lit(0.0))
    ratio = F.abs("residual") / ((1 - damping) * (1 / F.col("degree") + min_level))
    ratios = _compute_residuals(graph, state, damping).select(ratio.alias("ratio"))
    max_ratio = ratios.agg(F.max("ratio")).first()[0]
    return 2 * max_ratio / (1 - max_ratio) if max_ratio < 1 else math.inf
