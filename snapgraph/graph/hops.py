"""Unweighted shortest paths in the partner network, by breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.graph.indexed import Graph
from snapgraph.operators.frames import union_all
from snapgraph.operators.network import NODE_KEY
from snapgraph.operators.partner_network import DIVISION
from snapgraph.sources.scratch import materialize, release

_LEVELS_PER_PRUNING = 4
_NO_PARENT = -1


def compute_hop_distances(
    graph: Graph, start: str | None = None, node_type: str = DIVISION
) -> DataFrame:
    """Return each node's distance in ``hops`` from a start node, and its predecessor (``via``).

    The start defaults to the ``node_type`` node with the highest degree. Ties between predecessors
    are broken by the smallest name. Both columns are null for unreachable nodes.
    """
    visited = union_all(
        _levels(graph, materialize(_select_start_node(graph, start, node_type)))
    )
    parent_names = graph.nodes.select(
        F.col("node").alias("parent"), F.col("name").alias("via")
    )
    distances = visited.join(parent_names, "parent", "left")
    return graph.named(distances, "left").select(*NODE_KEY, "hops", "via")


def _levels(graph: Graph, start_node: DataFrame) -> list[DataFrame]:
    """Return one DataFrame of nodes per BFS level, ending with the first empty level.

    Only the frontier is joined with the edges, and edges into visited nodes are pruned
    periodically. After the dense first levels, a long path therefore has few edges left to scan.
    """
    edges = graph.arcs.filter("src <> dst").select("src", "dst")
    levels = [start_node]
    while not levels[-1].isEmpty():
        if len(levels) % _LEVELS_PER_PRUNING == 0:
            visited = union_all(levels[-_LEVELS_PER_PRUNING:]).select(
                F.col("node").alias("dst")
            )
            edges, previous_edges = (
                materialize(edges.join(visited, "dst", "left_anti")),
                edges,
            )
            release(previous_edges)
        frontier = levels[-1].select(F.col("node").alias("src"), "hops")
        neighbors = (
            edges.join(frontier, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("src").alias("parent"))
        )
        # The graph is bipartite, so a visited neighbor can only be in the previous level.
        previous_level = levels[max(len(levels) - 2, 0)]
        levels.append(materialize(neighbors.join(previous_level, "node", "left_anti")))
    return levels


def _select_start_node(graph: Graph, name: str | None, node_type: str) -> DataFrame:
    candidates = graph.nodes.filter(F.col("node_type") == node_type)
    if name is not None:
        candidates = candidates.filter(F.col("name") == name)
        if candidates.isEmpty():
            raise ValueError(f"The network has no {node_type} named '{name}'")
    start_node = candidates.orderBy(F.desc("degree"), "node").limit(1)
    return start_node.selectExpr("node", "0 AS hops", f"{_NO_PARENT}L AS parent")
