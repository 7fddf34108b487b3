"""Operators for any network represented as an edge list.

An edge has ``source_type``, ``source``, ``target_type``, ``target`` and ``weight``. Nodes are
keyed by type and name, so the same name under two types is two distinct nodes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.frames import union_all
from snapgraph.operators.ranking import collect_in_chunks, with_row_numbers, top_k
from snapgraph.sources.scratch import materialize

EDGE_KEY = ("source_type", "source", "target_type", "target")
NODE_KEY = ("node_type", "name")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node_type``, ``name``, ``neighbor_type``, ``neighbor``."""

    def build_directed_edge(src: str, dst: str) -> Column:
        return F.struct(
            F.col(f"{src}_type").alias("node_type"),
            F.col(src).alias("name"),
            F.col(f"{dst}_type").alias("neighbor_type"),
            F.col(dst).alias("neighbor"),
        )

    both_directions = F.inline(
        F.array(
            build_directed_edge("source", "target"),
            build_directed_edge("target", "source"),
        )
    )
    return edges.select(
        both_directions, *(name for name in edges.columns if name not in EDGE_KEY)
    )


def degrees(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each node's weighted degree; ``group_cols`` distinguishes multiple networks."""
    return (
        symmetrize_edges(edges)
        .groupBy(*group_cols, *NODE_KEY)
        .agg(F.sum("weight").alias("degree"))
    )


def adjacency_chunks(edges: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Return each node's sorted neighbors by type, in rows of at most ``chunk_size`` ``items``."""
    directed_df = symmetrize_edges(materialize(edges.select(*EDGE_KEY)))
    return collect_in_chunks(
        directed_df, [*NODE_KEY, "neighbor_type"], "neighbor", chunk_size
    )


def top_nodes(edges: DataFrame, node_types: Sequence[str], k: int = 5) -> DataFrame:
    """Return the top ``k`` nodes of each type by degree, breaking ties by ascending name."""
    degrees_df = materialize(degrees(edges))
    return union_all(
        top_k(degrees_df.filter(F.col("node_type") == node_type), "degree", "name", k)
        for node_type in node_types
    ).select("node_type", "rank", "name", "degree")


def ranked_neighbors(edges: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Return one row per node and neighbor, ranked by weight, with its share of the node's degree.

    This adjacency format scales to hub nodes of any degree. ``of`` restricts the result to the
    neighborhoods of the given nodes, as displayed when they are selected.
    """
    directed_df = symmetrize_edges(edges)
    if of is not None:
        directed_df = directed_df.join(of, list(NODE_KEY), "left_semi")
    ranked_df = with_row_numbers(
        directed_df,
        "neighbor_rank",
        [F.desc("weight"), "neighbor", "neighbor_type"],
        within=NODE_KEY,
        group_sums={"degree": F.col("weight")},
    )
    return ranked_df.withColumn("share", F.col("weight") / F.col("degree")).drop(
        "degree"
    )


def changes(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the edges whose weight differs between two networks, with the state of each endpoint.

    An edge is new, removed or changed; an endpoint is new, removed or kept in the overall network.
    The weights of duplicate edges are summed.
    """
    combined_df = union_all(
        [
            old_edges.withColumns(
                {"old_weight": F.col("weight"), "new_weight": F.lit(0)}
            ),
            new_edges.withColumns(
                {"old_weight": F.lit(0), "new_weight": F.col("weight")}
            ),
        ]
    )
    weight_sums = [F.sum(name).alias(name) for name in ("old_weight", "new_weight")]
    state = F.when(F.col("old_weight") == 0, "new").when(
        F.col("new_weight") == 0, "removed"
    )
    edge_weights_df = materialize(combined_df.groupBy(*EDGE_KEY).agg(*weight_sums))
    nodes_df = (
        symmetrize_edges(edge_weights_df)
        .groupBy(*NODE_KEY)
        .agg(*weight_sums)
        .select(*NODE_KEY, state.alias("state"))
    )
    new_or_removed_df = materialize(nodes_df.filter(F.col("state").isNotNull()))

    result_df = edge_weights_df.filter(F.col("old_weight") != F.col("new_weight"))
    for endpoint in ("source", "target"):
        states_df = new_or_removed_df.toDF(
            f"{endpoint}_type", endpoint, f"{endpoint}_state"
        )
        result_df = result_df.join(states_df, [f"{endpoint}_type", endpoint], "left")
    return result_df.withColumn("edge_state", state.otherwise("changed")).fillna(
        "kept", ["source_state", "target_state"]
    )
