"""Community detection for divisions and organizations by greedy modularity optimization.

Weights are integers and ties are broken by node ID, so the result is deterministic regardless of
how the input is partitioned. A step is accepted only if it increases the modularity.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.graph.indexed import Graph
from snapgraph.operators.frames import union_all
from snapgraph.operators.network import NODE_KEY
from snapgraph.operators.skew import prepare_for_skew_join, with_group_aggregates
from snapgraph.sources.scratch import materialize, release


def communities(graph: Graph, min_gain_share: float = 0.1) -> DataFrame:
    """Return each node's ``community`` and that community's size; see :func:`merge_divisions`."""
    labels, modularity = merge_divisions(graph, min_gain_share=min_gain_share)
    reassigned = materialize(_reassign_organizations(graph, labels))
    if _compute_modularity(graph, reassigned) > modularity:
        labels = reassigned
    with_sizes = with_group_aggregates(
        graph.named(labels),
        ["community"],
        {"community_size": (F.sum, F.lit(1))},
        ["node"],
    )
    return with_sizes.select(*NODE_KEY, "community", "community_size")


def merge_divisions(
    graph: Graph, max_passes: int | None = None, min_gain_share: float = 0.1
) -> tuple[DataFrame, Fraction]:
    """Return ``node``, ``degree`` and ``community``, and the modularity of that assignment.

    Each division starts as its own community, and each organization joins the division with which
    it has the heaviest edge. Communities are then merged iteratively; fewer passes give finer
    communities. Each pass runs on the community graph, which is far smaller than the full network.
    Merging stops after a pass that adds at most ``min_gain_share`` of the total modularity gain.
    """
    labels = materialize(
        graph.send(graph.nodes.select("node", "degree"), "src <= dst").agg(
            F.min(F.struct(-F.col("weight"), "src"))["src"].alias("community")
        )
    )
    messages = graph.send(labels.withColumnRenamed("community", "other"), by=["other"])
    node_weights = messages.agg(F.sum("weight").alias("weight"))
    edges = _aggregate_community_edges(
        node_weights.join(labels.select("node", "community"), "node")
    )
    modularity = initial_modularity = _compute_modularity(
        graph, _select_community_weights(edges)
    )
    intermediates = [labels]
    for _ in count() if max_passes is None else range(max_passes):
        merges = _find_best_merges(graph, edges)
        intermediates.append(merges)
        merged_edges = _aggregate_community_edges(
            _apply_merges(_apply_merges(edges, merges, "community"), merges, "other")
        )
        gain = (
            _compute_modularity(graph, _select_community_weights(merged_edges))
            - modularity
        )
        release(edges if gain > 0 else merged_edges)
        if gain > 0:
            labels = _apply_merges(labels, merges, "community")
            edges = merged_edges
            modularity += gain
        if gain <= min_gain_share * (modularity - initial_modularity):
            break
    labels = materialize(labels)
    release(edges, *intermediates)
    return labels, modularity


def _aggregate_community_edges(weights: DataFrame) -> DataFrame:
    """Sum the edge weights per ``community`` and ``other`` community, including self-loops."""
    return materialize(
        weights.groupBy("community", "other").agg(F.sum("weight").alias("weight"))
    )


def _select_community_weights(edges: DataFrame) -> DataFrame:
    internal_weight = F.when(F.col("community") == F.col("other"), F.col("weight"))
    return edges.select(
        "community", F.col("weight").alias("degree"), internal_weight.alias("inside")
    )


def _compute_modularity(graph: Graph, weights: DataFrame) -> Fraction:
    """Compute exact modularity from ``community``, ``degree`` and internal weight (``inside``)."""
    if not graph.total_degree:
        return Fraction(0)
    totals = weights.groupBy("community").agg(
        F.sum("inside").alias("inside"),
        F.sum("degree").cast("decimal(18, 0)").alias("total"),
    )
    internal_weight, sum_of_squares = totals.agg(
        F.sum("inside"), F.sum(F.col("total") * F.col("total"))
    ).first()
    return (
        Fraction(internal_weight or 0, graph.total_degree)
        - Fraction(sum_of_squares) / graph.total_degree**2
    )


def _find_best_merges(graph: Graph, edges: DataFrame) -> DataFrame:
    """Map each community to its best neighbor, if that one is larger and is not merging elsewhere.

    The gain is normalized by the neighbor's size; otherwise the largest would absorb all others.
    """
    totals = prepare_for_skew_join(
        edges.groupBy("community").agg(F.sum("weight").alias("total"))
    )
    expected_weight = F.col("total") * (F.col("other_total") / graph.total_degree)
    normalized_gain = (F.col("weight") - expected_weight) / F.sqrt("other_total")
    candidates = materialize(
        edges.filter("community <> other")
        .join(totals, "community")
        .join(totals.toDF("other", "other_total"), "other")
        .filter(normalized_gain > 0)
        .groupBy("community", "total")
        .agg(F.max(F.struct(normalized_gain, "other", "other_total")).alias("best"))
        .filter("array(total, community) < array(best.other_total, best.other)")
        .select("community", F.col("best.other").alias("target"))
    )
    merge_sources = candidates.select(F.col("community").alias("target"))
    merges = materialize(
        candidates.join(merge_sources, "target", "left_anti").select(
            "community", "target"
        )
    )
    release(candidates)
    return merges


def _apply_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = df.join(merges.toDF(column, "target"), column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(df.columns)


def _reassign_organizations(graph: Graph, labels: DataFrame) -> DataFrame:
    """Assign each organization to the neighboring community with the highest modularity gain.

    There are no edges between organizations, so they can all be reassigned in parallel.
    """
    totals = prepare_for_skew_join(
        labels.groupBy("community").agg(F.sum("degree").alias("total"))
    )
    candidates = graph.send(
        labels, f"dst >= {graph.n_divisions}", by=["community"]
    ).agg(F.sum("weight").alias("weight"), F.expr("bool_or(src = dst) AS is_home"))
    total_without_node = F.col("total") - F.when(
        F.col("is_home"), F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (total_without_node / graph.total_degree)
    reassigned = (
        candidates.join(totals, "community")
        .groupBy("node", "degree")
        .agg(F.max(F.struct(gain, "is_home", "community", "weight")).alias("best"))
        .select(
            "node",
            "degree",
            "best.community",
            (2 * F.col("best.weight")).alias("inside"),
        )
    )
    return union_all([reassigned, labels.filter(graph.is_division("node"))])
