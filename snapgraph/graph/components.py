"""Connected components by iterative graph contraction.

Implements the local contraction algorithm of Lacki, Mirrokni and Wlodarczyk, "Connected Components
at Scale via Local Contractions" (2018). It needs a logarithmic number of iterations even on long
paths, and each iteration runs on a smaller graph than the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.network import NODE_KEY
from snapgraph.operators.partner_network import DIVISION, ORG
from snapgraph.operators.skew import prepare_for_skew_join, with_group_aggregates
from snapgraph.sources.scratch import materialize, release


def label_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the ``src``-``dst`` edges a ``label`` that identifies its component.

    The label is one of the component's nodes. Node IDs may be of any orderable type.
    """
    edges = materialize(edges.select("src", "dst"))
    mappings = []
    while True:
        mappings.append(
            materialize(_label_by_two_hop_min_hash(edges, seed=len(mappings)))
        )
        edges, previous_edges = materialize(_contract_edges(edges, mappings[-1])), edges
        release(previous_edges)
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("label", "final")
        labels = mapping.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _label_by_two_hop_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the smallest hash in its two-hop neighborhood."""

    def priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("hash"),
            F.col(node_col).alias("leader"),
        )

    symmetric_edges = edges.union(edges.select("dst", "src"))
    min_priority = F.least(F.min(priority("dst")), priority("src"))
    one_hop_min = symmetric_edges.groupBy("src").agg(min_priority.alias("best"))
    return (
        symmetric_edges.join(prepare_for_skew_join(one_hop_min), "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min("best")["leader"].alias("label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicates."""
    return (
        edges.join(labels.toDF("src", "a"), "src")
        .join(labels.toDF("dst", "b"), "dst")
        .filter("a <> b")
        .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .distinct()
    )


def islands(pairs: DataFrame) -> DataFrame:
    """Return each node's connected component, named after its first division, and its size.

    ``pairs`` has one row per linked ``division`` and ``organization``. Each organization is first
    merged into its first division by name, so that the contraction runs on divisions only.
    """
    pairs = materialize(pairs.select("division", "organization"))
    first_divisions = prepare_for_skew_join(
        pairs.groupBy("organization").agg(F.min("division").alias("node"))
    )
    edges = pairs.join(first_divisions, "organization").selectExpr(
        "division AS src", "node AS dst"
    )
    division_labels = label_components(edges.distinct())
    members = first_divisions.select(F.lit(ORG), "organization", "node").union(
        pairs.select("division")
        .distinct()
        .select(F.lit(DIVISION), "division", "division")
    )
    labels = members.toDF(*NODE_KEY, "node").join(division_labels, "node").drop("node")
    is_division = F.col("node_type") == DIVISION
    aggregates = {
        "component": (F.min, F.when(is_division, F.col("name"))),
        "n_divisions": (F.sum, is_division.cast("int")),
        "n_organizations": (F.sum, (~is_division).cast("int")),
    }
    return with_group_aggregates(labels, ["label"], aggregates, NODE_KEY).select(
        *NODE_KEY, *aggregates
    )
