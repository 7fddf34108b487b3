"""Look up the neighbors of selected nodes across the partner and staff networks."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.operators import network, partner_network, staff_network
from snapgraph.operators.frames import create_local_df, union_all
from snapgraph.operators.network import NODE_KEY
from snapgraph.operators.skew import sharded_join
from snapgraph.operators.staff_network import STAFF
from snapgraph.sources.scratch import materialize

INPUT_COLUMNS = (*partner_network.INPUT_COLUMNS, "contact", "science_fields")
NODE_TYPES = (partner_network.DIVISION, partner_network.ORG, STAFF, staff_network.FIELD)
DIRECTED_EDGE_KEY = (*NODE_KEY, "neighbor_type", "neighbor")

# A DataFrame with ``node_type`` and ``name`` columns, or an iterable of such pairs.
Nodes = DataFrame | Iterable[tuple[str, str]]

_NEIGHBORS_PER_SHARD = 4096


def directed_edges(registry: DataFrame, nodes_df: DataFrame | None = None) -> DataFrame:
    """Return the edges of both networks in both directions, with their ``weight``.

    If ``nodes_df`` is given, only edges from those nodes are kept, filtered before aggregation.
    """
    partner_edges_df = partner_network.as_edges(partner_network.links(registry))
    directed_df = network.symmetrize_edges(
        union_all([partner_edges_df, staff_network.links(registry)])
    )
    if nodes_df is not None:
        directed_df = directed_df.join(nodes_df, list(NODE_KEY), "left_semi")
    is_unweighted = F.lit(STAFF).isin(F.col("node_type"), F.col("neighbor_type"))
    weight = F.when(is_unweighted, 1).otherwise(F.sum("weight"))
    return directed_df.groupBy(*DIRECTED_EDGE_KEY).agg(weight.alias("weight"))


def neighborhoods(registry: DataFrame, nodes: Nodes) -> DataFrame:
    """Return one row per selected node and neighbor, with ``hops`` and ``weight``.

    An unknown node has no neighbors. Fields and divisions that share staff are two hops apart,
    weighted by the number of shared staff. Each call scans the registry; for repeated lookups,
    use :mod:`snapgraph.jobs.edge_index` to precompute the edges.
    """
    return expand_neighborhoods(
        registry.sparkSession,
        nodes,
        lambda nodes_df: materialize(directed_edges(registry, nodes_df)),
    )


def expand_neighborhoods(
    spark: SparkSession, nodes: Nodes, get_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build :func:`neighborhoods` from the :func:`directed_edges` of the nodes, then of their staff.

    The DataFrame returned by ``get_edges`` is read more than once.
    """
    if not isinstance(nodes, DataFrame):
        rows = [dict(zip(NODE_KEY, node, strict=True)) for node in nodes]
        nodes = create_local_df(spark, rows, "node_type string, name string")
    one_hop_df = get_edges(nodes.select(*NODE_KEY))
    to_staff_df = one_hop_df.filter(F.col("neighbor_type") == STAFF)
    from_staff_df = get_edges(
        to_staff_df.select("neighbor_type", "neighbor").distinct().toDF(*NODE_KEY)
    )
    staff_paths_df = sharded_join(
        from_staff_df.drop("node_type").withColumnRenamed("name", "contact"),
        to_staff_df.select(*NODE_KEY, F.col("neighbor").alias("contact")),
        key="contact",
        spread_by="neighbor",
        rows_per_shard=_NEIGHBORS_PER_SHARD,
    )
    two_hop_df = (
        staff_paths_df.filter("neighbor_type <> node_type")
        .groupBy(*DIRECTED_EDGE_KEY)
        .count()
    )
    return one_hop_df.selectExpr(*DIRECTED_EDGE_KEY, "1 AS hops", "weight").union(
        two_hop_df.selectExpr(*DIRECTED_EDGE_KEY, "2 AS hops", "count")
    )
