"""Named queries on the network between divisions and partner organizations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapgraph.jobs import edge_index
from snapgraph.operators import neighborhood, network, partner_network
from snapgraph.operators.partner_network import DETAIL_COLUMNS, INPUT_COLUMNS
from snapgraph.plans import inputs
from snapgraph.sources.scratch import new_scratch_path
from snapgraph.sources.sinks import write_csv, write_table

# Default nodes for the neighborhood queries, as (type, name) pairs.
_SELECTED_NODES = (
    ("division", "Hevsolfov Office"),
    ("org", "Hevsolfov Office"),
    ("staff", "Virberfos, Hirho@AGY"),
    ("field", "Silt Mapping"),
)


def partner_network_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weighted edges between divisions and organizations."""
    edges = partner_network.edges(inputs.registry(spark, folder, INPUT_COLUMNS))
    return write_table(edges, new_scratch_path(spark), "partner_edges")


def partner_network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the division and organization nodes with their degree, display size and class."""
    nodes = partner_network.nodes(inputs.registry(spark, folder, INPUT_COLUMNS))
    return write_table(nodes, new_scratch_path(spark), "partner_nodes")


def partner_edges_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge's distinct partnership count alongside the weight shown in the report."""
    return partner_network.distinct_weights(
        inputs.registry(spark, folder, INPUT_COLUMNS)
    )


def partner_pair_details(spark: SparkSession, folder: str) -> DataFrame:
    """Write the partnerships for each edge, sorted for lookup by division and organization."""
    registry = inputs.registry(spark, folder, [*INPUT_COLUMNS, *DETAIL_COLUMNS])
    details = partner_network.pair_details(registry)
    sorted_details = details.sortWithinPartitions(
        "division", "organization", "entry_no"
    )
    return write_table(sorted_details, new_scratch_path(spark), "pair_details")


def partner_edge_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """List each node's partners, ranked by descending edge weight."""
    pairs = partner_network.pairs(inputs.registry(spark, folder, INPUT_COLUMNS))
    return network.ranked_neighbors(partner_network.as_edges(pairs)).drop(
        "neighbor_type"
    )


def partner_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sorted adjacency list for each node."""
    return partner_network.adjacency(inputs.registry(spark, folder, INPUT_COLUMNS))


def top_partner_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most connected organizations and the five most connected divisions."""
    return partner_network.top_hubs(inputs.registry(spark, folder, INPUT_COLUMNS))


def hub_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """List the partners of the top hubs, as shown when a hub is selected in the legend."""
    return partner_network.hub_partners(inputs.registry(spark, folder, INPUT_COLUMNS))


def node_neighborhood(
    spark: SparkSession, folder: str, nodes: Sequence[tuple[str, str]] = _SELECTED_NODES
) -> DataFrame:
    """Return the neighborhoods of the given division, organization, staff or field nodes."""
    registry = inputs.registry(spark, folder, neighborhood.INPUT_COLUMNS)
    return neighborhood.neighborhoods(registry, nodes)


def indexed_neighborhood(
    spark: SparkSession, folder: str, nodes: Sequence[tuple[str, str]] = _SELECTED_NODES
) -> DataFrame:
    """Index the edges of both networks by node and look up the given nodes' neighborhoods."""
    index_path = new_scratch_path(spark)
    edge_index.build_edge_index(
        inputs.registry(spark, folder, neighborhood.INPUT_COLUMNS), index_path
    )
    return edge_index.look_up_neighborhoods(spark, index_path, nodes)


def organization_type_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Build the legend of organization types, with their counts and class codes."""
    return partner_network.type_legend(inputs.registry(spark, folder, INPUT_COLUMNS))


def node_label_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the numbered nodes to CSV, with their degree and dominant division."""
    labels = partner_network.node_labels(inputs.registry(spark, folder, INPUT_COLUMNS))
    write_csv(labels, new_scratch_path(spark), "node_labels")
    return labels


def partner_network_change(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the edges and nodes that the incoming export added, removed or reweighted."""
    return partner_network.change(
        *inputs.load_registry_pair(spark, folder, INPUT_COLUMNS)
    )
