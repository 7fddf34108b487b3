"""Named queries that run graph algorithms, sketches and models."""

from pyspark.sql import DataFrame, SparkSession

from snapgraph.graph.communities import communities
from snapgraph.graph.components import islands
from snapgraph.graph.hops import compute_hop_distances
from snapgraph.graph.indexed import Graph, build_partner_graph
from snapgraph.graph.layout import layout
from snapgraph.graph.pagerank import pagerank
from snapgraph.jobs import predict
from snapgraph.models.clusters import cluster_divisions
from snapgraph.operators import names, similarity, sketches
from snapgraph.operators.partner_network import INPUT_COLUMNS, pairs
from snapgraph.plans import inputs
from snapgraph.sources.scratch import new_scratch_path
from snapgraph.sources.tables import read_table


def _load_partner_graph(spark: SparkSession, folder: str) -> Graph:
    return build_partner_graph(inputs.registry(spark, folder, INPUT_COLUMNS))


def partner_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the partner network."""
    return islands(pairs(inputs.registry(spark, folder, INPUT_COLUMNS)))


def partner_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank divisions and organizations by weighted PageRank."""
    return pagerank(_load_partner_graph(spark, folder))


def partner_hops(
    spark: SparkSession, folder: str, source_division: str | None = None
) -> DataFrame:
    """Find the shortest paths from a source division, by default the most connected one."""
    return compute_hop_distances(_load_partner_graph(spark, folder), source_division)


def partner_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of densely connected divisions and organizations."""
    return communities(_load_partner_graph(spark, folder))


def partner_network_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a stable force-directed layout for the partner network."""
    return layout(_load_partner_graph(spark, folder))


def organization_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spelling variants of each organization under a canonical name."""
    return names.group_similar_names(inputs.registry(spark, folder, ["organizations"]))


def similar_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of divisions whose partner organizations largely overlap."""
    return similarity.similar_divisions(inputs.registry(spark, folder, INPUT_COLUMNS))


def approx_network_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of organizations, contacts and edges, per upload and cumulatively."""
    return sketches.estimate_network_size(
        read_table(spark, folder, "partnership_history")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of contract amounts per organization type."""
    registry = inputs.registry(spark, folder, ["organization_types", "contract_amount"])
    return sketches.estimate_amount_quantiles(registry)


def approx_frequent_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent organizations (heavy hitters) across the upload history."""
    return sketches.frequent_organizations(
        read_table(spark, folder, "partnership_history")
    )


def category_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on descriptions and suggest a science category for uncategorized rows."""
    registry = inputs.registry(
        spark, folder, ["row_no", "description", "science_fields"]
    )
    taxonomy = inputs.taxonomy(spark, folder)
    return predict.suggest_categories(registry, taxonomy, new_scratch_path(spark)).table


def organization_type_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each organization's type from its name."""
    registry = inputs.registry(spark, folder, INPUT_COLUMNS)
    return predict.predict_organization_types(registry, new_scratch_path(spark)).table


def partner_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new partners per division and flag those that appear in the next export."""
    previous, incoming = inputs.load_registry_pair(spark, folder, INPUT_COLUMNS)
    return predict.recommend_partners(previous, incoming, new_scratch_path(spark)).table


def removal_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score each partnership's removal risk so that unexpected orphans can be reviewed first."""
    return predict.score_removal_risk(
        *inputs.history(spark, folder), new_scratch_path(spark)
    ).table


def division_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster divisions by their distribution of science categories."""
    registry = inputs.registry(spark, folder, ["division", "science_fields"])
    return cluster_divisions(registry, inputs.taxonomy(spark, folder))
