"""Build the weighted bipartite graph of divisions and their partner organizations.

Functions that accept ``by`` build a separate graph for each group of those columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.functions.cells import ITEM_SEPARATOR
from snapgraph.operators import network
from snapgraph.operators.frames import (
    is_first_occurrence,
    scalar_aggregate,
    require_columns,
    unnest,
)
from snapgraph.operators.network import NODE_KEY
from snapgraph.operators.ranking import concat_chunks, with_row_numbers
from snapgraph.operators.registry import is_plain_text, get_column_items
from snapgraph.operators.skew import prepare_for_skew_join
from snapgraph.sources.scratch import materialize

INPUT_COLUMNS = ("row_no", "id", "division", "organizations", "organization_types")
DETAIL_COLUMNS = ("contact", "programs", "status", "science_fields")

DIVISION, ORG = "division", "org"

# Organization types with a dedicated legend class, ordered by class code.
KNOWN_TYPES = (
    "University",
    "Federal agency or department",
    "State agency or department",
    "Public/Private",
    "Public Research Lab",
    "NGO",
    "Network/ Collaborative",
    "Local or Regional agency",
    "Non-profit",
    "Tribe",
    "Other",
)
DEFAULT_TYPE = "Other"

# Number of classes assigned round-robin to unknown organization types and to divisions.
SPARE_TYPE_CLASSES = 5
DIVISION_CLASSES = 14

# Display ranges for node size and edge width.
MIN_SIZE, MAX_SIZE = 8, 28
MIN_WIDTH, MAX_WIDTH = 1, 8


def _rows_with_division(registry: DataFrame) -> DataFrame:
    """Drop rows with a null division, and add an empty ``organization_types`` if it is missing."""
    require_columns(registry, ["division", "organizations"])
    if "organization_types" not in registry.columns:
        registry = registry.withColumn(
            "organization_types", F.array().cast("array<string>")
        )
    return registry.filter(F.col("division").isNotNull())


def links(registry: DataFrame) -> DataFrame:
    """Explode each row with a non-null division into one link per listed organization.

    A link's ``weight`` is the number of organization types in its row, with a minimum of 1.
    """
    weight = F.greatest(F.size("organization_types"), F.lit(1)).cast("bigint")
    weighted_df = _rows_with_division(registry).withColumn("weight", weight)
    return unnest(weighted_df, "organizations", "organization", position="place")


def pairs(registry: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total link weight of each division-organization pair."""
    return _sum_pair_weights(links(registry), by)


def _sum_pair_weights(links_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return links_df.groupBy(*by, "division", "organization").agg(
        F.sum("weight").alias("weight")
    )


def aggregate_links(registry: DataFrame) -> DataFrame:
    """Aggregate links by pair and first type, as input for :func:`edges_of` and :func:`nodes_of`."""
    grouped = _typed_links(registry).groupBy("division", "organization", "first_type")
    return grouped.agg(F.sum("weight").alias("weight"), F.min("row_no").alias("row_no"))


def _typed_links(registry: DataFrame) -> DataFrame:
    return links(registry).withColumn("first_type", F.get("organization_types", 0))


def as_edges(links_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert links or pairs to the edge schema used by :mod:`snapgraph.operators.network`."""
    return links_df.select(
        F.lit(DIVISION).alias("source_type"),
        F.col("division").alias("source"),
        F.lit(ORG).alias("target_type"),
        F.col("organization").alias("target"),
        "weight",
        *extra_cols,
    )


def _with_value_range(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Add ``span``, the per-graph scaling range: ``max(column) - 1``, with a minimum of 1."""
    span = F.greatest(F.max(column) - 1, F.lit(1))
    if not by:
        return df.withColumn("span", scalar_aggregate(df, span))
    return df.join(
        prepare_for_skew_join(df.groupBy(*by).agg(span.alias("span"))), list(by)
    )


def edges(registry: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one edge per pair, numbered by division and organization, with a display width."""
    return edges_of(links(registry), by)


def edges_of(links_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`edges` from links or from the output of :func:`aggregate_links`."""
    sort_cols = ["division", "organization"]
    numbered_df = with_row_numbers(
        _sum_pair_weights(links_df, by), "edge_no", sort_cols, within=by, start=0
    )
    width = MIN_WIDTH + (MAX_WIDTH - MIN_WIDTH) * (F.col("weight") - 1) / F.col("span")
    return (
        _with_value_range(numbered_df, "weight", by)
        .withColumn("width", width)
        .drop("span")
    )


def nodes(registry: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every linked division and organization with its weighted degree and display size.

    Organizations get their first type in file order; divisions get a class code.
    """
    return nodes_of(_typed_links(registry), by)


def nodes_of(links_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`nodes` from links with a ``first_type`` or from :func:`aggregate_links`."""
    type_stats_df = (
        network.symmetrize_edges(as_edges(links_df, *by, "row_no", "first_type"))
        .groupBy(*by, *NODE_KEY, "first_type")
        .agg(F.sum("weight").alias("weight"), F.min("row_no").alias("row_no"))
    )
    typed_row_no = F.when(F.col("first_type").isNotNull(), F.col("row_no"))
    node_stats_df = type_stats_df.groupBy(*by, *NODE_KEY).agg(
        F.sum("weight").alias("degree"),
        F.min_by("first_type", typed_row_no).alias("first_type"),
    )
    # Divisions sort before organizations, so a division's row number is its rank among divisions.
    numbered_df = with_row_numbers(
        node_stats_df, "number", NODE_KEY, within=by, start=0
    )
    size = F.expr(f"{MIN_SIZE} + ({MAX_SIZE - MIN_SIZE} * (degree - 1)) DIV span")
    is_org = F.col("node_type") == ORG
    return _with_value_range(numbered_df, "degree", by).select(
        *by,
        *NODE_KEY,
        "degree",
        size.cast("int").alias("size"),
        F.when(is_org, F.coalesce("first_type", F.lit(DEFAULT_TYPE))).alias(
            "organization_type"
        ),
        F.when(~is_org, F.col("number") % DIVISION_CLASSES)
        .cast("int")
        .alias("class_code"),
    )


def distinct_weights(registry: DataFrame) -> DataFrame:
    """Return each pair's distinct partnership and row counts, and the weight shown in the report."""
    id_stats_df = (
        links(registry)
        .groupBy("division", "organization", "id")
        .agg(
            F.count_if(
                is_first_occurrence("organizations", "organization", "place")
            ).alias("n_rows"),
            F.sum("weight").alias("weight"),
        )
    )
    return id_stats_df.groupBy("division", "organization").agg(
        F.count("id").alias("n_partnerships"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("weight").alias("report_weight"),
    )


def pair_details(registry: DataFrame) -> DataFrame:
    """Return each pair's source rows as display text, numbered in file order.

    ``repeats`` is the row's contribution to the pair's weight. Blank divisions are excluded, and
    detail columns missing from the registry are filled with empty strings.
    """
    display_df = registry.withColumns(
        {name: _detail_text(registry, name) for name in DETAIL_COLUMNS}
    )
    details_df = (
        links(display_df.filter(F.col("division") != ""))
        .groupBy("division", "organization", "row_no", *DETAIL_COLUMNS)
        .agg(F.sum("weight").alias("repeats"))
    )
    return with_row_numbers(
        details_df, "entry_no", ["row_no"], within=["division", "organization"]
    ).select(
        "division", "organization", "row_no", "entry_no", "repeats", *DETAIL_COLUMNS
    )


def _detail_text(registry: DataFrame, column: str) -> Column:
    """Format a cell for display. A bare ``nan`` is a spreadsheet artifact and is blanked out."""
    if column not in registry.columns:
        return F.lit("")
    text = F.array_join(get_column_items(registry, column), ITEM_SEPARATOR)
    if dict(registry.dtypes)[column] == "string":
        is_nan_token = F.col(column) == "nan"
    else:
        is_nan_token = (text == "nan") & is_plain_text(column)
    return F.when(is_nan_token, "").otherwise(text)


def adjacency(registry: DataFrame) -> DataFrame:
    """Return each node's adjacency list as a single sorted array.

    The arrays are concatenated from :func:`snapgraph.operators.network.adjacency_chunks`. Use that
    function directly for hubs whose neighbors do not fit in one row.
    """
    chunks_df = network.adjacency_chunks(as_edges(pairs(registry)))
    adjacency_df = chunks_df.groupBy(*NODE_KEY).agg(concat_chunks().alias("neighbors"))
    return adjacency_df.withColumn("n_neighbors", F.size("neighbors").cast("bigint"))


def top_hubs(registry: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` organizations and the top ``k`` divisions by weighted degree."""
    hubs_df = network.top_nodes(as_edges(links(registry)), [ORG, DIVISION], k)
    return hubs_df.withColumnRenamed("degree", "connections")


def hub_partners(registry: DataFrame, k: int = 5) -> DataFrame:
    """Return all partners of the top ``k`` nodes of each type, ranked by descending edge weight."""
    edges_df = as_edges(materialize(pairs(registry)))
    hubs_df = network.top_nodes(edges_df, [ORG, DIVISION], k)
    return network.ranked_neighbors(edges_df, of=hubs_df).drop("neighbor_type")


def type_legend(registry: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each organization type in the graph with its link count and class code."""
    division_rows_df = _rows_with_division(registry)
    counts_df = (
        unnest(
            division_rows_df.withColumn("n", F.size("organizations")),
            "organization_types",
            "type",
        )
        .groupBy(*by, F.col("type").alias("organization_type"))
        .agg(F.sum("n").alias("n_links"))
        .filter(F.col("n_links") > 0)
    )
    known_position = F.array_position(
        F.lit(list(KNOWN_TYPES)), F.col("organization_type")
    )
    flagged_df = counts_df.withColumn("known", known_position > 0)
    ranked_df = with_row_numbers(
        flagged_df, "rank", ["known", "organization_type"], within=by, start=0
    )
    fallback_code = len(KNOWN_TYPES) + F.col("rank") % SPARE_TYPE_CLASSES
    class_code = F.when(F.col("known"), known_position - 1).otherwise(fallback_code)
    return ranked_df.withColumn("class_code", class_code.cast("int")).drop("rank")


def node_labels(registry: DataFrame) -> DataFrame:
    """Assign node IDs from 1, divisions first, and add each organization's top division by weight."""
    top_neighbor = F.min(F.struct(-F.col("weight"), "neighbor"))["neighbor"]
    labels_df = (
        network.symmetrize_edges(as_edges(pairs(registry)))
        .groupBy(*NODE_KEY)
        .agg(F.sum("weight").alias("degree"), top_neighbor.alias("heaviest"))
    )
    return with_row_numbers(labels_df, "node_id", NODE_KEY).select(
        "node_id",
        "node_type",
        F.col("name").alias("node_name"),
        "degree",
        F.when(F.col("node_type") == ORG, F.col("heaviest")).alias("dominant_division"),
    )


def change(old_registry: DataFrame, new_registry: DataFrame) -> DataFrame:
    """Return the pairs whose weight changed, and whether their endpoints were added or removed."""
    return network.changes(
        as_edges(links(old_registry)), as_edges(links(new_registry))
    ).select(
        F.col("source").alias("division"),
        F.col("target").alias("organization"),
        "old_weight",
        "new_weight",
        "edge_state",
        F.col("source_state").alias("division_state"),
        F.col("target_state").alias("organization_state"),
    )
