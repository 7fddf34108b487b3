"""Map science fields to categories using a manually maintained, two-level taxonomy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.functions import cells
from snapgraph.functions.spelling import match_key
from snapgraph.functions.text import quote_name
from snapgraph.operators.frames import (
    with_pushdown_barrier,
    is_first_occurrence,
    require_columns,
    unnest,
)
from snapgraph.operators.lookup import look_up_each
from snapgraph.operators.registry import get_list_items
from snapgraph.operators.skew import prepare_for_skew_join
from snapgraph.sources.scratch import materialize

UNCATEGORIZED = "Uncategorized"


def entries(taxonomy: DataFrame) -> DataFrame:
    """Return the cleaned rows that have both a category and a field. Fields may be duplicated."""
    cleaned_df = taxonomy.select(
        "line_no",
        cells.clean("category").alias("category"),
        cells.clean("field").alias("field"),
    )
    return cleaned_df.filter((F.col("category") != "") & (F.col("field") != ""))


def lookup(taxonomy: DataFrame) -> DataFrame:
    """Return one row per field, with its last listed category and its entry and category counts."""
    return (
        entries(taxonomy)
        .groupBy("field")
        .agg(
            F.max_by("category", "line_no").alias("category"),
            F.max("line_no").alias("line_no"),
            F.count("*").alias("n_entries"),
            F.count_distinct("category").alias("n_categories"),
        )
    )


def with_category(
    df: DataFrame, taxonomy: DataFrame, unmapped: str | None = UNCATEGORIZED
) -> DataFrame:
    """Add the ``category`` of each row's ``field``, defaulting to ``unmapped`` if there is no match."""
    joined_df = df.join(
        prepare_for_skew_join(lookup(taxonomy).select("field", "category")),
        "field",
        "left",
    )
    return joined_df.withColumn("category", F.coalesce("category", F.lit(unmapped)))


def enrich(
    registry: DataFrame,
    taxonomy: DataFrame,
    output_col: str = "categories",
    *,
    unmapped: str | None = UNCATEGORIZED,
    plain_as_list: bool = False,
) -> DataFrame:
    """Add the distinct categories of each row's science fields, in order of first appearance.

    The result is null for empty cells, and for plain-text cells unless ``plain_as_list`` is set.
    Fields missing from the taxonomy map to ``unmapped``, or are dropped if it is None.

    The lookup is map-side, so the registry is never shuffled.
    """
    require_columns(registry, ["science_fields"])
    fields = F.col("science_fields")
    fields = (
        F.when(F.size(fields) > 0, fields)
        if plain_as_list
        else get_list_items("science_fields")
    )
    mapped_df = look_up_each(
        registry, fields, lookup(taxonomy).select("field", "category"), output_col
    )
    categories = F.transform(
        quote_name(output_col), lambda category: F.coalesce(category, F.lit(unmapped))
    )
    return mapped_df.withColumn(
        output_col, F.array_distinct(F.array_compact(categories))
    )


def flag_uncategorized(enriched_df: DataFrame) -> DataFrame:
    """Add an ``uncategorized`` flag for rows that list a field missing from the taxonomy."""
    is_uncategorized = F.coalesce(
        F.array_contains("categories", UNCATEGORIZED), F.lit(False)
    )
    return enriched_df.withColumn("uncategorized", is_uncategorized)


def find_unmapped_fields(registry: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return listed fields missing from the taxonomy, with usage counts and first row number."""
    mentions_df = unnest(
        registry, get_list_items("science_fields"), "field", position="place"
    )
    usage_df = mentions_df.groupBy("field").agg(
        F.count("*").alias("n_mentions"),
        F.count_if(is_first_occurrence("science_fields", "field", "place")).alias(
            "n_rows"
        ),
        F.min("row_no").alias("first_row_no"),
    )
    return usage_df.join(entries(taxonomy), "field", "left_anti")


def suggest_field_corrections(registry: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Match unmapped fields to taxonomy fields, ignoring case, accents, spacing and punctuation.

    These should be corrected in the registry rather than added to the taxonomy. If several
    taxonomy fields match, the first in sort order is suggested.
    """
    suggestions_df = (
        lookup(taxonomy)
        .groupBy(match_key(F.col("field")).alias("text"))
        .agg(
            F.min("field").alias("suggested_field"),
            F.min_by("category", "field").alias("category"),
        )
    )
    unmapped_df = find_unmapped_fields(registry, taxonomy).withColumn(
        "text", match_key(F.col("field"))
    )
    matched_df = (
        materialize(unmapped_df)
        .filter(F.col("text") != "")
        .join(suggestions_df, "text")
    )
    return matched_df.select(
        "field", "suggested_field", "category", "n_mentions", "n_rows"
    )


def revision_impact(
    registry: DataFrame, current_taxonomy: DataFrame, draft_taxonomy: DataFrame
) -> DataFrame:
    """Return the rows whose category set would change if the draft replaced the current taxonomy."""
    enriched_df = enrich(
        enrich(registry, current_taxonomy, "old"), draft_taxonomy, "new"
    )
    category_sets = F.struct(
        *(F.sort_array(side).alias(f"{side}_categories") for side in ("old", "new"))
    )
    return (
        enriched_df.withColumn("sets", with_pushdown_barrier(category_sets))
        .select("row_no", "id", "sets.*")
        .filter(F.col("old_categories") != F.col("new_categories"))
    )
