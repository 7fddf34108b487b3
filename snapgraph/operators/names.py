"""Cluster spelling variants of organization names under a preferred name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.functions.spelling import match_key
from snapgraph.graph.components import label_components
from snapgraph.operators.frames import union_all, unnest
from snapgraph.operators.skew import ensure_parallelism, with_group_aggregates
from snapgraph.sources.scratch import materialize

# Shorter names that differ in one character are usually different organizations.
MIN_TYPO_LENGTH = 10


def group_similar_names(registry: DataFrame) -> DataFrame:
    """Map each organization name to the most frequent name in its group, with the group size.

    Names are linked if they match after normalizing case, accents, spacing and punctuation, or if
    their normalized forms have at least :data:`MIN_TYPO_LENGTH` characters and an edit distance
    of 1. Groups are the connected components of these links.
    """
    name_groups = unnest(registry, "organizations", "name").groupBy("name")
    names_df = materialize(
        name_groups.agg(F.count("*").alias("n_mentions")).withColumn(
            "text", match_key(F.col("name"))
        )
    )
    texts_df = (
        names_df.filter(F.length("text") >= MIN_TYPO_LENGTH).select("text").distinct()
    )
    components_df = label_components(_find_typo_links(texts_df)).withColumnRenamed(
        "node", "text"
    )
    matchable_df = names_df.filter(F.col("text") != "").join(
        components_df, "text", "left"
    )
    aggregates = {
        "best": (F.min, F.struct(-F.col("n_mentions"), "name")),
        "group_size": (F.sum, F.lit(1)),
    }
    grouped_df = with_group_aggregates(
        matchable_df.withColumn("label", F.coalesce("label", "text")),
        ["label"],
        aggregates,
        ["name"],
    )
    unmatchable_df = names_df.filter(F.col("text") == "").withColumn(
        "group_size", F.lit(1)
    )
    return union_all([grouped_df, unmatchable_df]).select(
        "name",
        "n_mentions",
        F.coalesce("best.name", "name").alias("preferred_name"),
        "group_size",
    )


def _wildcard_pattern(text: Column, slot: Column) -> Column:
    """Insert a wildcard into ``text`` (even slots) or replace a character with one (odd slots)."""
    prefix_length = F.shiftright(slot, 1)
    return F.concat(
        F.left(text, prefix_length),
        F.lit("*"),
        F.substr(text, slot - prefix_length + 1),
    )


def _find_typo_links(texts_df: DataFrame) -> DataFrame:
    """Link strings at Levenshtein distance 1 (one insertion, deletion or substitution).

    Two strings are within one edit if and only if they share a wildcard pattern. All strings with
    the same pattern match each other, so each is linked only to the smallest, which avoids
    generating all pairs. They differ in one character, so the alphabet size bounds their number.
    """
    indexed_df = materialize(
        texts_df.withColumn("text_no", F.monotonically_increasing_id())
    )
    slots_df = unnest(
        ensure_parallelism(indexed_df),
        F.sequence(F.lit(0), 2 * F.length("text")),
        "slot",
    )
    pattern = _wildcard_pattern(F.col("text"), F.col("slot"))

    # Nearly all patterns are unique. Filter those out by hash before shuffling any strings.
    hashed_df = slots_df.select(F.xxhash64(pattern).alias("hash"), "text_no", "slot")
    candidates_df = hashed_df.withColumn(
        "n", F.count("*").over(Window.partitionBy("hash"))
    ).filter("n > 1")
    return (
        candidates_df.join(indexed_df, "text_no")
        .select(
            F.col("text").alias("src"),
            F.min("text").over(Window.partitionBy(pattern)).alias("dst"),
        )
        .filter("src <> dst")
    )
