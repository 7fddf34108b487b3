"""Detect partnerships that were reassigned a new ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.columns import IDENTITY_COLUMN, TRACKED_COLUMNS
from snapgraph.functions import cells
from snapgraph.graph.components import label_components
from snapgraph.operators import timeline
from snapgraph.operators.diff import NEW, REMOVED
from snapgraph.operators.frames import scalar_aggregate, with_pushdown_barrier, unnest
from snapgraph.operators.skew import (
    prepare_for_skew_join,
    ensure_parallelism,
    with_group_aggregates,
)
from snapgraph.sources.scratch import materialize

# Blocking key: a new record can only replace a removed one if all of these columns match.
MATCH_COLUMNS = (IDENTITY_COLUMN, "division", "contact")

_OTHER_COLUMNS = tuple(name for name in TRACKED_COLUMNS if name not in MATCH_COLUMNS)

# Subsets of the other columns are encoded as bitmasks, with one bit per column.
_ALL_COLUMNS_MASK = 2 ** len(_OTHER_COLUMNS) - 1


def _new_and_removed_records(diff_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the new and removed records, taking values from the side where each record exists."""
    is_new = F.col("change") == NEW
    value_cols = [
        F.when(is_new, F.col(f"new_{name}")).otherwise(F.col(f"old_{name}")).alias(name)
        for name in TRACKED_COLUMNS
    ]
    return (
        diff_df.filter(F.col("change").isin(NEW, REMOVED))
        .select(*extra_cols, "id", is_new.alias("is_new"), *value_cols)
        .withColumn("named", F.size(cells.items(IDENTITY_COLUMN)) > 0)
    )


def find_reassignments(diff_df: DataFrame) -> DataFrame:
    """Find the most similar new ID for each removed ID, breaking ties by the smallest new ID.

    To avoid pairwise comparison, new records are indexed by every subset of the six columns that
    may differ, and each removed record looks up the largest subset on which a candidate matches.
    Duplicates are looked up only once, so the cost stays linear no matter how many records are
    similar.
    """
    json_values = F.transform(
        cells.canonical_values(*_OTHER_COLUMNS), lambda value: F.to_json(value)
    )
    records_df = materialize(
        _new_and_removed_records(diff_df).select(
            "id",
            "is_new",
            "named",
            cells.fingerprint(*MATCH_COLUMNS).alias("match"),
            json_values.alias("values"),
        )
    )
    best_matches_df = prepare_for_skew_join(
        _best_candidates(_deduplicate_contents(records_df))
    )
    return (
        records_df.filter("NOT is_new")
        .withColumn("content", _subset_key(F.lit(_ALL_COLUMNS_MASK)))
        .join(best_matches_df, "content", "left")
        .select(
            F.col("id").alias("removed_id"), "n_candidates", "new_id", "n_equal_columns"
        )
        .fillna({"n_candidates": 0})
    )


def _deduplicate_contents(records_df: DataFrame) -> DataFrame:
    """Deduplicate by content, keeping only blocking keys with both new and removed records."""
    new_id = F.when(F.col("is_new"), F.col("id"))
    contents_df = (
        records_df.filter("named")
        .groupBy("match", "values")
        .agg(
            F.min(new_id).alias("new_id"),
            F.count(new_id).alias("n_new"),
            F.bool_or(~F.col("is_new")).alias("was_removed"),
        )
    )
    aggregates = {"n_candidates": (F.sum, "n_new"), "is_sought": (F.max, "was_removed")}
    return (
        with_group_aggregates(contents_df, ["match"], aggregates, spread_by=["values"])
        .filter("is_sought AND n_candidates > 0")
        .withColumn("content", _subset_key(F.lit(_ALL_COLUMNS_MASK)))
    )


def _best_candidates(contents_df: DataFrame) -> DataFrame:
    """For each removed ``content``, return the new ID that matches on the most columns."""
    subset_masks = F.sequence(F.lit(0), F.lit(_ALL_COLUMNS_MASK))
    keyed_df = unnest(
        ensure_parallelism(materialize(contents_df)), subset_masks, "subset"
    ).withColumn("key", _subset_key(F.col("subset")))
    index_df = (
        keyed_df.filter("n_new > 0").groupBy("key").agg(F.min("new_id").alias("new_id"))
    )
    n_equal = (F.bit_count("subset") + len(MATCH_COLUMNS)).alias("n_equal")
    return (
        keyed_df.filter("was_removed")
        .select("content", "n_candidates", n_equal, "key")
        .join(prepare_for_skew_join(index_df), "key")
        .groupBy("content", "n_candidates")
        .agg(
            F.min(F.struct(-F.col("n_equal"), "new_id"))["new_id"].alias("new_id"),
            F.max("n_equal").alias("n_equal_columns"),
        )
    )


def _subset_key(subset_mask: Column) -> Column:
    """Hash the match columns and the values selected by ``subset_mask`` into a join key.

    Use it in ``withColumn``: the pushdown barrier keeps later filters and joins from recomputing it.
    """
    masked_values = [
        F.when(F.getbit(subset_mask, F.lit(i)) == 1, F.col("values")[i]).otherwise("*")
        for i in range(len(_OTHER_COLUMNS))
    ]
    digest = F.sha2(F.concat("match", F.concat(*masked_values).cast("binary")), 256)
    return with_pushdown_barrier(F.unhex(digest))


def assign_lineage_ids(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Map every ID a partnership has had to a ``lineage_id``, the smallest of those IDs.

    Two IDs are linked when a single upload removed one and added the other with identical
    content, and no other ID added or removed in that upload had the same content.
    """
    is_after_first_upload = F.col("upload_id") > scalar_aggregate(
        uploads, F.min("upload_id")
    )
    steps_df = timeline.steps(history, uploads, whole_records=True).filter(
        is_after_first_upload
    )
    new_id = F.when(F.col("is_new"), F.col("id"))
    old_id = F.when(~F.col("is_new"), F.col("id"))
    edges_df = (
        _new_and_removed_records(steps_df, "upload_id")
        .filter("named")
        .groupBy("upload_id", cells.fingerprint(*TRACKED_COLUMNS).alias("content"))
        .agg(
            F.min(old_id).alias("src"),
            F.min(new_id).alias("dst"),
            F.count("*").alias("n"),
        )
        .filter("n = 2 AND src IS NOT NULL AND dst IS NOT NULL")
    )
    aggregates = {"lineage_id": (F.min, "node"), "n_ids": (F.sum, F.lit(1))}
    return with_group_aggregates(
        label_components(edges_df), ["label"], aggregates, ["node"]
    ).select(F.col("node").alias("id"), *aggregates)
