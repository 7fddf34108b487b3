"""Data quality reports for a single export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.columns import IDENTITY_COLUMN, LIST_COLUMNS, TRACKED_COLUMNS
from snapgraph.functions import cells
from snapgraph.operators.frames import create_local_df, union_all, unnest
from snapgraph.operators.registry import (
    PLAIN_COLUMNS,
    as_export,
    explode_list_cells,
    records,
)
from snapgraph.operators.skew import prepare_for_skew_join
from snapgraph.sources.scratch import materialize


def audit_list_cells(registry: DataFrame) -> DataFrame:
    """Profile each list column: cell counts by format, item counts, and exploded row count.

    ``n_broken`` counts malformed lists, meaning plain-text cells that start with ``[``.
    """
    exploded = unnest(
        explode_list_cells(registry), "items", "item", position="place", keep_empty=True
    )
    is_plain_text = F.array_contains(PLAIN_COLUMNS, F.col("column_name"))
    item_stats = exploded.groupBy("column_name", "item").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("place") == 0).alias("n_first"),
        F.count_if(is_plain_text).alias("n_text"),
        F.max("place").alias("last_place"),
    )
    column_rows = [
        {"column_name": name} for name in LIST_COLUMNS if name in registry.columns
    ]
    columns_df = create_local_df(
        registry.sparkSession, column_rows, "column_name string"
    )
    item = F.col("item")
    metrics = {
        "n_rows": F.sum(F.when(item.isNull(), F.col("n")).otherwise(F.col("n_first"))),
        "n_empty": F.sum(F.when(item.isNull(), F.col("n"))),
        "n_list": F.sum(F.col("n_first") - F.col("n_text")),
        "n_broken": F.sum(F.when(item.startswith("["), F.col("n_text"))),
        "n_plain": F.sum(F.when(~item.startswith("["), F.col("n_text"))),
        "n_items": F.sum(F.when(item.isNotNull(), F.col("n"))),
        "n_distinct": F.count(item),
        "max_items": F.max("last_place").cast("bigint") + 1,
        "n_exploded": F.sum("n"),
    }
    return (
        union_all([item_stats, columns_df])
        .groupBy("column_name")
        .agg(
            *(
                F.coalesce(value, F.lit(0)).alias(name)
                for name, value in metrics.items()
            )
        )
    )


def _find_duplicate_ids(export: DataFrame) -> DataFrame:
    """Return each duplicate ID with its first row number. Shuffles only numeric columns."""
    return (
        export.groupBy(cells.valid_id("id").alias("_id"))
        .agg(F.min("row_no").alias("kept_row_no"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .drop("n_rows")
    )


def _ignored_rows(export: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    parsed_df = export.withColumn("_id", cells.valid_id("id"))
    duplicates = parsed_df.join(materialize(duplicate_ids), "_id").filter(
        "row_no > kept_row_no"
    )
    null_id_reason = F.when(cells.clean("id") != "", "invalid").otherwise("missing")
    return union_all(
        [
            parsed_df.filter(F.col("_id").isNull()).withColumn(
                "reason", null_id_reason
            ),
            duplicates.withColumn("reason", F.lit("repeated")),
        ]
    ).drop("_id")


def ignored_rows(export: DataFrame) -> DataFrame:
    """Return rejected rows with all columns and a ``reason``: missing, invalid or repeated ID.

    For a repeated ID, ``kept_row_no`` identifies the row retained by deduplication.
    """
    return _ignored_rows(export, _find_duplicate_ids(export))


def audit_ids(export: DataFrame) -> DataFrame:
    """List the rows excluded from diffs and flag duplicates that conflict with the retained row."""
    content_hash = cells.fingerprint(
        *(name for name in TRACKED_COLUMNS if name in export.columns)
    )
    duplicate_ids = materialize(_find_duplicate_ids(export))
    retained_df = export.withColumnRenamed("row_no", "kept_row_no").join(
        duplicate_ids, "kept_row_no"
    )
    ignored_df = _ignored_rows(
        export,
        retained_df.select(*duplicate_ids.columns, content_hash.alias("_content")),
    )
    return ignored_df.select(
        "row_no",
        F.col("id").alias("raw_id"),
        "reason",
        "kept_row_no",
        (F.col("_content") != content_hash).alias("conflicting"),
    )


def find_duplicate_entries(export: DataFrame) -> DataFrame:
    """Find records that have different IDs but identical values in all tracked columns.

    Records without an organization are skipped. Each duplicate is returned once, with its group's
    ``first_id`` and ``group_size``; no pairs are generated.
    """
    records_with_org = records(as_export(export), TRACKED_COLUMNS).filter(
        F.size(cells.items(IDENTITY_COLUMN)) > 0
    )
    fingerprints = materialize(
        records_with_org.select(
            "id", cells.fingerprint(*TRACKED_COLUMNS).alias("content")
        )
    )
    duplicate_groups = (
        fingerprints.groupBy("content")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return fingerprints.join(prepare_for_skew_join(duplicate_groups), "content").select(
        "id", "first_id", "group_size"
    )
