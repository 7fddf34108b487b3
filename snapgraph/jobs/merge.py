"""Keep a stored registry up to date by merging each incoming export into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.operators import diff
from snapgraph.operators.audit import ignored_rows
from snapgraph.operators.frames import observe_metrics, require_columns
from snapgraph.operators.registry import as_export, load_registry, records
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable, merge_latest_by_key
from snapgraph.sources.exports import Source, read_export
from snapgraph.sources.files import Location
from snapgraph.sources.sinks import write_table_with_metrics

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def registry_table(spark: SparkSession, store: Location) -> BatchTable:
    """Return the registry table: one row per ID ever stored, with its latest ``action``."""
    return BatchTable(spark, files.join(store, "records"), merge_latest_by_key(["id"]))


def start_registry(spark: SparkSession, export: Source, store: Location) -> JobResult:
    """Initialize the stored registry from an export, replacing any existing records."""
    records_df = records(_read_complete_export(spark, export), TRACKED_COLUMNS)
    table = registry_table(spark, store)
    table.replace(
        load_registry(
            records_df.select("id", F.lit(KEPT).alias("action"), *TRACKED_COLUMNS)
        )
    )
    return finish_job("start registry", table.read())


def merge_export(spark: SparkSession, export: Source, store: Location) -> JobResult:
    """Atomically upsert new and changed records and soft-delete removed ones.

    Only rows that differ are written, and readers see the previous state until the write completes.
    The merge is idempotent. Rows with an invalid or duplicate ID go to ``quarantined_rows``. Row
    counts for the quarantine and for each action are collected during the writes.
    """
    export_df = _read_complete_export(spark, export)
    table = registry_table(spark, store)
    active_df = (
        table.read().filter(F.col("action") != DELETED).withColumn("row_no", F.lit(0))
    )
    _, quarantine_metrics = write_table_with_metrics(
        ignored_rows(export_df), store, "quarantined_rows"
    )

    is_removed = F.col("change") == diff.REMOVED
    action = (
        F.when(is_removed, DELETED)
        .when(F.col("change") == diff.NEW, INSERTED)
        .otherwise(UPDATED)
    )
    merged_columns = [
        F.when(is_removed, F.col(f"old_{name}"))
        .otherwise(F.col(f"new_{name}"))
        .alias(name)
        for name in TRACKED_COLUMNS
    ]
    changes_df = diff.filter_differences(diff.compare(active_df, export_df))
    updates_df = load_registry(
        changes_df.select("id", action.alias("action"), *merged_columns)
    )
    action_counts = {
        f"n_{a}": F.count_if(F.col("action") == a) for a in (INSERTED, UPDATED, DELETED)
    }
    observed_df, observation = observe_metrics(updates_df, **action_counts)
    table.update(observed_df)
    return finish_job(
        "merge",
        table.read(),
        **observation.get,
        n_quarantined=quarantine_metrics["n_rows"],
    )


def _read_complete_export(spark: SparkSession, source: Source) -> DataFrame:
    export = as_export(read_export(spark, source))
    require_columns(
        export, ["id", *TRACKED_COLUMNS], "Merging would blank the stored values."
    )
    return export
