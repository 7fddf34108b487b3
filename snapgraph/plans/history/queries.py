"""Named queries on the upload history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapgraph.jobs.archive import archive_uploads
from snapgraph.jobs.publish import publish_uploads
from snapgraph.jobs.versions import update_versions
from snapgraph.operators import history, renumbering
from snapgraph.operators.registry import PLAIN_COLUMNS
from snapgraph.plans import inputs
from snapgraph.sources.scratch import new_scratch_path
from snapgraph.sources.sinks import write_table

MID_2025 = datetime(2025, 7, 1)


def upload_publish_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the diff, gate, changelog and publish stages for every upload and return the run log."""
    return publish_uploads(
        *inputs.history(spark, folder), new_scratch_path(spark)
    ).table


def snapshot_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every upload, then read the archive back and count lines and records per upload."""
    return archive_uploads(
        *inputs.history(spark, folder), new_scratch_path(spark)
    ).table


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the change feed: every added or removed record and every changed cell."""
    feed = history.change_feed(*inputs.history(spark, folder))
    return write_table(feed, new_scratch_path(spark), "change_feed")


def change_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count added, removed and updated partnerships per calendar month."""
    return history.counts_by_period(*inputs.history(spark, folder), "month")


def record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 version table: one validity interval per state of each partnership."""
    result = update_versions(*inputs.history(spark, folder), new_scratch_path(spark))
    return result.table.drop(PLAIN_COLUMNS)


def registry_as_of(
    spark: SparkSession, folder: str, timestamp: datetime = MID_2025
) -> DataFrame:
    """Return a point-in-time snapshot of the registry as of ``timestamp``."""
    return history.as_of(*inputs.history(spark, folder), timestamp)


def id_reuse_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs that were removed and later reappeared, with the same or a different organization."""
    return history.find_reappearing_ids(*inputs.history(spark, folder))


def reverted_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find edits reverted by a later upload, which suggest mistakes or stale exports."""
    return history.reverted_changes(*inputs.history(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return partnership status transitions, including removals, between consecutive uploads."""
    return history.status_transitions(*inputs.history(spark, folder))


def coverage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Track each category's coverage across uploads, including the gaps opened and closed."""
    return history.coverage_trend(
        *inputs.history(spark, folder), inputs.taxonomy(spark, folder)
    )


def cell_blame(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each tracked value in the latest upload to the upload, commit and editor that set it."""
    return history.cell_blame(*inputs.history(spark, folder))


def id_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Track partnerships across renumbering and map all their IDs to one stable lineage ID."""
    return renumbering.assign_lineage_ids(*inputs.history(spark, folder))
