"""Named queries on the differences between two exports, and on diff documents."""

from pyspark.sql import DataFrame, SparkSession

from snapgraph.jobs import merge, snapshots
from snapgraph.jobs.watchdog import run_watchdog
from snapgraph.operators import diff, renumbering
from snapgraph.operators.registry import PLAIN_COLUMNS
from snapgraph.plans import inputs
from snapgraph.sources import files
from snapgraph.sources.diff_documents import parse_documents, read_diff
from snapgraph.sources.scratch import new_scratch_path
from snapgraph.sources.tables import read_table


def _compare_exports(spark: SparkSession, folder: str) -> DataFrame:
    return diff.compare(*inputs.read_export_pair(spark, folder))


def _read_diff_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "diff_documents")


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ID watchdog: write the diff of the incoming export and list the IDs that differ."""
    return run_watchdog(
        spark, *inputs.read_export_pair(spark, folder), new_scratch_path(spark)
    ).table


def stored_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Store both exports bucketed by ID and list the IDs that differ without another shuffle."""
    store_path = new_scratch_path(spark)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, export in zip(
        diff.SIDES, inputs.read_export_pair(spark, folder), strict=True
    ):
        snapshots.store_snapshot(spark, export, store_path, name, n_buckets)
    return diff.differences(snapshots.compare_snapshots(spark, store_path, *diff.SIDES))


def registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the previous export, merge the incoming one into it, and read the result back."""
    previous, incoming = inputs.read_export_pair(spark, folder)
    store_path = new_scratch_path(spark)
    merge.start_registry(spark, previous, store_path)
    return merge.merge_export(spark, incoming, store_path).table.drop(PLAIN_COLUMNS)


def diff_id_status(spark: SparkSession, folder: str) -> DataFrame:
    """Split the IDs of both exports into sorted lists of new, removed and shared IDs."""
    return diff.id_status(*inputs.read_export_pair(spark, folder))


def diff_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List every changed cell with its added and removed items."""
    return diff.field_changes(_compare_exports(spark, folder))


def diff_change_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Build one before-and-after card per updated partnership."""
    return diff.change_cards(_compare_exports(spark, folder))


def diff_id_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return warnings for orphaned IDs, IDs whose organization changed, and duplicate IDs."""
    return diff.id_warnings(_compare_exports(spark, folder))


def diff_publish_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the diff in one row and decide whether the report can be published."""
    return diff.evaluate_publish_gate(_compare_exports(spark, folder))


def collision_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify blocking collisions as harmless edits or likely ID reuse."""
    return diff.triage_collisions(_compare_exports(spark, folder))


def orphan_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """Match removed IDs to new IDs to distinguish renumbered partnerships from deleted ones."""
    return renumbering.find_reassignments(_compare_exports(spark, folder))
