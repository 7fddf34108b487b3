"""Named queries that run a streaming job over an input table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from snapgraph.plans import inputs
from snapgraph.sources.scratch import new_scratch_path
from snapgraph.sources.tables import read_stream, table_path
from snapgraph.streaming import changelog, lines, upload_diff, uploaded_files


def _read_table_stream(
    spark: SparkSession, folder: str, table_name: str = "partnership_history"
) -> DataFrame:
    return read_stream(spark, table_path(folder, table_name), table_name)


def stream_upload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each complete export as it arrives and flag its collisions."""
    store_path = new_scratch_path(spark)
    uploads = _read_table_stream(spark, folder, "uploads")
    upload_diff.track_upload_diffs(
        _read_table_stream(spark, folder), uploads, store_path
    ).awaitTermination()
    return upload_diff.upload_changes(spark, store_path)


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest export for each list as CSV files arrive."""
    store_path = new_scratch_path(spark)
    file_stream = _read_table_stream(spark, folder, "upload_files")
    uploaded_files.track_latest_exports(file_stream, store_path).awaitTermination()
    return uploaded_files.latest_exports(spark, store_path)


def stream_registry_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest state for each ID as export lines arrive."""
    store_path = new_scratch_path(spark)
    lines.track_registry_state(
        _read_table_stream(spark, folder), store_path
    ).awaitTermination()
    return lines.registry_state(spark, store_path).read()


def stream_coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain counts per upload and science field as export lines arrive."""
    store_path = new_scratch_path(spark)
    lines.track_coverage(
        _read_table_stream(spark, folder), store_path
    ).awaitTermination()
    return lines.read_coverage_counts(store_path, inputs.taxonomy(spark, folder))


def stream_partner_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Track when each partner edge was first and last seen, and its latest weight."""
    store_path = new_scratch_path(spark)
    lines.track_partner_edges(
        _read_table_stream(spark, folder), store_path
    ).awaitTermination()
    return lines.partner_edges(spark, store_path).read()


def stream_edit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count edits per editor and week, by event time."""
    store_path = new_scratch_path(spark)
    lines.track_edit_activity(
        _read_table_stream(spark, folder), store_path
    ).awaitTermination()
    return lines.edit_activity(spark, store_path).read()


def stream_changelog_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Count changelog issues per month and label as diff documents arrive."""
    store_path = new_scratch_path(spark)
    changelog.track_labels(
        _read_table_stream(spark, folder, "diff_documents"), store_path
    ).awaitTermination()
    return changelog.label_counts(spark, store_path).read()
