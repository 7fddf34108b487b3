"""Incrementally update the record version table (SCD Type 2) as uploads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.operators.timeline import filter_uploads_after
from snapgraph.operators.versions import VERSION_KEY, compute_version_updates, versions
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable, merge_latest_by_key
from snapgraph.sources.files import Location


def version_table(spark: SparkSession, store: Location) -> BatchTable:
    """Return the version table: one row per record version, with its validity range in uploads."""
    return BatchTable(
        spark, files.join(store, "versions"), merge_latest_by_key(VERSION_KEY)
    )


def update_versions(
    history: DataFrame, uploads: DataFrame, store: Location
) -> JobResult:
    """Merge unprocessed uploads into the version table.

    Only newly closed or opened versions are written. Each batch is numbered by its last upload ID,
    so the table tracks its own high-water mark and reapplying an upload is a no-op.
    """
    table = version_table(history.sparkSession, store)
    last_processed_id = table.last_batch()
    pending_df = filter_uploads_after(uploads, last_processed_id)
    n_uploads, latest_upload_id = pending_df.agg(
        F.count("*"), F.max("upload_id")
    ).first()
    if n_uploads and last_processed_id is None:
        table.replace(versions(history, pending_df), batch_no=latest_upload_id)
    elif n_uploads:
        table.update(
            compute_version_updates(
                table.read(), last_processed_id, history, pending_df
            ),
            batch_no=latest_upload_id,
        )
    versions_df = table.read() if table.exists() else versions(history, pending_df)
    return finish_job("versions", versions_df, n_uploads=n_uploads)
