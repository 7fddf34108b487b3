"""Audit archive that stores each normalized upload in an independently readable partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.operators import timeline
from snapgraph.operators.frames import scalar_aggregate, create_local_df
from snapgraph.operators.registry import load_registry
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable, merge_latest_by_key
from snapgraph.sources.files import Location
from snapgraph.sources.sinks import read_by_upload, write_by_upload
from snapgraph.sources.tables import SCHEMAS


def archive_uploads(
    history: DataFrame, uploads: DataFrame, archive: Location
) -> JobResult:
    """Archive the given uploads, then read back and summarize the whole archive.

    Lines that were delivered more than once are deduplicated. Previously archived uploads are
    overwritten if they appear in ``uploads`` and are left unchanged otherwise.
    """
    spark = history.sparkSession
    upload_ids = timeline.collect_upload_ids(uploads)
    lines = history.filter(timeline.is_in_uploads(upload_ids))
    write_by_upload(load_registry(lines.distinct()), archive, "lines")

    # An empty upload overwrites no partition, so the log must mark any existing lines as stale.
    non_empty_uploads = (
        lines.select("upload_id").distinct().withColumn("has_lines", F.lit(True))
    )
    log_entries = uploads.join(non_empty_uploads, "upload_id", "left").fillna(
        {"has_lines": False}
    )
    _upload_log_table(spark, archive).update(log_entries)
    return finish_job(
        "archive", summarize_uploads(spark, archive), n_uploads=len(upload_ids)
    )


def _upload_log_table(spark: SparkSession, archive: Location) -> BatchTable:
    return BatchTable(
        spark, files.join(archive, "uploads"), merge_latest_by_key(["upload_id"])
    )


def read_uploads(spark: SparkSession, archive: Location) -> DataFrame:
    """Read the log of archived uploads, including their timestamp and commit."""
    return _upload_log_table(spark, archive).read()


def _read_upload_lines(uploads: DataFrame, archive: Location) -> DataFrame:
    spark = uploads.sparkSession
    upload_ids = set(timeline.collect_upload_ids(uploads.filter("has_lines")))
    lines = read_by_upload(spark, archive, "lines", only=upload_ids)
    if lines is None:
        return load_registry(create_local_df(spark, [], SCHEMAS["partnership_history"]))
    return lines


def read_history(spark: SparkSession, archive: Location) -> DataFrame:
    """Read the archived lines of all uploads, in a schema the history operators accept directly."""
    return _read_upload_lines(read_uploads(spark, archive), archive)


def read_upload(
    spark: SparkSession, archive: Location, upload_id: int | None = None
) -> DataFrame:
    """Read one archived upload (by default the latest) as a registry, scanning only its partition."""
    uploads = read_uploads(spark, archive)
    upload_ids = timeline.collect_upload_ids(uploads)
    selected_id = max(upload_ids, default=None) if upload_id is None else upload_id
    if selected_id not in upload_ids:
        raise LookupError(
            f"The archive has no such upload; it has {len(upload_ids)} uploads"
        )
    return _read_upload_lines(
        uploads.filter(timeline.is_in_uploads([selected_id])), archive
    ).drop("upload_id")


def summarize_uploads(spark: SparkSession, archive: Location) -> DataFrame:
    """Count each archived upload's lines, records, and lines with an invalid or duplicate ID."""
    counts_per_id = read_history(spark, archive).groupBy("upload_id", "id").count()
    has_id = F.col("id").isNotNull()
    counts_per_upload = counts_per_id.groupBy("upload_id").agg(
        F.sum("count").alias("n_lines"),
        F.count("id").alias("n_records"),
        F.sum(F.when(~has_id, F.col("count"))).alias("n_invalid_id"),
        F.sum(F.when(has_id, F.col("count") - 1)).alias("n_repeated_id"),
    )
    uploads = read_uploads(spark, archive).select("upload_id")
    return (
        uploads.join(counts_per_upload, "upload_id", "left")
        .fillna(0)
        .withColumn(
            "is_latest",
            F.col("upload_id") == scalar_aggregate(uploads, F.max("upload_id")),
        )
    )
