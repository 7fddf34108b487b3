"""Maintain the latest export of each list as CSV files arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapgraph.functions import cells
from snapgraph.jobs.uploaded_files import quarantined_files
from snapgraph.operators.skew import ensure_parallelism
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable, merge_latest_by_key
from snapgraph.sources.files import Location
from snapgraph.sources.upload_files import (
    accepted_files,
    file_rows,
    parse_files,
    refused_files,
    require_id,
    typed_file_cell,
)
from snapgraph.streaming import runner
from snapgraph.streaming.lines import STATE_COLUMNS

_RECENCY_COLUMNS = ("uploaded_at", "file_id")


def _lists_table(spark: SparkSession, store: Location) -> BatchTable:
    return BatchTable(
        spark,
        files.join(store, "lists"),
        merge_latest_by_key(["list_name"], _RECENCY_COLUMNS),
    )


def track_latest_exports(
    upload_files: DataFrame, store: Location, interval: str | None = None
) -> StreamingQuery:
    """Replace a list's rows in :func:`latest_exports` whenever a newer valid file arrives.

    Files are ordered by upload time, not arrival time, so a late file never overwrites a newer one.
    """
    spark = upload_files.sparkSession

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with runner.cached(
            require_id(parse_files(ensure_parallelism(batch_df)))
        ) as parsed_files:
            quarantined_files(spark, store).update(
                refused_files(parsed_files), batch_id
            )
            _lists_table(spark, store).update(
                _get_latest_file_records(accepted_files(parsed_files)), batch_id
            )

    return runner.start("lists", upload_files, store, apply_batch, interval)


def _get_latest_file_records(valid_files: DataFrame) -> DataFrame:
    """Return the records of each list's latest file, deduplicated by ID.

    One null-ID row is retained if the file has any or is empty, so that a file without records
    still overwrites the list's older rows.
    """
    latest_files = valid_files.groupBy("list_name").agg(
        F.max(F.struct(*_RECENCY_COLUMNS))["file_id"].alias("file_id")
    )
    rows = file_rows(
        valid_files.join(latest_files, "file_id", "left_semi"), keep_empty=True
    )
    dedup_window = Window.partitionBy("file_id", "id").orderBy("row_no")
    return (
        rows.withColumn("id", cells.valid_id("id"))
        .withColumn("copy_no", F.row_number().over(dedup_window))
        .filter(F.col("copy_no") == 1)
        .select(
            "list_name", "id", *_RECENCY_COLUMNS, *map(typed_file_cell, STATE_COLUMNS)
        )
    )


def latest_exports(spark: SparkSession, store: Location) -> DataFrame:
    """Return the records of each list's latest file."""
    return (
        _lists_table(spark, store)
        .read()
        .filter(F.col("id").isNotNull())
        .drop("uploaded_at")
    )
