"""Diff each full export against the previous one as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.operators import diff, timeline
from snapgraph.operators.frames import create_local_df, union_all
from snapgraph.operators.timeline import LINE_KEY
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable
from snapgraph.sources.files import Location
from snapgraph.sources.upload_table import UploadTable
from snapgraph.streaming import runner

_CHANGE_COLUMN_TYPES = {
    "upload_id": "bigint",
    "id": "bigint",
    "change": "string",
    "changed_columns": "array<string>",
    "collision": "boolean",
}


def track_upload_diffs(
    lines: DataFrame, uploads: DataFrame, store: Location, interval: str | None = None
) -> StreamingQuery:
    """Maintain each upload's changes and collision alerts in :func:`upload_changes`.

    Both inputs are streams. Detecting a removal requires a full export, so lines are staged until
    their upload is registered by a row in ``uploads``. Whenever a registered upload receives more
    lines or is registered again, its diff and its successor's are recomputed and overwritten. The
    table therefore always equals the diff of all data received, regardless of arrival order.
    """
    spark = lines.sparkSession
    uploads_table = BatchTable(spark, files.join(store, "announced_uploads"))
    staging_table = UploadTable(spark, files.join(store, "inbox"))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.filter("is_line").drop("is_line")
        staging_table.write(new_lines, batch_id)
        uploads_table.update(
            batch_df.filter("NOT is_line").select("upload_id"), batch_id
        )
        updated_uploads = batch_df.select("upload_id").distinct()
        stale_ids, required_ids = _get_uploads_to_compare(
            timeline.build_upload_sequence(uploads_table.read(batch_id)),
            updated_uploads,
        )
        if not stale_ids:
            return

        exports = staging_table.read(only=required_ids) or new_lines.limit(0)
        steps = timeline.steps(
            exports, timeline.create_upload_log(spark, required_ids)
        ).filter(timeline.is_in_uploads(stale_ids))
        changes = steps.withColumn("collision", diff.is_collision()).select(
            *_CHANGE_COLUMN_TYPES
        )
        # A null-ID marker row overwrites an upload's earlier changes even if its diff is now empty.
        markers = timeline.create_upload_log(spark, stale_ids)
        _changes_table(spark, store).write(union_all([changes, markers]), batch_id)

    combined_stream = union_all(
        [
            lines.select(
                *LINE_KEY, "id", *TRACKED_COLUMNS, F.lit(True).alias("is_line")
            ),
            uploads.select("upload_id", F.lit(False).alias("is_line")),
        ]
    )
    return runner.start("upload_changes", combined_stream, store, apply_batch, interval)


def _get_uploads_to_compare(
    upload_sequence: DataFrame, updated_uploads: DataFrame
) -> tuple[list[int], list[int]]:
    """Return the IDs of the uploads to recompute and of the uploads to read.

    The first list holds the updated uploads and their successors; the second adds predecessors.
    """
    offsets = upload_sequence.join(
        updated_uploads, "upload_id", "left_semi"
    ).selectExpr("upload_no", "explode(array(-1, 0, 1)) AS step")
    neighbors = offsets.selectExpr("upload_no + step AS upload_no", "step").join(
        upload_sequence, "upload_no"
    )
    rows = neighbors.select("upload_id", "step").collect()
    return sorted({upload_id for upload_id, step in rows if step >= 0}), sorted(
        {upload_id for upload_id, _ in rows}
    )


def _changes_table(spark: SparkSession, store: Location) -> UploadTable:
    return UploadTable(spark, files.join(store, "upload_changes"), replaces=True)


def upload_changes(spark: SparkSession, store: Location) -> DataFrame:
    """Return one row per upload and ID that was added, removed or changed in that upload."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CHANGE_COLUMN_TYPES.items()
    )
    changes = _changes_table(spark, store).read() or create_local_df(spark, [], schema)
    return changes.filter(F.col("id").isNotNull())
