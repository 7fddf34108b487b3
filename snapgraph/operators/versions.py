"""Compact repeated full exports into SCD Type 2 versions: one validity interval per record state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.operators import diff, timeline
from snapgraph.operators.frames import union_all
from snapgraph.operators.registry import as_export, load_registry
from snapgraph.operators.timeline import id_history_window

VERSION_KEY = ("id", "version_no")


def versions(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Build the versions for the given uploads, each with the parsed values of its first record.

    A version is valid from ``from_upload_id`` (inclusive) to ``to_upload_id`` (exclusive), and
    ``ended_by`` is ``changed`` or ``removed``. The last two are null while the version is open.
    """
    starts_version = F.col("change") != diff.SAME
    end_by_removal = F.when(
        F.col("leaves"),
        F.struct(
            F.col("next_upload_id").alias("upload"), F.lit(diff.REMOVED).alias("cause")
        ),
    )
    end_by_change = F.struct(
        F.col("upload_id").alias("upload"), F.lit(diff.CHANGED).alias("cause")
    )
    # Only records that start a version or precede a removal remain, so the next row ends the version.
    next_end = F.lead(
        F.when(starts_version, end_by_change).otherwise(end_by_removal)
    ).over(id_history_window())
    intervals = (
        timeline.find_changed_records(history, uploads)
        .withColumns(
            {
                "version_no": F.count_if(starts_version)
                .over(id_history_window())
                .cast("int"),
                "end": F.coalesce(end_by_removal, next_end),
            }
        )
        .filter(starts_version)
    )
    return load_registry(
        intervals.select(
            *VERSION_KEY,
            F.col("upload_id").alias("from_upload_id"),
            F.col("end.upload").alias("to_upload_id"),
            F.col("end.cause").alias("ended_by"),
            *(F.col(f"new_{name}").alias(name) for name in TRACKED_COLUMNS),
        )
    )


def compute_version_updates(
    stored_versions: DataFrame,
    last_processed_id: int,
    history: DataFrame,
    pending_uploads: DataFrame,
) -> DataFrame:
    """Return the versions that ``pending_uploads`` close or open.

    ``stored_versions`` must be current as of ``last_processed_id``. Its open versions serve as the
    baseline for that upload, so earlier uploads are not read again.
    """
    open_versions = stored_versions.filter(F.col("to_upload_id").isNull())
    baseline = as_export(open_versions).withColumns(
        {"upload_id": F.lit(last_processed_id), "row_no": F.lit(0)}
    )
    lines = union_all(
        [baseline, timeline.filter_uploads_after(as_export(history), last_processed_id)]
    )
    computed_versions = versions(
        lines,
        union_all(
            [
                timeline.create_upload_log(
                    stored_versions.sparkSession, [last_processed_id]
                ),
                pending_uploads,
            ]
        ),
    )

    version_stats = stored_versions.groupBy("id").agg(
        F.count("to_upload_id").cast("int").alias("n_closed"),
        F.max("from_upload_id").alias("open_since"),
    )
    is_baseline = F.col("from_upload_id") == last_processed_id
    valid_from = F.when(is_baseline, F.col("open_since")).otherwise(
        F.col("from_upload_id")
    )
    return (
        computed_versions.filter(~is_baseline | F.col("to_upload_id").isNotNull())
        .join(version_stats, "id", "left")
        .withColumn(
            "version_no", F.col("version_no") + F.coalesce("n_closed", F.lit(0))
        )
        .withColumn("from_upload_id", valid_from)
        .select(computed_versions.columns)
    )
