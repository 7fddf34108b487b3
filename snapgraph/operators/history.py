"""Derive each partnership's audit trail from the upload history.

``history`` holds the rows of many exports, identified by ``upload_id``; ``uploads`` is the upload
log. Rows from uploads that are not in the log are ignored.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.columns import IDENTITY_COLUMN, TRACKED_COLUMNS
from snapgraph.functions import cells
from snapgraph.functions.literals import utc_timestamp_literal
from snapgraph.functions.text import short_sha
from snapgraph.operators import coverage, diff, timeline
from snapgraph.operators.frames import union_all, unnest
from snapgraph.operators.registry import as_export, records, typed_cell
from snapgraph.operators.skew import with_group_aggregates
from snapgraph.operators.taxonomy import entries
from snapgraph.operators.timeline import id_history_window


def change_feed(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return one row per new or removed ID and per changed cell, with the old and new values."""
    changes_df = timeline.steps(history, uploads)
    cell_changes_df = diff.changed_cells(
        changes_df, "upload_id", "change", keep_whole_records=True
    )
    is_update = F.col("change") == diff.CHANGED
    return cell_changes_df.select(
        "upload_id",
        "id",
        F.coalesce("column_name", F.lit("id")).alias("column_name"),
        "change",
        F.when(is_update, cells.display("old")).alias("old_value"),
        F.when(is_update, cells.display("new")).alias("new_value"),
    )


def counts_by_period(
    history: DataFrame, uploads: DataFrame, period: str = "month"
) -> DataFrame:
    """Count uploads and their new, removed and changed IDs per week, month, quarter or year."""
    periods_df = uploads.select(
        "upload_id", F.trunc(F.col("uploaded_at").cast("date"), period).alias(period)
    )
    changes_df = timeline.steps(history, uploads).join(periods_df, "upload_id")
    id_counts_df = changes_df.groupBy(period, "id").agg(*diff.change_counts())
    period_counts_df = id_counts_df.groupBy(period).agg(
        *(F.sum(name).alias(name) for name in id_counts_df.columns[2:]),
        F.count("*").alias("n_ids"),
    )
    upload_counts_df = periods_df.groupBy(period).agg(F.count("*").alias("n_uploads"))
    return upload_counts_df.join(period_counts_df, period, "left").fillna(0)


def as_of(history: DataFrame, uploads: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the registry snapshot as of ``timestamp`` (UTC if naive), reading only that upload."""
    prior_uploads_df = uploads.filter(
        F.col("uploaded_at") <= utc_timestamp_literal(timestamp)
    )
    latest_upload_id = prior_uploads_df.agg(F.max("upload_id")).first()[0]
    snapshot_df = as_export(history).filter(
        F.col("upload_id") == F.lit(latest_upload_id)
    )
    return records(
        snapshot_df, [*TRACKED_COLUMNS, "modified"], by=["upload_id"]
    ).select(
        "id",
        "upload_id",
        *map(typed_cell, TRACKED_COLUMNS),
        cells.edit_time("modified").alias("modified_at"),
    )


def find_reappearing_ids(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find IDs that reappear after a gap: ``restored`` if the organizations match, else ``reused``."""
    old_col = f"old_{IDENTITY_COLUMN}"
    new_col = f"new_{IDENTITY_COLUMN}"
    timeline_df = timeline.build_timeline(
        history, uploads, [IDENTITY_COLUMN]
    ).withColumns(
        {
            old_col: F.lag(new_col).over(id_history_window()),
            "last_upload_id": F.lag("upload_id").over(id_history_window()),
            "n_missed": F.col("upload_no")
            - F.lag("upload_no").over(id_history_window())
            - 1,
        }
    )
    return timeline_df.filter(F.col("n_missed") > 0).select(
        "id",
        F.col("upload_id").alias("return_upload_id"),
        "last_upload_id",
        "n_missed",
        F.when(cells.values_differ(old_col, new_col), "reused")
        .otherwise("restored")
        .alias("kind"),
        cells.display(old_col).alias(old_col),
        cells.display(new_col).alias(new_col),
    )


def reverted_changes(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find changes that revert a cell to the value it had before its previous change."""
    last_insert_upload_no = F.max(F.when(F.col("arrives"), F.col("upload_no"))).over(
        id_history_window()
    )
    changes_df = timeline.find_changed_records(history, uploads).withColumn(
        "stay", last_insert_upload_no
    )
    cell_window = Window.partitionBy("id", "stay", "column_name").orderBy("upload_id")
    edits_df = diff.changed_cells(changes_df, "upload_id", "stay").withColumns(
        {
            f"earlier_{name}": F.lag(name).over(cell_window)
            for name in ("upload_id", "old", "new")
        }
    )
    is_revert = F.col("earlier_upload_id").isNotNull() & ~cells.values_differ(
        "earlier_old", "new"
    )
    return edits_df.filter(is_revert).select(
        "id",
        "column_name",
        F.col("upload_id").alias("revert_upload_id"),
        F.col("earlier_upload_id").alias("change_upload_id"),
        cells.display("earlier_new").alias("undone_value"),
        cells.display("new").alias("restored_value"),
    )


def status_transitions(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count status transitions between consecutive uploads; a null ``to_status`` means removed."""
    status = F.array_join(F.sort_array(cells.items("new_status")), cells.ITEM_SEPARATOR)
    next_status = F.when(
        ~F.col("leaves"), F.lead("from_status").over(id_history_window())
    )
    transitions_df = (
        timeline.build_timeline(history, uploads, ["status"])
        .withColumn("from_status", status)
        .withColumn("to_status", next_status)
        .filter(F.col("next_upload_id").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("n_moves"), F.count_distinct("id").alias("n_ids"))
    )
    totals_df = with_group_aggregates(
        transitions_df, ["from_status"], {"n": (F.sum, "n_moves")}, ["to_status"]
    )
    return totals_df.select(
        *transitions_df.columns, (F.col("n_moves") / F.col("n")).alias("share")
    )


def coverage_trend(
    history: DataFrame, uploads: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return the total, gap count, and gaps opened and closed for each category and upload."""
    deduplicated_df = timeline.deduplicate_lines(as_export(history), "science_fields")
    field_groups = unnest(
        deduplicated_df, cells.items("science_fields"), "field"
    ).groupBy("upload_id", "field")
    upload_sequence_df = timeline.build_upload_sequence(uploads)
    upload_no = F.col("upload_no")
    was_covered = (
        F.lag(upload_no).over(Window.partitionBy("line_no").orderBy(upload_no))
        == upload_no - 1
    )
    metrics_df = (
        field_groups.count()
        .join(entries(taxonomy), "field")
        .join(upload_sequence_df, "upload_id")
        .withColumn("kept", was_covered)
        .groupBy("upload_no", "category")
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("n_covered"),
            F.count_if("kept").alias("n_kept"),
        )
    )
    all_uploads_df = union_all([metrics_df, upload_sequence_df.select("upload_no")])
    grid_df = coverage.fill_categories(all_uploads_df, "upload_no", taxonomy).join(
        upload_sequence_df, "upload_no"
    )
    category_window = Window.partitionBy("category").orderBy(upload_no)
    return grid_df.select(
        "upload_id",
        "category",
        "total",
        (F.col("n_fields") - F.col("n_covered")).alias("n_gaps"),
        (F.col("total") - F.lag("total").over(category_window)).alias("total_change"),
        F.when(upload_no > 0, F.col("n_covered") - F.col("n_kept")).alias("n_closed"),
        (F.lag("n_covered").over(category_window) - F.col("n_kept")).alias("n_opened"),
    )


def cell_blame(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the upload, commit and editor that last set each tracked cell of the latest upload."""
    is_latest = F.col("next_upload_id").isNull()
    changes_df = timeline.find_changed_records(
        history, uploads, [*TRACKED_COLUMNS, "modified_by"], also=is_latest
    )
    change_metadata = F.struct(
        F.col("upload_id").alias("since_upload_id"), "new_modified_by"
    )

    def get_last_change(name: str) -> Column:
        sets_cell = F.col("arrives") | F.array_contains("changed_columns", name)
        return F.last(F.when(sets_cell, change_metadata), ignorenulls=True).over(
            id_history_window()
        )

    def build_blame_struct(name: str) -> Column:
        cell = F.col(f"new_{name}").alias("cell")
        return F.struct(
            F.lit(name).alias("column_name"),
            cell,
            get_last_change(name).alias("origin"),
        )

    latest_df = changes_df.withColumn(
        "blamed", F.array(*map(build_blame_struct, TRACKED_COLUMNS))
    ).filter(is_latest)
    commits_df = uploads.select(
        F.col("upload_id").alias("since_upload_id"), "commit_sha"
    )
    return (
        latest_df.select("id", F.inline("blamed"))
        .select("*", "origin.*")
        .join(commits_df, "since_upload_id")
        .select(
            "id",
            "column_name",
            cells.display("cell").alias("value"),
            "since_upload_id",
            short_sha("commit_sha").alias("short_sha"),
            cells.clean("new_modified_by").alias("editor"),
        )
    )
