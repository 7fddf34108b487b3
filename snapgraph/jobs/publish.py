"""The end-to-end pipeline for each upload: diff, watchdog gate, changelog entry and publication."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapgraph.functions import labels
from snapgraph.functions.text import short_sha
from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.operators import diff, timeline
from snapgraph.operators.frames import create_local_df
from snapgraph.operators.registry import load_registry
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable, merge_latest_by_key
from snapgraph.sources.files import Location
from snapgraph.sources.sinks import write_by_upload

_RUN_LOG_SCHEMA = """upload_id bigint, n_records bigint, n_new bigint, n_removed bigint, n_changed bigint,
    n_collisions bigint, outcome string, has_issue boolean, live_upload_id bigint"""
_INITIAL_STATE = Row(upload_id=None, n_records=0, live_upload_id=None)


def published_registry_table(spark: SparkSession, output: Location) -> BatchTable:
    """Return the published registry table, which holds the latest upload that passed the gate."""
    return BatchTable(spark, files.join(output, "published"))


def changelog_table(spark: SparkSession, output: Location) -> BatchTable:
    """Return the changelog table: one entry per published upload with changes."""
    return BatchTable(
        spark, files.join(output, "changelog"), merge_latest_by_key(["upload_id"])
    )


def publish_uploads(
    history: DataFrame,
    uploads: DataFrame,
    output: Location,
    max_uploads: int | None = None,
) -> JobResult:
    """Diff, validate and publish the uploads not yet in the run log, and update the changelog.

    All pending uploads are compared in one pass; use ``max_uploads`` to process a backlog in
    batches. The run log is written last and all earlier writes are idempotent, so an interrupted
    run is safe to retry. ``history`` must still contain the last logged upload, which is the
    baseline for the next diff. The result table is the full run log.
    """
    spark = history.sparkSession
    run_log = BatchTable(spark, files.join(output, "run_log"))
    last_entry = _INITIAL_STATE
    if run_log.exists():
        last_entry = run_log.read().orderBy(F.desc("upload_id")).first() or last_entry
    pending_ids = timeline.collect_upload_ids(
        timeline.filter_uploads_after(uploads, last_entry.upload_id)
    )[:max_uploads]
    if not pending_ids and run_log.exists():
        return finish_job(
            "publish",
            run_log.read(),
            n_uploads=0,
            live_upload_id=last_entry.live_upload_id,
        )

    changes_df = diff.with_changes(
        timeline.steps_after(history, last_entry.upload_id, pending_ids)
    )
    columns = [
        "upload_id",
        "id",
        "change",
        "changed_columns",
        "changes",
        diff.warning(),
    ]
    diffs_df = write_by_upload(changes_df.select(columns), output, "diffs")
    log_rows = list(_evaluate_pending_uploads(diffs_df, pending_ids, last_entry))
    log_df = create_local_df(spark, log_rows, _RUN_LOG_SCHEMA)
    changelog_table(spark, output).update(_build_changelog(log_df, uploads))

    live_upload_id = [last_entry, *log_rows][-1]["live_upload_id"]
    if live_upload_id in pending_ids:
        live_df = history.filter(timeline.is_in_uploads([live_upload_id])).distinct()
        published_registry_table(spark, output).replace(load_registry(live_df))
    run_log.update(log_df)
    return finish_job(
        "publish",
        run_log.read(),
        n_uploads=len(pending_ids),
        live_upload_id=live_upload_id,
    )


def _evaluate_pending_uploads(
    diffs_df: DataFrame, pending_ids: Sequence[int], last_entry: Row
) -> Iterator[dict]:
    """Gate each pending upload in order on its aggregated change counts, and yield its log row."""
    counts_df = diffs_df.groupBy("upload_id").agg(*diff.change_counts())
    counts_by_upload = {row.upload_id: row.asDict() for row in counts_df.collect()}
    n_records = last_entry.n_records
    live_upload_id = last_entry.live_upload_id
    for upload_id in pending_ids:
        counts = counts_by_upload.get(upload_id, dict.fromkeys(counts_df.columns, 0))
        passes_gate = counts["n_collisions"] == 0
        n_records += counts["n_new"] - counts["n_removed"]
        live_upload_id = upload_id if passes_gate else live_upload_id
        yield counts | {
            "upload_id": upload_id,
            "n_records": n_records,
            "outcome": "published" if passes_gate else "blocked",
            "has_issue": passes_gate and upload_id in counts_by_upload,
            "live_upload_id": live_upload_id,
        }


def _build_changelog(log_df: DataFrame, uploads: DataFrame) -> DataFrame:
    return (
        log_df.filter("has_issue")
        .join(uploads, "upload_id")
        .select(
            "upload_id",
            labels.issue_title("uploaded_at").alias("title"),
            labels.issue_labels().alias("labels"),
            short_sha("commit_sha").alias("short_sha"),
            "n_new",
            "n_removed",
            "n_changed",
        )
    )
