"""Align records by ID across a sequence of uploads and compare each upload with the previous one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.functions import cells
from snapgraph.operators import diff
from snapgraph.operators.bloom import might_contain
from snapgraph.operators.frames import observe_metrics, create_local_df, union_all
from snapgraph.operators.ranking import with_row_numbers
from snapgraph.operators.registry import as_export, packed_records
from snapgraph.sources.scratch import materialize

LINE_KEY = ("upload_id", "row_no")


def collect_upload_ids(uploads: DataFrame) -> list[int]:
    """Collect the sorted distinct upload IDs, for jobs that write a folder or log row per upload."""
    return sorted(
        row.upload_id for row in uploads.select("upload_id").distinct().collect()
    )


def filter_uploads_after(
    uploads: DataFrame, last_processed_id: int | None
) -> DataFrame:
    """Return the uploads after ``last_processed_id``, or all uploads if it is None."""
    return (
        uploads
        if last_processed_id is None
        else uploads.filter(F.col("upload_id") > last_processed_id)
    )


def create_upload_log(spark: SparkSession, upload_ids: Sequence[int]) -> DataFrame:
    """Create an upload log DataFrame from the given upload IDs."""
    return create_local_df(
        spark,
        [{"upload_id": upload_id} for upload_id in upload_ids],
        "upload_id bigint",
    )


def build_upload_sequence(uploads: DataFrame) -> DataFrame:
    """Return one row per upload with zero-based ``upload_no``, ``upload_id`` and ``next_upload_id``."""
    numbered = with_row_numbers(
        uploads.select("upload_id").distinct(), "place", ["upload_id"], start=0
    )
    next_uploads = numbered.selectExpr(
        "place - 1 AS place", "upload_id AS next_upload_id"
    )
    return numbered.join(next_uploads, "place", "left").selectExpr(
        "int(place) AS upload_no", "upload_id", "next_upload_id"
    )


def is_in_uploads(upload_ids: Sequence[int]) -> Column:
    """Return a predicate matching the given uploads that can be pushed down to the scan."""
    return (
        F.expr(f"upload_id IN ({', '.join(map(str, upload_ids))})")
        if upload_ids
        else F.lit(False)
    )


def deduplicate_lines(history: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and ``columns``, dropping redelivered lines, which are exact duplicates."""
    return history.select(*LINE_KEY, *columns).distinct()


def id_history_window() -> WindowSpec:
    """Return a window partitioned by ID and ordered by upload.

    Each ID has at most one record per upload, even if it appears on several lines.
    """
    return Window.partitionBy("id").orderBy("upload_no")


def build_timeline(
    history: DataFrame, uploads: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pair each record in the given uploads with the same ID's record in the previous upload.

    Values are returned as ``new_<column>`` and ``old_<column>``. ``arrives`` is true if the ID is
    absent from the previous upload, ``leaves`` if a next upload exists and the ID is absent from
    it, and ``rewritten`` if the raw text of any cell changed. The result is partitioned by ID.
    """
    return _align_with_previous_upload(*_select_upload_range(history, uploads), columns)


def _select_upload_range(
    history: DataFrame, uploads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the raw lines in the uploads' ID range and the :func:`build_upload_sequence` result."""
    upload_sequence, bounds = observe_metrics(
        build_upload_sequence(uploads),
        first=F.min("upload_id"),
        last=F.max("upload_id"),
    )
    upload_sequence = materialize(upload_sequence)
    in_range = F.col("upload_id").between(
        F.lit(bounds.get["first"]), F.lit(bounds.get["last"])
    )
    return as_export(history).filter(in_range), upload_sequence


def _align_with_previous_upload(
    lines: DataFrame, upload_sequence: DataFrame, columns: Sequence[str]
) -> DataFrame:
    upload_no = F.col("upload_no")
    window = id_history_window()
    window_columns = {
        "before": F.when(
            F.lag(upload_no).over(window) == upload_no - 1, F.lag("cells").over(window)
        ),
        "stays": F.lead(upload_no).over(window).eqNullSafe(upload_no + 1),
    }
    records = packed_records(lines, columns, by=["upload_id"]).join(
        upload_sequence, "upload_id"
    )
    return records.withColumns(window_columns).selectExpr(
        "id",
        "upload_id",
        "upload_no",
        "next_upload_id",
        "before IS NULL AS arrives",
        "next_upload_id IS NOT NULL AND NOT stays AS leaves",
        "NOT cells <=> before AS rewritten",
        *(f"cells.{name} AS new_{name}" for name in columns),
        *(f"before.{name} AS old_{name}" for name in columns),
    )


def find_changed_records(
    history: DataFrame,
    uploads: DataFrame,
    columns: Sequence[str] = TRACKED_COLUMNS,
    also: Column | None = None,
) -> DataFrame:
    """Return the :func:`build_timeline` records that are new, changed or removed by the next upload.

    The result is a comparison DataFrame. Records matching the ``also`` predicate are included too.
    """
    always_include = F.col("leaves") if also is None else F.col("leaves") | also
    candidates = build_timeline(history, uploads, columns).filter(
        F.expr("arrives OR rewritten") | always_include
    )
    comparison = diff.classify(candidates, ~F.col("arrives"), F.lit(True))
    return comparison.filter((F.col("change") != diff.SAME) | always_include)


def steps(
    history: DataFrame, uploads: DataFrame, whole_records: bool = False
) -> DataFrame:
    """Diff each upload against the previous one and return the new, removed and changed IDs.

    The result is a comparison per ``upload_id``; all records in the first upload count as new.
    Cell values are null for new and removed IDs unless ``whole_records`` is set.

    Most records do not change between uploads, so uploads are first compared by a hash of each
    line. Cell values are fetched and compared only where the hashes differ.
    """
    lines, upload_sequence = _select_upload_range(history, uploads)
    events = materialize(_detect_change_events(lines, upload_sequence))
    needs_cells = F.lit(whole_records) | F.expr(
        "old_line IS NOT NULL AND new_line IS NOT NULL"
    )
    events_with_cells = _join_event_lines(events.filter(needs_cells), lines)
    comparison = diff.filter_differences(
        diff.classify(events_with_cells, F.col("in_old"), F.col("in_new"))
    )
    added_or_removed = events.filter(~needs_cells).selectExpr(
        "upload_id",
        "id",
        f"if(old_line IS NULL, '{diff.NEW}', '{diff.REMOVED}') AS change",
        "array() AS changed_columns",
    )
    return union_all([added_or_removed, comparison.drop("in_old", "in_new")])


def _detect_change_events(lines: DataFrame, upload_sequence: DataFrame) -> DataFrame:
    """Return the IDs each upload added, removed or modified, with the keys of the lines to compare."""
    digests = lines.select(
        *LINE_KEY, "id", cells.raw_text_digest(*TRACKED_COLUMNS).alias("digest")
    )
    old_key, new_key = (
        F.struct(*(F.col(f"{side}_{name}").alias(name) for name in LINE_KEY))
        for side in diff.SIDES
    )

    def build_event(
        upload_id_column: str, old_line: Column, new_line: Column
    ) -> Column:
        keys = old_line.alias("old_line"), new_line.alias("new_line")
        return F.struct(F.col(upload_id_column).alias("upload_id"), *keys)

    # A record can emit two events: an insert or update in its own upload, and a removal in the next.
    upsert = build_event("upload_id", F.when(~F.col("arrives"), old_key), new_key)
    removal = build_event("next_upload_id", new_key, F.lit(None))
    digest_changed = ~F.col("old_digest").eqNullSafe(F.col("new_digest"))
    events = F.array_compact(
        F.array(F.when(digest_changed, upsert), F.when(F.col("leaves"), removal))
    )
    aligned = _align_with_previous_upload(
        digests, upload_sequence, [*LINE_KEY, "digest"]
    )
    return aligned.filter(digest_changed | F.col("leaves")).select(
        "id", F.inline(events)
    )


def _join_event_lines(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each event to the cell values of its old and new lines.

    A Bloom filter drops almost all other lines before the shuffle.
    """
    lookup_keys = events.selectExpr(
        "upload_id AS step",
        "id",
        "stack(2, 'old', old_line, 'new', new_line) AS (side, line)",
    )
    lookup_keys = lookup_keys.filter("line IS NOT NULL").select(
        "step", "id", "side", "line.*"
    )
    line_cells = lines.select(*LINE_KEY, F.struct(*TRACKED_COLUMNS).alias("cells"))
    candidates = line_cells.filter(might_contain(lookup_keys, LINE_KEY)).dropDuplicates(
        list(LINE_KEY)
    )
    side_aggs = (
        F.expr(f"first(if(side = '{side}', cells, NULL), true) {side}")
        for side in diff.SIDES
    )
    return (
        candidates.join(lookup_keys, list(LINE_KEY))
        .groupBy("step", "id")
        .agg(*side_aggs)
        .selectExpr(
            "step AS upload_id",
            "id",
            *(f"{side} IS NOT NULL AS in_{side}" for side in diff.SIDES),
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in diff.SIDES
                for name in TRACKED_COLUMNS
            ),
        )
    )


def steps_after(
    history: DataFrame, last_processed_id: int | None, pending_ids: Sequence[int]
) -> DataFrame:
    """Compute :func:`steps` for ``pending_ids``, using upload ``last_processed_id`` as the baseline."""
    uploads = create_upload_log(
        history.sparkSession,
        pending_ids if last_processed_id is None else [last_processed_id, *pending_ids],
    )
    return filter_uploads_after(steps(history, uploads), last_processed_id)
