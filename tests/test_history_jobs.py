"""Stateful jobs must produce the same tables whether runs are batched, interrupted or repeated."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from snapgraph import load_registry
from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.jobs import archive, merge, publish
from snapgraph.jobs.versions import update_versions
from snapgraph.operators import history, timeline
from snapgraph.plans import inputs
from snapgraph.sources.batch_table import BatchTable
from snapgraph.sources.sinks import read_by_upload, read_result
from snapgraph.sources.tables import SCHEMAS
from tests.helpers import make_export, make_df, collect_tuples
from tests.odd_tables import EMPTY_UPLOAD, UPLOAD_IDS


@pytest.fixture
def lines(spark, odd_folder):
    return inputs.history(spark, odd_folder)[0]


@pytest.fixture
def uploads(spark, odd_folder):
    return inputs.history(spark, odd_folder)[1]


def filter_up_to_upload(df, upload_id):
    return df.filter(F.col("upload_id") <= upload_id)


def filter_to_upload(df, upload_id):
    return df.filter(F.col("upload_id") == upload_id)


def test_changes_across_many_uploads_match_brute_force(spark):
    rng = random.Random(4)
    upload_ids = sorted(rng.sample(range(500), 40))
    snapshots = [
        {n: rng.choice("AB") for n in rng.sample(range(9), rng.randrange(9))}
        for _ in upload_ids
    ]
    expected = [
        (
            upload_id,
            n,
            "new" if n not in old else "removed" if n not in new else "changed",
        )
        for upload_id, old, new in zip(
            upload_ids, [{}, *snapshots], snapshots, strict=False
        )
        for n in sorted(old | new)
        if old.get(n) != new.get(n)
    ]
    rows = [
        {"upload_id": upload_id, "row_no": n, "id": str(n), "status": status}
        for upload_id, snapshot in zip(upload_ids, snapshots, strict=True)
        for n, status in snapshot.items()
    ]
    lines = make_df(spark, rows, SCHEMAS["partnership_history"])
    changes_df = timeline.steps(lines, timeline.create_upload_log(spark, upload_ids))
    assert collect_tuples(changes_df, "upload_id", "id", "change") == expected


def test_incremental_version_updates_match_full_load(tmp_path, lines, uploads):
    expected = collect_tuples(update_versions(lines, uploads, tmp_path / "whole").table)
    for upload_id in UPLOAD_IDS[:4]:
        update_versions(
            filter_to_upload(lines, upload_id),
            filter_to_upload(uploads, upload_id),
            tmp_path,
        )
    update_versions(lines, filter_up_to_upload(uploads, EMPTY_UPLOAD), tmp_path)
    assert collect_tuples(update_versions(lines, uploads, tmp_path).table) == expected
    rerun = update_versions(lines, uploads, tmp_path)
    assert (rerun.figures, collect_tuples(rerun.table)) == ({"n_uploads": 0}, expected)


def test_publish_resumes_after_interruption(
    spark, tmp_path, lines, uploads, monkeypatch
):
    full_dir = tmp_path / "whole"
    incremental_dir = tmp_path / "split"
    expected = publish.publish_uploads(lines, uploads, full_dir)
    publish.publish_uploads(lines, uploads, incremental_dir, max_uploads=2)
    original_update = BatchTable.update

    def fail_on_run_log_update(table, *args):
        if table.path.endswith("run_log"):
            raise InterruptedError
        original_update(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "update", fail_on_run_log_update)
        publish.publish_uploads(lines, uploads, incremental_dir, max_uploads=4)

    resumed = publish.publish_uploads(lines, uploads, incremental_dir)
    assert collect_tuples(resumed.table) == collect_tuples(expected.table)
    assert (
        publish.publish_uploads(lines, uploads, incremental_dir).figures["n_uploads"]
        == 0
    )
    diffs = [
        collect_tuples(read_by_upload(spark, output, "diffs"))
        for output in (full_dir, incremental_dir)
    ]
    assert diffs[0] == diffs[1]
    changelog_df = publish.changelog_table(spark, incremental_dir).read()
    with_issue_df = expected.table.filter("has_issue")
    assert collect_tuples(changelog_df, "upload_id") == collect_tuples(
        with_issue_df, "upload_id"
    )


def test_blocked_upload_is_diffed_but_not_published(spark, tmp_path, lines, uploads):
    first_id, second_id = UPLOAD_IDS[:2]
    run_log_df = publish.publish_uploads(
        lines, filter_up_to_upload(uploads, second_id), tmp_path
    ).table
    assert collect_tuples(run_log_df, "upload_id", "outcome") == [
        (first_id, "published"),
        (second_id, "blocked"),
    ]
    assert read_by_upload(spark, tmp_path, "diffs", only=[second_id]).count() > 0
    published_df = publish.published_registry_table(spark, tmp_path).read()
    assert collect_tuples(published_df) == collect_tuples(
        load_registry(filter_to_upload(lines, first_id).distinct())
    )


def test_archive_does_not_rewrite_earlier_uploads(spark, tmp_path, lines, uploads):
    cutoff_id = UPLOAD_IDS[2]
    archive.archive_uploads(lines, filter_up_to_upload(uploads, cutoff_id), tmp_path)
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("lines/*/*/part-*")
    }
    archive.archive_uploads(
        lines, uploads.filter(F.col("upload_id") > cutoff_id), tmp_path
    )
    assert mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )

    latest_df = load_registry(filter_to_upload(lines, UPLOAD_IDS[-1]).distinct()).drop(
        "upload_id"
    )
    assert collect_tuples(archive.read_upload(spark, tmp_path)) == collect_tuples(
        latest_df
    )
    archived = archive.read_history(spark, tmp_path), archive.read_uploads(
        spark, tmp_path
    )
    assert collect_tuples(archived[1].drop("has_lines")) == collect_tuples(uploads)
    feed_df = history.change_feed(lines, uploads)
    assert collect_tuples(history.change_feed(*archived)) == collect_tuples(feed_df)
    with pytest.raises(LookupError):
        archive.read_upload(spark, tmp_path, upload_id=123)


@pytest.mark.parametrize("n_lines", [2, 0])
def test_rearchiving_overwrites_upload(spark, tmp_path, lines, uploads, n_lines):
    upload_df = filter_to_upload(uploads, UPLOAD_IDS[0])
    archive.archive_uploads(lines, upload_df, tmp_path)
    result = archive.archive_uploads(
        lines.filter(F.col("row_no") < 3 * n_lines), upload_df, tmp_path
    )
    assert collect_tuples(result.table, "n_lines") == [(n_lines,)]


def test_merge_export_upserts_deletes_and_quarantines(spark, tmp_path):
    first_export = make_export(
        spark, {"id": 1, "status": ["A", "B"]}, {"id": 2, "status": "A"}, {"id": 3}
    )
    second_export = make_export(
        spark,
        {"id": 1, "status": ["B", "A"]},
        {"id": 2, "status": ["A"]},
        {"id": 4},
        {"id": 4},
        {},
    )
    merge.start_registry(spark, first_export, tmp_path)
    for expected_count in (1, 0):
        result = merge.merge_export(spark, second_export, tmp_path)
        counts = dict.fromkeys(["n_inserted", "n_updated", "n_deleted"], expected_count)
        assert result.figures == counts | {"n_quarantined": 2}
        assert collect_tuples(result.table, "id", "action", "status") == [
            (1, "kept", ["A", "B"]),
            (2, "updated", ["A"]),
            (3, "deleted", []),
            (4, "inserted", []),
        ]
    quarantined_df = read_result(spark, tmp_path, "quarantined_rows")
    assert collect_tuples(quarantined_df, "row_no", "reason") == [
        (4, "repeated"),
        (5, "missing"),
    ]
    actions = dict(
        collect_tuples(
            merge.merge_export(spark, first_export, tmp_path).table, "id", "action"
        )
    )
    assert actions == {1: "kept", 2: "updated", 3: "inserted", 4: "deleted"}


def test_as_of_timestamp_is_inclusive_and_supports_time_zones(lines, uploads):
    earliest = uploads.agg(F.min("uploaded_at")).first()[0]
    earliest_with_tz = (earliest + timedelta(hours=2)).replace(
        tzinfo=timezone(timedelta(hours=2))
    )
    assert not history.as_of(lines, uploads, earliest_with_tz).isEmpty()
    assert history.as_of(
        lines, uploads, earliest_with_tz - timedelta(seconds=1)
    ).isEmpty()
    latest_df = history.as_of(lines, uploads, datetime(2100, 1, 1))
    assert set(collect_tuples(latest_df, "upload_id")) == {(UPLOAD_IDS[-1],)}


def test_change_feed_shuffles_only_changed_rows(
    spark, tmp_path, like_a_cluster, task_metrics
):
    payload_expr = "concat_ws('', transform(sequence(1, 8), n -> sha2(concat(row_no, '/', n), 256)))"
    column_exprs = {name: "string(NULL)" for name in TRACKED_COLUMNS}
    column_exprs |= {
        "programs": payload_expr,
        "status": "if(row_no % 100 = upload_id, 'Closed', 'Open')",
    }
    spark.range(20_000).selectExpr(
        "id DIV 2000 AS upload_id", "id % 2000 AS row_no"
    ).selectExpr(
        "*",
        "string(row_no) AS id",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    ).write.parquet(
        str(tmp_path / "lines")
    )
    lines = spark.read.parquet(str(tmp_path / "lines"))

    with task_metrics() as tasks:
        feed_df = history.change_feed(
            lines, timeline.create_upload_log(spark, range(10))
        )
        counts = collect_tuples(feed_df.groupBy("change", "new_value").count())
    assert counts == [
        ("changed", "Closed", 180),
        ("changed", "Open", 180),
        ("new", None, 2000),
    ]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 20_000 * 8 * 64 / 3


def test_detects_change_when_text_moves_between_columns(spark):
    cells = [("A", None), (None, "A"), ("A 1", "B"), ("A", "1 B"), ("A ", "1 B")]
    rows = [
        {
            "upload_id": n,
            "row_no": 9 - n,
            "id": "1",
            "status": status,
            "investments": investments,
        }
        for n, (status, investments) in enumerate(cells)
    ]
    lines = make_df(spark, rows + rows, SCHEMAS["partnership_history"])
    changes_df = timeline.steps(
        lines, timeline.create_upload_log(spark, range(6)), whole_records=True
    )
    assert collect_tuples(
        changes_df, "upload_id", "change", "old_status", "new_status"
    ) == [
        (0, "new", None, "A"),
        (1, "changed", "A", None),
        (2, "changed", None, "A 1"),
        (3, "changed", "A 1", "A"),
        (5, "removed", "A ", None),
    ]
