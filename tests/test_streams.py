"""A stream must give the same table whatever the arrival order, batches, repeats and restarts."""

import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from snapgraph.operators import timeline
from snapgraph.plans import inputs
from snapgraph.plans.streams import queries
from snapgraph.sources import files
from snapgraph.sources.tables import read_stream
from snapgraph.sources.upload_table import UploadTable
from snapgraph.streaming import changelog, lines, runner, upload_diff, uploaded_files
from snapgraph.streaming.deliveries import DeliveryLog, deduplicate_stream
from tests import brute_force
from tests.helpers import (
    make_df,
    get_physical_plan,
    read_table_rows,
    make_taxonomy,
    collect_tuples,
)
from tests.odd_tables import UPLOAD_IDS

HISTORY = "partnership_history"


def make_reader(table):
    return lambda spark, store, folder: table(spark, store).read()


STREAMS = {
    queries.stream_registry_state: (
        HISTORY,
        lines.track_registry_state,
        make_reader(lines.registry_state),
    ),
    queries.stream_partner_edges: (
        HISTORY,
        lines.track_partner_edges,
        make_reader(lines.partner_edges),
    ),
    queries.stream_edit_activity: (
        HISTORY,
        lines.track_edit_activity,
        make_reader(lines.edit_activity),
    ),
    queries.stream_coverage_counts: (
        HISTORY,
        lines.track_coverage,
        lambda spark, store, folder: lines.read_coverage_counts(
            store, inputs.taxonomy(spark, folder)
        ),
    ),
    queries.stream_changelog_labels: (
        "diff_documents",
        changelog.track_labels,
        make_reader(changelog.label_counts),
    ),
    queries.stream_csv_ingest: (
        "upload_files",
        uploaded_files.track_latest_exports,
        lambda spark, store, folder: uploaded_files.latest_exports(spark, store),
    ),
}


@pytest.fixture
def crash(monkeypatch):
    """Run a stream that stops after writing a batch but before saving its progress."""
    start = runner.start

    def crashing_start(name, stream, store, apply_batch, interval=None):
        def apply_and_crash(batch, batch_no):
            apply_batch(batch, batch_no)
            raise InterruptedError("stopped on purpose")

        return start(name, stream, store, apply_and_crash, interval)

    def run(start_job):
        with monkeypatch.context() as patch:
            patch.setattr(runner, "start", crashing_start)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_job().awaitTermination()

    return run


def write_stream_file(folder, table):
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_any_arrival_gives_the_same_table(spark, tmp_path, odd_folder, crash, query):
    name, track, read = STREAMS[query]
    table = pq.read_table(f"{odd_folder}/{name}.parquet")
    order = random.Random(1).sample(range(len(table)), len(table))
    inbox = tmp_path / "inbox"
    store = tmp_path / "store"

    def start():
        return track(read_stream(spark, inbox, name, files_per_batch=1), store)

    write_stream_file(inbox, table.take(order[0::3]))
    start().awaitTermination()
    write_stream_file(inbox, table.take(order[1::3]))
    crash(start)
    write_stream_file(inbox, table.take(order[2::3] + order[::4]))
    write_stream_file(inbox, table.slice(0, 0))
    start().awaitTermination()
    expected = collect_tuples(query(spark, odd_folder))
    assert expected and collect_tuples(read(spark, store, odd_folder)) == expected


def test_copies_of_a_hot_key_do_not_meet_in_one_task(
    spark, tmp_path, configure, task_metrics
):
    configure({"spark.sql.files.minPartitionNum": "8"})
    keys = spark.range(12_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, id, -1) AS key"
    )
    keys.write.parquet(str(tmp_path / "inbox"))
    stream = spark.readStream.schema(keys.schema).parquet(str(tmp_path / "inbox"))
    found = []

    def note(batch, batch_no):
        found.extend(collect_tuples(batch))

    with task_metrics() as tasks:
        runner.start(
            "keys", deduplicate_stream(stream, ["key"]), tmp_path, note
        ).awaitTermination()
    assert found == collect_tuples(keys.distinct())
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 9000
    )


def test_upload_diffs_do_not_depend_on_how_uploads_arrive(
    spark, tmp_path, odd_folder, crash
):
    history, uploads = (
        pq.read_table(f"{odd_folder}/{t}.parquet") for t in (HISTORY, "uploads")
    )

    def start():
        streams = (
            read_stream(spark, tmp_path / name, name) for name in (HISTORY, "uploads")
        )
        return upload_diff.track_upload_diffs(*streams, tmp_path / "store")

    # Some lines come long before their upload is complete, and are delivered again with it.
    write_stream_file(tmp_path / HISTORY, history.slice(0, 100))
    for ids in (UPLOAD_IDS[:1], UPLOAD_IDS[1:4], UPLOAD_IDS[4:6], UPLOAD_IDS[5:]):
        write_stream_file(
            tmp_path / HISTORY, history.filter(pc.field("upload_id").isin(ids))
        )
        write_stream_file(
            tmp_path / "uploads", uploads.filter(pc.field("upload_id").isin(ids))
        )
        if len(ids) == 2:
            crash(start)
        start().awaitTermination()
    changes = upload_diff.upload_changes(spark, tmp_path / "store")
    assert collect_tuples(changes) == collect_tuples(
        queries.stream_upload_diff(spark, odd_folder)
    )


def test_late_lines_and_late_uploads_amend_the_stored_diffs(
    spark, tmp_path, odd_folder, crash
):
    history, uploads = (
        pq.read_table(f"{odd_folder}/{t}.parquet") for t in (HISTORY, "uploads")
    )
    is_late = pc.field("row_no") < 20
    is_held_up = pc.field("upload_id") == UPLOAD_IDS[2]

    def start():
        streams = (
            read_stream(spark, tmp_path / name, name) for name in (HISTORY, "uploads")
        )
        return upload_diff.track_upload_diffs(*streams, tmp_path / "store")

    def stored():
        start().awaitTermination()
        return collect_tuples(
            upload_diff.upload_changes(spark, tmp_path / "store").drop("collision")
        )

    def batch_diff(condition):
        lines, log = inputs.history(spark, odd_folder)
        steps = timeline.steps(lines, log.filter(condition))
        return collect_tuples(steps, "upload_id", "id", "change", "changed_columns")

    write_stream_file(tmp_path / HISTORY, history.filter(~is_late))
    write_stream_file(tmp_path / "uploads", uploads.filter(~is_held_up))
    incomplete = stored()
    write_stream_file(tmp_path / HISTORY, history.filter(is_late))
    crash(start)
    assert incomplete != stored() == batch_diff(f"upload_id <> {UPLOAD_IDS[2]}")
    write_stream_file(
        tmp_path / "uploads",
        uploads.filter(pc.field("upload_id").isin(UPLOAD_IDS[2::4])),
    )
    assert stored() == batch_diff("true")


def test_a_delivered_key_is_written_once_however_long_the_stream(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = tmp_path / "store"
    for number in range(34):
        again_and_new = {
            "upload_id": [0, number],
            "row_no": [1, 1],
            "science_fields": 2 * ["Silt"],
        }
        write_stream_file(inbox, pa.table(again_and_new))
    arriving = read_stream(spark, inbox, HISTORY, files_per_batch=1)
    lines.track_coverage(arriving, store).awaitTermination()
    written = [pq.read_table(file) for file in store.glob("*_delivered/**/*.parquet")]
    assert sorted(key for part in written for key in part["upload_id"].to_pylist()) == [
        *range(34)
    ]
    counts = lines.read_coverage_counts(store, make_taxonomy(spark))
    assert collect_tuples(counts, "upload_id", "n_mentions") == [
        (number, 1) for number in range(34)
    ]


@pytest.mark.parametrize(
    ("max_broadcast", "join"), [(99, "BroadcastHash"), (1, "SortMerge")]
)
def test_bitmaps_tell_every_row_number_apart(spark, tmp_path, max_broadcast, join):
    edges = (0, 8, 32768, -32768, 2**40, 2**63 - 4, 4 - 2**63)
    keys = [
        (upload, edge + step)
        for upload in (-1, 5)
        for edge in edges
        for step in range(-4, 4)
    ]
    deliveries = DeliveryLog(UploadTable(spark, str(tmp_path)), max_broadcast)
    seen = set()
    for batch_no in range(4):
        arriving = random.Random(batch_no).choices(keys, k=70)
        batch = make_df(spark, arriving, "upload_id bigint, row_no bigint")
        for _attempt in range(2):
            fresh = deliveries.unseen(batch, batch_no)
            assert collect_tuples(fresh) == sorted(set(arriving) - seen)
            deliveries.record(fresh, batch_no)
        seen |= set(arriving)
    assert join in get_physical_plan(fresh)


def test_a_batch_lists_no_folder_of_uploads_that_it_does_not_need(
    spark, tmp_path, monkeypatch
):
    listed, glob = [], files.glob

    def noting_glob(session, pattern):
        listed.extend(found := glob(session, pattern))
        return found

    monkeypatch.setattr(files, "glob", noting_glob)
    for upload_id in (1, 2, 3, 4, 4):
        listed.clear()
        line = pa.table({"upload_id": [upload_id], "row_no": [1], "id": ["7"]})
        write_stream_file(tmp_path / HISTORY, line)
        write_stream_file(tmp_path / "uploads", line.select(["upload_id"]))
        streams = [
            read_stream(spark, tmp_path / name, name) for name in (HISTORY, "uploads")
        ]
        upload_diff.track_upload_diffs(*streams, tmp_path / "store").awaitTermination()
        lines.track_coverage(streams[0], tmp_path / "store").awaitTermination()
    assert set(re.findall(r"(\w+)/rows/upload=(\d+)", " ".join(listed))) == {
        ("inbox", "3"),
        ("inbox", "4"),
        ("field_counts_delivered", "4"),
    }


def test_lines_without_a_valid_id_are_quarantined(spark, tmp_path, odd_folder):
    arriving = read_stream(spark, f"{odd_folder}/{HISTORY}.parquet", HISTORY)
    query = lines.track_registry_state(arriving, tmp_path, interval="1 second")
    query.processAllAvailable()
    query.stop()
    expected = {
        (row["upload_id"], row["row_no"])
        for row in read_table_rows(odd_folder, HISTORY)
        if brute_force.parse_id(row["id"]) is None
    }
    quarantine = lines.quarantined_lines(spark, tmp_path).read()
    assert collect_tuples(quarantine, "upload_id", "row_no") == sorted(expected)
