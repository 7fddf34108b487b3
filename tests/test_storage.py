from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapgraph.jobs.outcome import run_concurrently
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable, merge_latest_by_key
from snapgraph.sources.scratch import materialize, on_demand, release, get_shared_folder
from snapgraph.sources.sinks import read_result, write_table_with_metrics, write_table
from snapgraph.sources.upload_table import UploadTable
from tests.helpers import make_df, collect_tuples


def pairs(spark, *rows):
    return make_df(spark, rows, "key int, value string")


def test_upsert_keeps_latest_value_across_compactions(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), merge_latest_by_key(["key"]), compact_after=3
    )
    expected = {}
    for i in range(11):
        expected[i % 4] = str(i)
        table.update(pairs(spark, (i % 4, str(i))))
    assert dict(collect_tuples(table.read())) == expected
    assert len(table.read().inputFiles()) <= 3


def test_batch_replay_is_idempotent_after_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), compact_after=2)
    for batch_no in (0, 1, 1, 2, 2, 3):
        table.update(pairs(spark, (batch_no, "x")), batch_no=batch_no)
    assert collect_tuples(table.read(), "key") == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize("write", [BatchTable.update, BatchTable.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = BatchTable(spark, str(tmp_path), merge_latest_by_key(["key"]))
    table.replace(pairs(spark, (1, "old")))
    failing_col = (
        F.when(F.col("id") == 3, F.raise_error("stopped"))
        .otherwise("half")
        .alias("value")
    )
    with pytest.raises(PySparkException, match="stopped"):
        write(
            table,
            spark.range(4, numPartitions=4).select(F.lit(1).alias("key"), failing_col),
        )
    assert collect_tuples(table.read()) == [(1, "old")]
    write(table, pairs(spark, (1, "new")))
    assert collect_tuples(table.read()) == [(1, "new")]


def test_batches_commit_when_success_markers_are_disabled(spark, tmp_path, configure):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    table = BatchTable(spark, str(tmp_path))
    table.update(pairs(spark, (1, "x")))
    assert collect_tuples(table.read()) == [(1, "x")]


def test_reading_missing_table_raises(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "absent"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_preserves_previous_version_used_as_input(spark, tmp_path):
    output_dir = tmp_path / "two words"
    original_df = write_table(
        pairs(spark, (1, "dropped"), (2, "kept")), output_dir, "table"
    )
    write_table(original_df.filter("key > 1"), output_dir, "table")
    assert collect_tuples(read_result(spark, output_dir, "table")) == [(2, "kept")]
    assert collect_tuples(original_df) == [(1, "dropped"), (2, "kept")]


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_shared_folder_precedence_is_independent_of_master(master):
    def resolve_folder(conf, checkpoint_dir=None):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: checkpoint_dir
        )
        conf = {"spark.sql.warehouse.dir": "hdfs:/warehouse", **conf}
        return get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context))

    assert (
        resolve_folder({"spark.checkpoint.dir": "hdfs:/set"}, "hdfs:/context")
        == "hdfs:/set"
    )
    assert resolve_folder({}, "hdfs:/context") == "hdfs:/context"
    assert resolve_folder({}) == "hdfs:/warehouse"


def test_local_warehouse_is_rejected_on_cluster():
    def resolve_folder(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
        return get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context))

    assert resolve_folder("local[2]") == "file:/home/spark-warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_folder("yarn")


def test_update_file_listing_does_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    listing_counts, original_glob = [], files.glob

    def counting_glob(session, pattern):
        listing_counts[-1] += len(paths := original_glob(session, pattern))
        return paths

    monkeypatch.setattr(files, "glob", counting_glob)
    table = BatchTable(
        spark, str(tmp_path), merge_latest_by_key(["key"]), compact_after=3
    )
    for batch_no in range(16):
        listing_counts.append(0)
        table.update(pairs(spark, (1, str(batch_no))), batch_no)
    assert listing_counts[13:] == listing_counts[4:7]
    assert collect_tuples(table.read(15)) == collect_tuples(table.read()) == [(1, "15")]


@pytest.mark.parametrize(("replaces", "kept"), [(False, ["a", "c"]), (True, ["c"])])
def test_upload_batch_writes_are_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, replaces, kept
):
    def write_batch(batch_no, *rows):
        table.write(make_df(spark, rows, "upload_id bigint, value string"), batch_no)

    def fail_on_success_marker(session, path):
        if path.endswith("_SUCCESS"):
            raise InterruptedError
        original_touch(session, path)

    table = UploadTable(spark, str(tmp_path), replaces)
    original_touch = files.touch
    assert table.read() is None
    write_batch(9, (1, "a"), (2, "other"))
    write_batch(10, (1, "b"))
    write_batch(10, (1, "c"))
    monkeypatch.setattr(files, "touch", fail_on_success_marker)
    with pytest.raises(InterruptedError):
        write_batch(11, (1, "unfinished"))
    assert collect_tuples(table.read(only=[1, 3])) == [(1, value) for value in kept]
    assert collect_tuples(table.read(before=10)) == [(1, "a"), (2, "other")]


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_metrics_are_collected_during_write(spark, tmp_path, task_metrics, n_rows):
    input_df = write_table(spark.range(n_rows), tmp_path, "input")
    with task_metrics() as tasks:
        _, metrics = write_table_with_metrics(
            input_df, tmp_path, "copy", n_odd=F.count_if(F.col("id") % 2 == 1)
        )
    assert metrics == {"n_rows": n_rows, "n_odd": n_rows / 2}
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) == n_rows


def test_release_deletes_only_materialized_files(spark, tmp_path):
    result_df = write_table(pairs(spark, (1, "result")), tmp_path, "table")
    first_df = materialize(result_df)
    second_df, (first_file,) = materialize(first_df), first_df.inputFiles()
    release(result_df, first_df, second_df.select("key"))
    assert not files.exists(spark, first_file)
    assert collect_tuples(result_df) == collect_tuples(second_df) == [(1, "result")]


def test_on_demand_table_is_built_once_across_threads_and_released(spark):
    builds = []

    def build():
        builds.append(spark.range(3))
        return builds[-1]

    with on_demand(build) as get_df:
        assert not builds
        assert run_concurrently(spark, lambda _: get_df().count(), range(4)) == [3] * 4
        data_file = get_df().inputFiles()[0]
        assert files.exists(spark, data_file)
    assert len(builds) == 1 and not files.exists(spark, data_file)
