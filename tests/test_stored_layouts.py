"""Test that the edge index and bucketed snapshots match a full scan with less I/O or shuffling."""

import re

import pytest

from snapgraph import compare
from snapgraph.jobs.edge_index import build_edge_index, look_up_neighborhoods
from snapgraph.jobs.snapshots import compare_snapshots, read_snapshot, store_snapshot
from snapgraph.jobs.watchdog import run_watchdog, write_diff
from snapgraph.operators.neighborhood import (
    INPUT_COLUMNS,
    directed_edges,
    neighborhoods,
)
from snapgraph.plans import inputs
from tests.helpers import make_export, get_physical_plan, make_registry, collect_tuples


@pytest.fixture
def registry(spark, odd_folder):
    return inputs.registry(spark, odd_folder, INPUT_COLUMNS)


def test_index_lookup_matches_registry_scan_for_all_nodes(spark, tmp_path, registry):
    result = build_edge_index(registry, tmp_path, ends_per_bucket=10)
    assert result.figures["n_buckets"] >= result.figures["n_ends"] / 10 > 16
    nodes = directed_edges(registry).select("node_type", "name")
    expected = collect_tuples(neighborhoods(registry, nodes))
    assert {row[4] for row in expected} == {1, 2}
    assert collect_tuples(look_up_neighborhoods(spark, tmp_path, nodes)) == expected


def test_lookup_prunes_to_single_bucket(spark, tmp_path, registry):
    build_edge_index(registry, tmp_path)
    node = collect_tuples(
        directed_edges(registry).filter("node_type = 'org'"), "node_type", "name"
    )[0]
    actual_df = look_up_neighborhoods(spark, tmp_path, [node])
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+ = \d+", get_physical_plan(actual_df)
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(node_hash",
        get_physical_plan(actual_df),
    )
    assert len(set(re.findall(r"bucket=\d+", " ".join(actual_df.inputFiles())))) == 1
    assert (
        collect_tuples(actual_df)
        == collect_tuples(neighborhoods(registry, [node]))
        != []
    )


def test_rebuild_replaces_index_even_with_empty_input(spark, tmp_path):
    nodes = [("division", "North"), ("org", "North"), ("org", None)]
    build_edge_index(
        make_registry(spark, {"division": "North", "organizations": ["A"]}), tmp_path
    )
    actual_df = look_up_neighborhoods(spark, tmp_path, nodes)
    assert collect_tuples(actual_df) == [("division", "North", "org", "A", 1, 1)]
    build_edge_index(make_registry(spark), tmp_path)
    assert collect_tuples(look_up_neighborhoods(spark, tmp_path, nodes)) == []


def test_stored_snapshots_are_compared_without_shuffle(
    spark, tmp_path, odd_folder, like_a_cluster
):
    exports = inputs.read_export_pair(spark, odd_folder)
    store = tmp_path / "it's stored"
    for name, export in zip(["May", "June"], exports, strict=True):
        store_snapshot(spark, export, store, name, n_buckets=4)
    # Simulate a new session, whose catalog has no entries for the snapshots.
    for table in spark.catalog.listTables(pattern="snapgraph_snapshot_*"):
        spark.sql(f"DROP TABLE {table.name}")

    diff_df = compare_snapshots(spark, store, "May", "June")
    assert collect_tuples(diff_df) == collect_tuples(compare(*exports))
    assert "Exchange" not in get_physical_plan(
        diff_df
    ) and "Bucketed: true" in get_physical_plan(diff_df)
    watchdog_result = run_watchdog(spark, *exports, tmp_path)
    assert write_diff(diff_df, tmp_path).figures == watchdog_result.figures


def test_snapshots_support_different_bucket_counts_schemas_and_empty_input(
    spark, tmp_path
):
    old_df = make_export(
        spark, {"id": 1, "status": "A", "division": "N"}, {"id": 1}, {"id": 2}, {}
    )
    new_df = make_export(spark, {"id": 1, "status": "B"}).drop("division")
    assert store_snapshot(spark, old_df, tmp_path, "old", 3).figures["n_records"] == 2
    store_snapshot(spark, new_df, tmp_path, "new", 2)
    diff_df = compare_snapshots(spark, tmp_path, "old", "new")
    assert collect_tuples(diff_df, "id", "changed_columns") == [
        (1, ["status"]),
        (2, []),
    ]
    assert (
        store_snapshot(spark, make_export(spark), tmp_path, "new", 3).figures[
            "n_records"
        ]
        == 0
    )
    diff_df = compare_snapshots(spark, tmp_path, "old", "new")
    assert collect_tuples(diff_df, "id", "change") == [(1, "removed"), (2, "removed")]
    with pytest.raises(FileNotFoundError, match="no snapshot 'other'"):
        read_snapshot(spark, tmp_path, "other")
