import json
import random

import pytest

from snapgraph import compare, load_registry, run_watchdog
from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.operators import diff, renumbering
from snapgraph.plans import inputs
from snapgraph.plans.changes import queries
from tests import brute_force
from tests.helpers import make_export, collect_dicts, read_table_rows, collect_tuples

RECORD = {
    "id": 1,
    "organizations": ["Reed Trust"],
    "status": ["Open"],
    "contact": "Varnel, Osko",
}


def read_written_documents(output_dir, name="diff"):
    part_files = sorted(max(output_dir.glob(f"{name}/v*")).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def test_writes_diff_document(spark, tmp_path):
    old_df = make_export(spark, RECORD, {"id": 2})
    new_df = make_export(spark, {"id": 4}, {**RECORD, "status": None}, {"id": 3})
    result = run_watchdog(spark, old_df, new_df, tmp_path / "deep" / "folder")
    [document] = read_written_documents(tmp_path / "deep" / "folder")
    [warning] = document.pop("warnings")
    expected_change = {"field": "Status of Partnership", "old": '["Open"]', "new": "[]"}
    assert document == {
        "diff_id": result.figures["diff_id"],
        "part_no": 0,
        "new_ids": [3, 4],
        "removed_ids": [2],
        "changed_rows": [{"id": 1, "changes": [expected_change]}],
    }
    assert (warning["kind"], warning["id"]) == ("orphan", 2)
    assert result.figures["headline"] == "+2 new, -1 removed, ~1 updated"
    assert result.exit_code == 0


def test_id_collision_fails_run_after_writing_diff(spark, tmp_path):
    renamed_df = make_export(spark, {**RECORD, "organizations": ["Dune Works"]})
    assert (
        run_watchdog(spark, make_export(spark, RECORD), renamed_df, tmp_path).exit_code
        == 2
    )
    message = read_written_documents(tmp_path)[0]["warnings"][0]["message"]
    assert all(
        part in message
        for part in ["ID 1", "organizations", "Reed Trust", "Dune Works"]
    )

    assert run_watchdog(spark, renamed_df, renamed_df, tmp_path).figures["is_empty"]
    empty_sections = {
        "new_ids": [],
        "removed_ids": [],
        "changed_rows": [],
        "warnings": [],
    }
    assert read_written_documents(tmp_path) == [
        {"diff_id": "0", "part_no": 0, **empty_sections}
    ]


@pytest.mark.parametrize("dropped", [["organizations"], TRACKED_COLUMNS])
def test_compares_only_shared_columns(spark, tmp_path, dropped):
    old_df = make_export(spark, RECORD, {"id": 2})
    new_df = make_export(spark, RECORD).drop(*dropped)
    result = run_watchdog(spark, old_df, new_df, tmp_path)
    assert collect_tuples(result.table) == [(2, "removed", [], "orphan")]
    assert result.figures["not_compared"] == list(dropped)


def test_rejects_export_without_id_column(spark):
    with pytest.raises(ValueError, match="compared by ID"):
        compare(make_export(spark, RECORD), make_export(spark, RECORD).drop("id"))


def test_self_diff_is_empty_and_reversed_diff_is_inverse(spark, odd_folder):
    old_df, new_df = inputs.read_export_pair(spark, odd_folder)
    assert diff.differences(compare(new_df, load_registry(new_df))).isEmpty()
    inverse = {"new": "removed", "removed": "new", "changed": "changed"}
    forward = collect_tuples(diff.differences(compare(old_df, new_df)).drop("warning"))
    backward = collect_tuples(diff.differences(compare(new_df, old_df)).drop("warning"))
    assert backward == [
        (record_id, inverse[change], cols) for record_id, change, cols in forward
    ]


def test_id_warnings_match_brute_force(spark, odd_folder):
    exports = [
        sorted(read_table_rows(odd_folder, table), key=lambda row: row["row_no"])
        for table in ("partnerships_prev", "partnerships")
    ]
    old_orgs, new_orgs = (
        {
            key: row["organizations"]
            for key, row in brute_force.deduplicate_by_id(rows).items()
        }
        for rows in exports
    )
    expected = {("orphan", key) for key in old_orgs.keys() - new_orgs.keys()}
    for key in old_orgs.keys() & new_orgs.keys():
        if brute_force.normalize_cell(old_orgs[key]) != brute_force.normalize_cell(
            new_orgs[key]
        ):
            expected.add(("collision", key))
    for rows in exports:
        ids = [brute_force.parse_id(row["id"]) for row in rows]
        expected |= {
            ("reuse", key) for key in ids if key is not None and ids.count(key) > 1
        }

    def get_org_names(orgs_by_id, key):
        return sorted(brute_force.items(orgs_by_id[key])) if key in orgs_by_id else None

    warnings = collect_tuples(queries.diff_id_warnings(spark, odd_folder))
    assert {kind for kind, _ in expected} == {"orphan", "collision", "reuse"}
    assert [row[:-1] for row in warnings] == [
        (
            kind,
            key,
            get_org_names(old_orgs, key),
            get_org_names(new_orgs, key),
            kind == "collision",
        )
        for kind, key in sorted(expected)
    ]
    assert all(f"ID {row[1]}" in row[-1] for row in warnings)


def test_triage_classifies_collisions(spark):
    cases = {
        "filled": ([], ["A"]),
        "cleared": (["A"], []),
        "respelled": (["Café  Nord", "B"], ["b", "CAFE-NORD"]),
        "extended": ("A", ["A", "B"]),
        "reduced": (["A", "B"], ["b"]),
        "mixed": (["A", "B"], ["B", "C"]),
        "replaced": (["A"], ["B"]),
    }
    old_df, new_df = (
        make_export(
            spark, *({"id": n, "organizations": cell} for n, cell in enumerate(cells))
        )
        for cells in zip(*cases.values(), strict=True)
    )
    triaged_df = diff.triage_collisions(compare(old_df, new_df))
    assert collect_tuples(triaged_df, "id", "verdict", "likely_reuse") == [
        (record_id, verdict, verdict == "replaced")
        for record_id, verdict in enumerate(cases)
    ]


def test_reassignments_select_best_match_among_many_candidates(spark):
    rng = random.Random(3)
    non_key_cols = [
        name for name in TRACKED_COLUMNS if name not in renumbering.MATCH_COLUMNS
    ]
    rows = [
        {"id": n, "organizations": rng.choice("AAAAAAAAABC")}
        | {c: rng.choice("xyz") for c in non_key_cols}
        for n in range(300)
    ]
    old_rows, new_rows = rows[::2], rows[1::2]
    matches_df = renumbering.find_reassignments(
        compare(make_export(spark, *old_rows), make_export(spark, *new_rows))
    )
    matches_by_id = {
        row.pop("removed_id"): tuple(row.values()) for row in collect_dicts(matches_df)
    }
    assert len(matches_by_id) == len(old_rows)
    for removed_row in old_rows:
        scores = [
            (sum(removed_row[c] == row[c] for c in non_key_cols) + 3, -row["id"])
            for row in new_rows
            if row["organizations"] == removed_row["organizations"]
        ]
        assert matches_by_id[removed_row["id"]] == (
            len(scores),
            -max(scores)[1],
            max(scores)[0],
        )
