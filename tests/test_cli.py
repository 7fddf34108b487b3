import json

import pytest

from snapgraph import read_result
from snapgraph.cli import main
from tests.helpers import collect_tuples

HEADER = "ID,Partnership Organization Name,Unit,Main Point of Contact,Science and Technology Fields\n"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON output."""

    def run_command(*args):
        exit_code = main(["--header", "division=Unit", *map(str, args)])
        stdout = capsys.readouterr().out
        return exit_code, json.loads(stdout) if stdout else None

    return run_command


def test_end_to_end_from_upload_to_report_and_changelog(spark, run, tmp_path):
    old, new, taxonomy, out = (
        tmp_path / name for name in ("old.csv", "new.csv", "tax.csv", "out")
    )
    old.write_text(HEADER + "1,Reed Trust,North,Osko,['Silt']\n")
    new.write_text(
        HEADER + "1,Reed Trust,North,Osko,['Silt']\n2,Dune Works,North,Olma,['Fog']\n"
    )
    taxonomy.write_text("category,field\nWater,Silt\nWater,Tides\n")

    exit_code, summary = run("diff", old, new, out)
    assert (exit_code, summary["headline"]) == (0, "+1 new")
    assert run("load", new, out) == (0, {"n_rows": 2, "n_columns": 5})
    source = f"parquet:{out}/registry"
    exit_code, summary = run(
        "report", source, out, "--taxonomy", taxonomy, "--diff", out / "diff"
    )
    assert (exit_code, summary["notes"]) == (0, {})
    coverage = read_result(spark, out, "coverage")
    assert collect_tuples(coverage, "field", "is_gap") == [
        ("Silt", False),
        ("Tides", True),
    ]
    assert run("issue", out / "diff", "9f04e6d", out)[0] == 0
    assert run("rollup", source, "division,science_fields", out)[1]["n_rows"] == 4
    assert run("neighbors", "division", "North", source, out) == (0, {"n_rows": 6})
    assert len(run("charts", source, taxonomy, out)[1]["paths"]) == 6


def test_exit_code_two_is_reserved_for_id_collisions(run, tmp_path):
    old = tmp_path / "old.csv"
    new = tmp_path / "new.csv"
    old.write_text(HEADER + "1,Reed Trust\n")
    new.write_text(HEADER + "1,Dune Works\n")
    assert run("diff", old, new, tmp_path)[0] == 2
    assert run("diff", old, tmp_path / "absent.csv", tmp_path)[0] == 1
    with pytest.raises(SystemExit) as usage_error:
        run("diff", old)
    assert usage_error.value.code == 1


def test_snapshot_and_edge_index_commands(run, tmp_path):
    old = tmp_path / "old.csv"
    new = tmp_path / "new.csv"
    store = tmp_path / "store"
    old.write_text(HEADER + "1,['Reed Trust'],North\n")
    new.write_text(HEADER + "1,\"['Reed Trust',]\",South\n")
    for export in (old, new):
        result = run(
            "--python-lists", "snapshot", export, store, export.stem, "--buckets", 2
        )
        assert result == (0, {"n_records": 1, "n_buckets": 2})
    exit_code, summary = run("diff-snapshots", store, "old", "new", tmp_path)
    assert (exit_code, summary["headline"]) == (0, "~1 updated")
    assert run("index", old, store)[1]["n_ends"] == 2
    assert run("look-up", "org", "Reed Trust", store, tmp_path) == (0, {"n_rows": 1})
