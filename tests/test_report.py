import csv
import json
from decimal import Decimal

import pytest

from snapgraph import (
    build_report,
    enrich,
    load_registry,
    read_report,
    roll_up,
    run_watchdog,
)
from snapgraph.jobs.charts import export_chart_data, export_rollup
from snapgraph.operators import partner_network
from snapgraph.operators.hierarchy import explode_leaf_rows
from snapgraph.plans.registry.queries import rollup_numeric_measure
from snapgraph.sources.sinks import read_result, write_csv
from snapgraph.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.helpers import (
    make_export,
    make_df,
    make_registry,
    make_taxonomy,
    collect_tuples,
)

ROWS = [
    {
        "id": 1,
        "division": "North",
        "contact": "Varnel, Osko",
        "organizations": ["Reed Trust", "North"],
        "organization_types": ["NGO", "Tribe"],
        "science_fields": ["Silt", "Fog"],
    },
    {
        "id": 2,
        "division": "South",
        "organizations": "Reed Trust",
        "science_fields": "Silt",
    },
]


@pytest.fixture
def taxonomy(spark):
    return make_taxonomy(spark, ("Water", "Silt"), ("Sky", "Fog"), ("Water", "Tides"))


def figures(result):
    return {
        name: metrics
        for name, *metrics in collect_tuples(result.table, "result", "n_rows", "total")
    }


def test_builds_report_from_stored_diff(spark, tmp_path, taxonomy):
    export = make_export(spark, *ROWS)
    run_watchdog(
        spark, make_export(spark, {**ROWS[0], "organizations": []}), export, tmp_path
    )
    result = build_report(
        spark, export, tmp_path, taxonomy=taxonomy, diff_path=tmp_path / "diff"
    )
    assert figures(result) == {
        "coverage": [3, 3],
        "partner_edges": [3, 5],
        "partner_nodes": [4, 10],
        "staff_edges": [3, None],
        "staff_nodes": [4, None],
        "changes": [2, 1],
    }
    assert result.figures["notes"] == {}
    assert {row[0] for row in collect_tuples(result.table, "made_at")} == {
        result.figures["made_at"]
    }


def test_missing_inputs_are_reported_and_stale_results_are_not_read(
    spark, tmp_path, taxonomy
):
    export = make_export(spark, *ROWS)
    build_report(spark, export, tmp_path, taxonomy=taxonomy, previous=export)
    result = build_report(
        spark, load_registry(export), tmp_path, taxonomy=tmp_path / "gone.csv"
    )
    notes = result.figures["notes"]
    assert set(notes) == {"coverage", "staff_edges", "staff_nodes", "changes"}
    assert "gone.csv" in notes["coverage"]
    assert figures(result)["partner_edges"] == [3, 5]
    assert (
        result.exit_code == 0
        and read_report(spark, tmp_path, "partner_edges").count() == 3
    )
    with pytest.raises(LookupError, match="gone.csv"):
        read_report(spark, tmp_path, "coverage")
    assert [path.name for path in tmp_path.glob("coverage/v*")] == ["v000001"]


def test_failure_outside_network_results_fails_report(spark, tmp_path, taxonomy):
    export = make_export(spark, *ROWS)
    result = build_report(
        spark, export, tmp_path, taxonomy=taxonomy, previous=export.drop("id")
    )
    assert (result.exit_code, set(result.figures["notes"])) == (1, {"changes"})
    assert not (tmp_path / "changes").exists()


def test_failed_network_result_does_not_block_other_results(spark, tmp_path, taxonomy):
    export = make_export(spark, *ROWS).drop("organizations")
    result = build_report(spark, export, tmp_path, taxonomy=taxonomy, previous=export)
    assert set(result.figures["notes"]) == {"partner_edges", "partner_nodes"}
    assert "organizations" in result.figures["notes"]["partner_edges"]
    assert figures(result)["staff_edges"] == [3, None] and result.exit_code == 0


@pytest.mark.parametrize("unmapped", ["Uncategorized", None])
def test_enrichment_ignores_unused_fields_and_duplicate_row_numbers(
    spark, odd_folder, unmapped
):
    history_df = read_table(spark, odd_folder, "partnership_history").select(
        "row_no", "science_fields"
    )
    category_by_field = dict(
        zip(odd_tables.FIELDS, ["Water", "Sky", "Water"], strict=False)
    )
    entries = [(category, field) for field, category in category_by_field.items()]
    taxonomy = make_taxonomy(
        spark, *entries, *(("Idle", f"unused {n}") for n in range(2500))
    )

    expected = []
    for row_no, cell in collect_tuples(history_df):
        fields = brute_force.value(cell)
        categories = dict.fromkeys(
            filter(None, (category_by_field.get(field, unmapped) for field in fields))
        )
        expected.append(
            (row_no, list(categories) if fields and isinstance(fields, list) else None)
        )
    reenriched_df = enrich(
        enrich(load_registry(history_df), taxonomy), taxonomy, unmapped=unmapped
    )
    assert sorted(
        collect_tuples(reenriched_df, "row_no", "categories"), key=repr
    ) == sorted(expected, key=repr)


def test_enriches_plain_text_when_enabled(spark, taxonomy):
    enriched_df = enrich(make_registry(spark, *ROWS, {}), taxonomy, plain_as_list=True)
    assert collect_tuples(enriched_df, "categories") == [
        (None,),
        (["Water"],),
        (["Water", "Sky"],),
    ]


def test_missing_detail_columns_default_to_empty(spark):
    registry = make_registry(spark, ROWS[1]).drop(
        "programs", "contact", "organization_types"
    )
    details_df = partner_network.pair_details(registry)
    assert collect_tuples(details_df) == [
        ("South", "Reed Trust", 1, 1, 1, "", "", "", "Silt")
    ]


def test_node_names_round_trip_through_csv(spark, tmp_path):
    names = ['The "Open" Lab, Ltd', "Coopérative", "back\\slash\\", "two\nlines", "#1"]
    registry = make_registry(spark, {"division": "North", "organizations": names})
    write_csv(partner_network.node_labels(registry), tmp_path, "labels")
    actual_names = []
    for part_file in sorted(tmp_path.glob("labels/*/part-*")):
        with open(part_file, newline="", encoding="utf-8") as file:
            actual_names += [row["node_name"] for row in csv.DictReader(file)]
    assert actual_names == ["North", *sorted(names)]


def test_rolls_up_numeric_column(spark):
    nodes = roll_up(
        make_registry(spark, *ROWS), ["science_fields"], value="id", color="row_no"
    )
    assert collect_tuples(
        nodes, "depth", "science_fields", "value", "share", "color"
    ) == [
        (0, None, 4, 1.0, 1.5),
        (1, "Fog", 1, 0.25, 1.0),
        (1, "Silt", 3, 0.75, pytest.approx(5 / 3)),
    ]


def test_unknown_column_error_names_the_column(spark):
    registry = make_registry(spark, *ROWS)
    with pytest.raises(ValueError, match="colour.*available.*division"):
        explode_leaf_rows(registry, ["status", "colour"])
    with pytest.raises(ValueError, match="budget"):
        roll_up(registry, ["status"], value="budget")


def test_rollup_preserves_sign_and_decimals_and_reports_unparseable_values(
    spark, tmp_path
):
    rows = [
        ("A", "-5", "0.125"),
        ("A", " $1,000.0625", "2"),
        ("B", "tbd", "1,5"),
        ("B", "NA", ""),
    ]
    registry = load_registry(
        make_df(spark, rows, "unit string, cost string, score string")
    )
    result = export_rollup(registry, ["unit"], tmp_path, value="cost", color="score")
    expected_color = pytest.approx((5 * 0.125 + 1000.0625 * 2) / 1005.0625)
    assert collect_tuples(
        result.table.filter("depth = 1"), "unit", "value", "color"
    ) == [
        ("A", Decimal("995.0625"), expected_color),
        ("B", 0, None),
    ]
    assert result.figures == {"n_rows": 3, "n_unreadable": 2}
    unparseable_df = read_result(spark, tmp_path, "rollup_unreadable")
    assert collect_tuples(unparseable_df) == [("cost", "tbd", 1), ("score", "1,5", 1)]


def test_rolls_up_contract_revisions(spark, tmp_path):
    columns = ("programs", "investments", "contract_amount", "contract_amount_v2")
    rows = [
        ("P", "Staff", "$400", "100"),
        ("P", "Staff", "100", "200"),
        ("P", "Data", "0", "50.5"),
    ]
    rows += [("P", "Data", "7", None), ("P", None, "1", "9")]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    nodes = rollup_numeric_measure(
        spark, odd_tables.write(tmp_path, {"partnerships": records})
    )
    assert dict(nodes.dtypes)["value"] == "decimal(38,2)"
    assert collect_tuples(nodes) == [
        (0, None, None, 4, -149.5, 1.0, 0.6875),
        (1, "P", None, 4, -149.5, 1.0, 0.6875),
        (2, "P", "Data", 2, 50.5, 50.5 / -149.5, None),
        (2, "P", "Staff", 2, -200, 200 / 149.5, 0.6875),
    ]


def test_chart_data_is_written_to_requested_directory(spark, tmp_path, taxonomy):
    names = ['The "Open" Lab, Ltd', "Coopérative", "a|b", "two\nlines"]
    export_chart_data(spark, make_export(spark, *ROWS), taxonomy, tmp_path / "charts")
    export = make_export(spark, {"division": "North", "organizations": names})
    result = export_chart_data(spark, export, taxonomy, tmp_path / "charts")
    assert ("node_label_table", 5, 8) in collect_tuples(result.table)
    part_files = (tmp_path / result.figures["paths"]["partner_adjacency"]).glob(
        "part-*"
    )
    nodes = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]
    assert [node["neighbors"] for node in nodes if node["name"] == "North"] == [
        sorted(names)
    ]
