import csv

import pytest

from snapgraph import explode_column, load_registry, preview, read_export, read_taxonomy
from snapgraph.columns import HEADERS, get_agency_headers
from snapgraph.jobs.load import enrich_export, load_export, load_taxonomy
from snapgraph.operators.registry import as_export
from snapgraph.sources.sinks import read_result
from snapgraph.sources.tables import read_table
from tests.helpers import (
    make_export,
    make_df,
    make_registry,
    collect_dicts,
    read_table_rows,
    make_taxonomy,
    collect_tuples,
)


def write_csv_file(folder, text, name="export.csv"):
    (folder / name).write_bytes(text.encode())
    return folder / name


def test_csv_dialect(spark, tmp_path):
    text = (
        '\N{BYTE ORDER MARK}" ID ","Science  and\nTechnology Fields",Notes v1.0,\r\n'
        '1,"[""Silt"", ""Fog""]","two\nlines, and a \\"\r\n'
        "\r\n"
        " \t\r\n"
        ",,,\r\n"
        'x, NA ,NA,"stray"\r\n'
        "4"
    )
    registry = load_registry(
        read_export(spark, write_csv_file(tmp_path, text, "a.CSV"))
    )
    assert registry.columns == [
        *["row_no", "id", "science_fields", "Notes v1.0", "unnamed_4", "plain_columns"]
    ]
    assert collect_tuples(registry) == [
        (1, 1, ["Silt", "Fog"], "two\nlines, and a \\", None, []),
        (2, None, [], None, None, []),
        (3, None, ["NA"], None, "stray", ["science_fields"]),
        (4, 4, [], None, None, []),
    ]


def test_csv_and_table_load_same_registry(spark, tmp_path, odd_folder):
    rows = sorted(
        read_table_rows(odd_folder, "partnerships"), key=lambda row: row["row_no"]
    )
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [HEADERS.values(), *([r[c] for c in HEADERS] for r in rows)]
        )
    from_csv = load_registry(read_export(spark, tmp_path / "export.csv"))
    from_table = load_registry(read_table(spark, odd_folder, "partnerships"))
    assert [row[1:] for row in collect_tuples(from_csv)] == [
        row[1:] for row in collect_tuples(from_table)
    ]


def test_part_files_are_read_in_filename_order(spark, tmp_path):
    write_csv_file(tmp_path, "ID\n1\n", "part-1.csv")
    write_csv_file(tmp_path, "ID\n2\n3\n4\n", "part-2.csv")
    assert [
        row[1] for row in collect_tuples(read_export(spark, tmp_path / "*.csv"))
    ] == list("1234")
    write_csv_file(tmp_path, "Other\n5\n", "part-3.csv")
    with pytest.raises(ValueError, match="different headers"):
        read_export(spark, tmp_path / "*.csv")


@pytest.mark.parametrize(
    ("name", "text", "message"),
    [
        ("export.xlsx", "ID\n1", "ending in .csv"),
        ("export.csv", "\n \n", "no header"),
        ("export.csv", "ID, ID\n1,2", "more than once"),
        ("export.csv", "ID,Notes\n1,2,3", "longer than the header"),
    ],
)
def test_invalid_file_raises(spark, tmp_path, name, text, message):
    with pytest.raises(ValueError, match=message):
        read_export(spark, write_csv_file(tmp_path, text, name))


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, tmp_path / "absent.csv")


def test_custom_header_mapping(spark):
    source_df = make_df(spark, [(7, "North")], "ID int, `Owning  unit` string")
    export = read_export(spark, source_df, {"division": "Owning unit"})
    assert export.columns == ["row_no", "id", "division"]
    assert collect_tuples(export) == [(1, "7", "North")]


def test_headers_match_exactly_unless_agency_is_specified(spark, tmp_path):
    other_headers = ["OLD Partnership Organization Name", "NGO Investments"]
    agency_headers = ["Main AGY Point of Contact", "AGY Investments"]
    path = write_csv_file(tmp_path, ",".join(other_headers + agency_headers))
    assert read_export(spark, path).columns == [
        "row_no",
        *other_headers,
        *agency_headers,
    ]
    mapped_df = read_export(spark, path, get_agency_headers("AGY"))
    assert mapped_df.columns == ["row_no", *other_headers, "contact", "investments"]


def test_skips_blank_lines_before_header(spark, tmp_path):
    export = read_export(spark, write_csv_file(tmp_path, 5000 * "\n" + "ID\n7"))
    assert collect_tuples(export, "id") == [("7",)]


def test_short_rows_in_file_larger_than_read_buffer(spark, tmp_path):
    note = 'a,"b",\n' * 40
    escaped = note.replace('"', '""')
    text = "ID,Notes,More\n" + "".join(
        f'{number},"{escaped}"\n \n' for number in range(1, 9001)
    )
    export = read_export(spark, write_csv_file(tmp_path, text))
    assert collect_tuples(export) == [
        (number, str(number), note, None) for number in range(1, 9001)
    ]


def test_unknown_column_is_suffixed_on_name_collision(spark, tmp_path):
    export = read_export(
        spark, write_csv_file(tmp_path, "Status,Status of Partnership\nmine,Open")
    )
    assert collect_dicts(export) == [
        {"row_no": 1, "Status_1": "mine", "status": "Open"}
    ]


def test_registry_round_trips_through_export_format(spark, odd_folder):
    registry = load_registry(read_table(spark, odd_folder, "partnerships"))
    assert collect_tuples(load_registry(as_export(registry))) == collect_tuples(
        registry
    )


def test_load_overwrites_previous_load_and_preserves_other_files(spark, tmp_path):
    output = tmp_path / "new" / "folder"
    load_export(spark, write_csv_file(tmp_path, "ID,Notes\n1,a\n2,b\n"), output)
    (output / "registry" / "keep.txt").write_text("mine")
    result = load_export(spark, write_csv_file(tmp_path, "ID\n3\n", "next.csv"), output)
    assert result.figures == {"n_rows": 1, "n_columns": 1}
    assert collect_tuples(read_result(spark, output, "registry"), "id") == [(3,)]
    assert (output / "registry" / "keep.txt").read_text() == "mine"


def test_taxonomy_header_matching_ignores_case_and_whitespace(spark, tmp_path):
    text = (
        "1st  level (science category), 2ND LEVEL (Science Field),Description,,\n"
        "Water,Silt ,text,,9\n,,,,\nSky,\nLand,Silt\n"
    )
    result = load_taxonomy(spark, write_csv_file(tmp_path, text), tmp_path / "out")
    assert collect_tuples(result.table) == [("Silt", "Land", 4, 2, 2)]
    assert result.figures == {"n_lines_dropped": 2}
    with pytest.raises(ValueError, match="2nd Level"):
        read_taxonomy(
            spark, write_csv_file(tmp_path, "Category,Other\na,b\n", "bad.csv")
        )


def test_enrich_export_counts_uncategorized_rows(spark, tmp_path):
    cells = [["Silt"], ["Silt", "Unknown"], "Unknown", []]
    export = make_export(spark, *({"science_fields": cell} for cell in cells))
    result = enrich_export(
        spark, export, make_taxonomy(spark, ("Water", "Silt")), tmp_path
    )
    assert result.figures == {"n_rows": 4, "n_uncategorized": 1}


def test_preview_preserves_file_order(spark):
    export = make_export(spark, {"id": 9}, {}, {"id": 1})
    assert collect_tuples(preview(export, 2), "row_no", "id") == [(1, 9), (2, None)]


def test_explode_column_keeps_empty_cells(spark):
    rows = [{"status": ["A", "B"], "division": ["N", "S"]}, {"division": " NA"}]
    registry = make_registry(spark, *rows)
    assert collect_tuples(explode_column(registry, "status"), "status") == [
        (None,),
        ("A",),
        ("B",),
    ]
    assert collect_tuples(explode_column(registry, "division"), "division") == [
        ("N",),
        ("NA",),
        ("S",),
    ]
