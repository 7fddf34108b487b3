"""Test the CSV jobs against a reference implementation based on Python's CSV reader."""

import os
from collections import Counter, defaultdict

import pytest

from snapgraph.columns import LIST_COLUMNS
from snapgraph.plans.streams.queries import stream_csv_ingest
from snapgraph.sources.tables import SCHEMAS, read_table
from snapgraph.streaming.lines import STATE_COLUMNS
from tests import brute_force
from tests.helpers import make_df, read_table_rows, collect_tuples


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_files(folder):
    files = sorted(
        read_table_rows(folder, "upload_files"), key=lambda file: file["file_id"]
    )
    return [(file, *brute_force.read_file(file)) for file in files]


def usable_files_by_list(folder):
    files_by_list = defaultdict(list)
    sorted_files = sorted(read_files(folder), key=lambda entry: entry[0]["uploaded_at"])
    for file, status, header, rows in sorted_files:
        if status == "ok" and "ID" in header:
            files_by_list[file["list_name"]].append(
                (file["file_id"], brute_force.deduplicate_by_id(rows))
            )
    return files_by_list


def parse_cell(row, column):
    if column not in row:
        return None
    if column == "id":
        return brute_force.parse_id(row[column])
    return (brute_force.items if column in LIST_COLUMNS else brute_force.clean)(
        row[column]
    )


def make_upload_files(spark, *contents):
    rows = [
        (file_id, "east", "2025-01-01 00:00:00", "a.csv", text)
        for file_id, text in enumerate(contents)
    ]
    return make_df(spark, rows, SCHEMAS["upload_files"])


def test_csv_ingest_returns_latest_export_per_list(spark, folder):
    expected = [
        (
            list_name,
            key,
            files[-1][0],
            *(parse_cell(row, column) for column in STATE_COLUMNS),
        )
        for list_name, files in usable_files_by_list(folder).items()
        for key, row in files[-1][1].items()
    ]
    assert collect_tuples(stream_csv_ingest(spark, folder)) == sorted(expected)


def detect_changes_and_collisions(old, new):
    """Return (has_changes, has_collision), where a collision is a change to a record's organizations."""
    old, new = brute_force.deduplicate_by_id(old), brute_force.deduplicate_by_id(new)
    changed_columns = {
        column
        for key in old.keys() & new.keys()
        for column in (old[key].keys() & new[key].keys()) - {"id"}
        if brute_force.normalize_cell(old[key][column])
        != brute_force.normalize_cell(new[key][column])
    }
    return (
        bool(changed_columns) or old.keys() != new.keys(),
        "organizations" in changed_columns,
    )


def expected_report_metrics(rows, fields):
    rows = [defaultdict(lambda: None, row) for row in rows]
    mentions = Counter(
        item for row in rows for item in brute_force.items(row["science_fields"])
    )
    staff_edges = set()
    for row in rows:
        row_fields = brute_force.value(row["science_fields"])
        contact, division = (
            brute_force.clean(row[column]) for column in ("contact", "division")
        )
        if (
            None not in (contact, division)
            and isinstance(row_fields, list)
            and row_fields
        ):
            staff_edges |= {(0, field, contact) for field in row_fields} | {
                (1, contact, division)
            }
    counts = [mentions[field] for field in fields]
    n_partner_edges = sum(map(len, brute_force.neighbors(rows).values())) // 2
    return sum(counts), counts.count(0), n_partner_edges, len(staff_edges)
