"""Test named queries against a small synthetic registry with hand-computed expected results."""

import json
from datetime import datetime

import pytest

from snapgraph.columns import HEADERS, TRACKED_COLUMNS
from snapgraph.operators import partner_network
from snapgraph.plans import inputs
from snapgraph.plans.partners.queries import node_neighborhood
from tests import odd_tables
from tests.helpers import to_export_cells, collect_tuples

OSKO = "Varnel, Osko@AGY"
OLMA = "Varnel, Olma@AGY"
ORGANIZATIONS = HEADERS["organizations"]
FIELDS = HEADERS["science_fields"]


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def export(*rows):
    records = table(
        "id division contact organizations organization_types science_fields", *rows
    )
    return [
        {"row_no": row_no, **to_export_cells(row)}
        for row_no, row in enumerate(records, 1)
    ]


def upload(upload_id, *rows):
    records = table("id organizations status science_fields", *rows)
    metadata = {"upload_id": upload_id, "modified_by": f"editor {upload_id}"}
    return [
        {**metadata, "row_no": row_no, **to_export_cells(row)}
        for row_no, row in enumerate(records)
    ]


RENAME_DOCUMENT = {
    "new_ids": [7.0, 7],
    "changed_rows": [
        {
            "id": 8,
            "changes": [
                {"field": ORGANIZATIONS, "old": "['A', 'B']", "new": '[" C "]'}
            ],
        }
    ],
    "warnings": [{"kind": "collision", "id": 8, "message": "moved"}],
}
REMOVAL_DOCUMENT = {
    "removed_ids": [7],
    "warnings": [{"kind": "orphan", "id": 7, "message": "gone"}],
}

TABLES = {
    "partnerships": export(
        (1, "North", OSKO, ["Reed", "Dune"], ["NGO", "Guild"], ["Silt", "Fog", "Silt"]),
        (2, "South", OSKO, ["Reed"], None, ["silt"]),
        (5, "South ", OSKO, "['Reed']", [], ["silt"]),
        ("001", "North", OLMA, "Reed", ["NGO"], "Silt"),
        ("x", None, "Desk", '["Cut', "N/A", ["Fog"]),
    ),
    "partnerships_prev": export(
        (1, "North", OSKO, ["Dune", "Reed"], ["NGO", "Guild"], ["Silt", "Tides"]),
        (2, "South", OSKO, ["Kelp"], None, ["silt"]),
        (3, "West", OLMA, ["Reed"], None, 4 * ["Silt"]),
    ),
    "taxonomy": table(
        "line_no category field",
        *[(1, "Water", "Silt"), (2, "Sky", "Fog"), (3, "Water", "Tides")],
        *[(4, "Land", "Dunes"), (5, None, "silt"), (6, "Land", "Moss")],
    ),
    "taxonomy_draft": table(
        "line_no category field", (1, "Water", "Silt"), (2, "Water", "Fog")
    ),
    "contact_searches": table(
        "search_id search_text", (1, " VARNEL"), (2, "%"), (3, "des"), (4, None)
    ),
    "diff_documents": table(
        "doc_id list_name created_at diff_json",
        *2 * [(1, "east", datetime(2025, 3, 2), json.dumps(RENAME_DOCUMENT))],
        (2, "east", datetime(2025, 3, 1), json.dumps(REMOVAL_DOCUMENT)),
        (3, "east", datetime(2025, 3, 3), None),
        (4, "east", datetime(2025, 3, 4), "{"),
    ),
    "uploads": table(
        "upload_id uploaded_at commit_sha",
        (10, datetime(2025, 1, 5), "1010101ff"),
        (20, datetime(2025, 1, 20), "2020202ff"),
        (30, datetime(2025, 3, 1), "3030303ff"),
    ),
    "partnership_history": [
        *upload(
            10,
            (1, "Reed", "Open", "Silt"),
            (2, "Dune", "Open", []),
            (3, "Kelp", "Open", "Fog"),
        ),
        *upload(20, (1, "Reed", "Shut", "Silt"), (4, "Kelp", "Open", "Fog")),
        *2 * upload(30, (1, "Reed", "Open", "Silt"), (2, "Fern", None, [])),
    ],
}

EDGE_LOOKUP = [
    ("division", "North", "Reed", 3, 1, 0.6),
    ("division", "North", "Dune", 2, 2, 0.4),
    ("division", "South", "Reed", 2, 1, 1.0),
    ("org", "Reed", "North", 3, 1, 0.6),
    ("org", "Reed", "South", 2, 2, 0.4),
    ("org", "Dune", "North", 2, 1, 1.0),
]


def expected_blame_rows(record_id, default_upload_id, **overrides):
    for column in TRACKED_COLUMNS:
        value, upload_id = overrides.get(column, ("", default_upload_id))
        yield record_id, column, value, upload_id, (4 * str(upload_id))[
            :7
        ], f"editor {upload_id}"


def card(column, old_value, new_value):
    return [{"column_name": column, "old_value": old_value, "new_value": new_value}]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("worked"), TABLES)


def test_hub_partners_returns_only_top_k_hubs(spark, folder):
    registry_df = inputs.registry(spark, folder, partner_network.INPUT_COLUMNS)
    expected = sorted(row for row in EDGE_LOOKUP if row[1] in ("North", "Reed"))
    assert collect_tuples(partner_network.hub_partners(registry_df, k=1)) == expected


def test_node_neighborhood_returns_neighbors_of_seed_nodes(spark, folder):
    seed_nodes = [
        ("division", "South"),
        ("field", "Fog"),
        ("field", "Fog"),
        ("org", "South"),
    ]
    assert collect_tuples(
        node_neighborhood(spark, folder, [*seed_nodes, ("org", "Dune")])
    ) == [
        *(
            ("division", "South", "field", field, 2, 1)
            for field in ("Fog", "Silt", "silt")
        ),
        ("division", "South", "org", "Reed", 1, 2),
        ("division", "South", "staff", OSKO, 1, 1),
        ("field", "Fog", "division", "North", 2, 1),
        ("field", "Fog", "division", "South", 2, 1),
        ("field", "Fog", "staff", OSKO, 1, 1),
        ("org", "Dune", "division", "North", 1, 2),
    ]
