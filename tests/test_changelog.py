import json

import pytest
from snapgraph.sources.diff_documents import parse_documents
from snapgraph.sources.tables import SCHEMAS
from tests.helpers import make_df, collect_tuples

# Sample diff: three partnerships added, two removed, and one with its programs updated.
PROGRAM_CHANGE = {
    "field": "Programs",
    "old": '["Marsh", " Levee"]',
    "new": "['Estuary']",
}
FULL_DOCUMENT = {
    "new_ids": [907.0, 318, 644],
    "removed_ids": [73, 2],
    "changed_rows": [{"id": 286, "changes": [PROGRAM_CHANGE]}],
    "warnings": [
        {"kind": "collision", "id": 286, "message": "100% renamed"},
        {"kind": "orphan", "id": 73, "message": "went missing"},
        {"kind": "orphan", "id": 2, "message": "was closed"},
    ],
}


def make_documents(spark, *texts):
    rows = [
        (n, "east", "9f04e6d17b", "2025-03-09 02:30:00", text)
        for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, SCHEMAS["diff_documents"])


def test_validates_documents_against_schema(spark):
    valid = [
        "{}",
        ' {"new_ids": null, "other": [1, {}]}\n',
        json.dumps(FULL_DOCUMENT, indent=2),
    ]
    # Synthetic documents, deliberately malformed for this test.
    invalid_ids = [
        "7",
        '""',
        '["7"]',
        "[7.5]",
        "[null]",
        "[true]",
        "{}",
        f"[{10**19 - 1}]",
    ]
    invalid = [
        *[
            "",
            " ",
            "null",
            "7",
            '""',
            "[]",
            "[{}]",
            "{} x",
            "{},{}",
            "{}]",
            "{",
            "{'new_ids': []}",
        ],
        *(f'{{"new_ids": {ids}}}' for ids in invalid_ids),
        '{"changed_rows": [null]}',
        '{"changed_rows": [{"id": 1}]}',
        '{"changed_rows": [{"id": 1, "changes": [{"field": "a", "old": ["b"], "new": "c"}]}]}',
        '{"warnings": [{"kind": "orphan", "id": 1}]}',
    ]
    parsed_df = parse_documents(make_documents(spark, None, *valid, *invalid))
    assert dict(collect_tuples(parsed_df, "diff_json", "state")) == {
        None: "absent",
        **dict.fromkeys(valid, "ok"),
        **dict.fromkeys(invalid, "invalid"),
    }


def test_parses_large_ids_without_precision_loss(spark):
    text = '{"new_ids": [999999999999999999, 999999999999999998.0, 100.0, -0.0]}'
    [(ids,)] = collect_tuples(parse_documents(make_documents(spark, text)), "new_ids")
    assert ids == [10**18 - 1, 10**18 - 2, 100, 0]
