"""Generate a small synthetic test dataset with many edge cases."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapgraph.columns import HEADERS, LIST_COLUMNS, TRACKED_COLUMNS
from snapgraph.sources.tables import SCHEMAS

_EXPORT_SCHEMA = "row_no bigint, " + ", ".join(f"{name} string" for name in HEADERS)
TABLE_SCHEMAS = {
    "partnerships": _EXPORT_SCHEMA,
    "partnerships_prev": _EXPORT_SCHEMA,
    **SCHEMAS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

UPLOAD_IDS = (-2, 0, 3, 4, 7, 9, 10, 5_000_000_000)
EMPTY_UPLOAD, UNLISTED_UPLOAD = 9, 5

FIELDS = [
    "Silt",
    "Seep",
    "silt",
    "Tides",
    "Fog",
    "Reed, wet",
    "Unlisted",
    "NA",
    "FÖG",
    "?",
]
WORDS = {
    "organizations": [
        *(f"Basin Council {n}" for n in range(12)),
        *[
            "Harbor Office",
            'The "Open" Lab',
            "Friends' League",
            "A|B",
            "back\\slash",
            "nan",
        ],
        *[
            "Coopérative du Lac",
            "COOPERATIVE DU LAC",
            "\N{WATER WAVE}",
            "\N{FULLWIDTH TILDE}",
        ],
    ],
    "organization_types": ["University", "NGO", "Other", "university", *"ABCDEFG"],
    "programs": ["Reeds", "Dunes, Phase 2", "nan"],
    "partnership_types": ["Study", "Trial"],
    "status": ["Open", "Closed", "closed"],
    "investments": ["Grant", "Boat time"],
    "science_fields": FIELDS,
    "division": [
        "Harbor Office",
        '["North", "South"]',
        "['South','North']",
        *"aaabbbcdefghijklmn",
    ],
    "contact": [
        *[
            "Varnel, Osko@AGY",
            "Varnel,Olma@AGY",
            "Dremmo , \N{WATER WAVE}x",
            ", Nobody",
            "Solo,",
        ],
        *["@AGY", "Ødenna 100%", '["Listed, Lu"]', "nan", "a_b, c, d@e@f"],
    ],
}
BLANKS = [None, "", " ", "NA", " NA ", "null", "[]", '[""]', "[ ]", "\xa0"]
PADDING = ["", "", "", "", " ", "\t", "\n", "\xa0", "\N{EM SPACE}", "\x1f"]
AMOUNTS = [
    "$1,200.5",
    "0",
    "7",
    " 15.25 ",
    "999999999999999.99",
    "1.234",
    "TBD",
    "-4",
    None,
]
TIMES = [
    "1/5/2025 0:00",
    "01/06/2025 23:59",
    "2/30/2025 1:00",
    "3/9/2025 2:30",
    "1/1/2025 24:00",
]
INVALID_IDS = [
    None,
    "",
    " ",
    "NA",
    "7.5",
    "P-1",
    "1e3",
    "1" * 19,
    "\N{ARABIC-INDIC DIGIT SEVEN}",
]


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables by simulating a registry with updates, ID changes and dirty exports."""
    rng = random.Random(seed)
    states = list(_generate_states(rng, len(UPLOAD_IDS) + 2, size=45))
    history = [
        {**row, "upload_id": upload_id}
        for upload_id, state in zip(
            (*UPLOAD_IDS, UNLISTED_UPLOAD), states, strict=False
        )
        if upload_id != EMPTY_UPLOAD
        for row in _generate_export(rng, state)
    ]
    documents = [_generate_document(rng, doc_id) for doc_id in range(40)]
    searches = [
        None,
        "",
        " ",
        "VARNEL",
        " osko\xa0",
        "%",
        "_",
        ".*",
        "ø",
        ", ",
        "zzz",
        "e@",
    ]
    tables = {
        "partnerships_prev": _generate_export(rng, states[-2]),
        "partnerships": _generate_export(rng, states[-1]),
        "partnership_history": history + rng.sample(history, 40),
        "uploads": [
            {
                "upload_id": upload_id,
                "uploaded_at": _random_timestamp(rng),
                "commit_sha": f"{i}abcdef99",
            }
            for i, upload_id in enumerate(UPLOAD_IDS)
        ],
        "taxonomy": _generate_taxonomy(rng),
        "taxonomy_draft": _generate_taxonomy(rng),
        "upload_files": _generate_upload_files(rng),
        "diff_documents": documents + rng.sample(documents, 8),
        "contact_searches": [
            {"search_id": n, "search_text": s} for n, s in enumerate(searches)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng):
    return datetime(2025, 3, 9, 2, 30) + timedelta(days=17 * rng.randrange(10))


def _value(rng, column):
    if column in LIST_COLUMNS and rng.random() < 0.85:
        return rng.choices(WORDS[column], k=rng.choice([0, 1, 1, 1, 2, 2, 3, 6]))
    word = rng.choice(WORDS[column])
    return rng.choice([word] * 8 + [f"[{word}]", f'["{word}"', []])


def _generate_states(rng, n_states, size):
    def random_record():
        return {column: _value(rng, column) for column in TRACKED_COLUMNS}

    all_ids = [*range(-3, 2 * size), 999_999_999_999_999_999]
    state = {record_id: random_record() for record_id in rng.sample(all_ids, size)}
    prev_state = state
    for _ in range(n_states):
        yield state
        next_state = {}
        for record_id, values in state.items():
            draw, column = rng.random(), rng.choice(TRACKED_COLUMNS)
            edited = {**values, column: _value(rng, column)}
            if draw < 0.5:
                next_state[record_id] = values
            elif draw < 0.65:
                next_state[record_id] = prev_state.get(record_id, values)
            elif draw < 0.85:
                next_state[record_id] = edited
            elif draw < 0.97:
                for copy in [values, edited, values][: rng.choice([1, 1, 2, 3])]:
                    next_state[rng.choice(all_ids)] = copy
        next_state[rng.choice(all_ids)] = random_record()
        prev_state, state = state, next_state


def _pad(rng, text):
    return rng.choice(PADDING) + text + rng.choice(PADDING)


def _format_cell(rng, value):
    if isinstance(value, str):
        return _pad(rng, value)
    if not value:
        return rng.choice(BLANKS)
    if rng.random() < 0.6:
        return json.dumps(
            value, ensure_ascii=False, separators=(rng.choice([",", ", "]), ":")
        )
    items = [_pad(rng, item) for item in rng.sample(value, len(value))] + [
        " "
    ] * rng.randrange(2)
    quoted = [json.dumps(item) for item in items]
    if rng.random() < 0.5:
        quoted = [text if "'" in text else f"'{text[1:-1]}'" for text in quoted]
    return _pad(rng, "[ " + " , ".join(quoted) + "]")


def _generate_export(rng, state):
    def format_id(record_id):
        return rng.choice(
            [f"{record_id}"] * 4 + [f"{record_id}.0", f" {record_id:+04d} "]
        )

    records = [(format_id(record_id), values) for record_id, values in state.items()]
    value_pool = list(state.values())
    records += [
        (rng.choice(INVALID_IDS), rng.choice(value_pool))
        for _ in range(len(state) // 8)
    ]
    records += [
        (format_id(rng.choice(list(state))), rng.choice(value_pool)) for _ in range(2)
    ]
    records += rng.sample(records, 2)
    rng.shuffle(records)
    rows = [
        {
            "id": raw_id,
            **{column: _format_cell(rng, value) for column, value in values.items()},
            "description": rng.choice(
                [None, " ", "NA", "silt and reeds", 'fog,\n"tides"', "?"]
            ),
            "contract_amount": rng.choice(AMOUNTS),
            "contract_amount_v2": rng.choice(AMOUNTS),
            "modified": _pad(rng, rng.choice(TIMES)),
            "modified_by": rng.choice(
                [None, " ", "Varnel, Osko", " Varnel, Osko", "varnel"]
            ),
        }
        for raw_id, values in records
    ]
    return [{**row, "row_no": 3 * i} for i, row in enumerate([*rows, {}])]


def _generate_taxonomy(rng):
    categories = ["Water", "Sky", " Water", "Land", "Uncategorized", "", None]
    fields = [*FIELDS[:6] * 2, " NA ", "Unused", "Idle", " ", None]
    return [
        {"line_no": 2 * i, "category": rng.choice(categories), "field": field}
        for i, field in enumerate(rng.sample(fields, len(fields)))
    ]


def _generate_csv_text(rng, state):
    columns = [
        name for name in ["id", *TRACKED_COLUMNS, "description"] if rng.random() < 0.93
    ]
    rng.shuffle(columns)
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    buffer.write(
        rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        + rng.choice(["", "", line_end])
    )
    header = [
        _pad(rng, HEADERS[name].replace(" ", rng.choice([" ", " \xa0"])))
        for name in columns
    ]
    writer.writerow(header + [""] * rng.choice([0, 0, 2]))
    for row in _generate_export(rng, state)[
        : rng.choice([0, None, None, None, None, None])
    ]:
        writer.writerow(
            [row.get(name) for name in columns][: rng.choice([4] + [None] * 12)]
        )
        buffer.write(rng.choice([""] * 8 + [line_end, " \t" + line_end]))
    return buffer.getvalue()[: rng.choice([None, -len(line_end)])]


def _generate_upload_files(rng):
    texts = [
        (f"list {i}", _generate_csv_text(rng, state))
        for i in range(6)
        for state in _generate_states(rng, i + 1, size=8)
    ]
    # Deliberately corrupted files.
    malformed_texts = [
        None,
        "",
        "\r\n \n",
        'ID\n"1',
        "ID, ID\n1,2",
        "ID\n1,2",
        "ID,x\n1,2,",
    ]
    texts += [("list 5", text) for text in malformed_texts]
    file_names = ["a.csv"] * 9 + ["a.CSV", "a.csv ", "a.csv\n"]
    return [
        {
            "file_id": file_id,
            "list_name": list_name,
            "uploaded_at": _random_timestamp(rng),
            "file_name": rng.choice(file_names),
            "csv_text": text,
        }
        for file_id, (list_name, text) in enumerate(texts)
    ]


def _generate_document(rng, doc_id):
    def random_list(factory):
        return [factory() for _ in range(rng.choice([0, 0, 1, 2, 4]))]

    def random_id():
        return rng.choice([int, float])(rng.randrange(-1, 6))

    def random_change():
        values = [
            '[" A ", "", "B"]',
            "['A', 'B']",
            "[]",
            "plain",
            '"quoted"',
            "",
            '["cut',
        ]
        field = HEADERS[rng.choice(["organizations", "status"])]
        return {"field": field, "old": rng.choice(values), "new": rng.choice(values)}

    def random_warning():
        kind = rng.choice(["orphan", "collision", "reuse", "Collision"])
        return {
            "kind": kind,
            "id": random_id(),
            "message": rng.choice(['say "é"', " 5% \n"]),
        }

    body = {
        "new_ids": random_list(random_id),
        "removed_ids": random_list(random_id),
        "changed_rows": random_list(
            lambda: {"id": random_id(), "changes": random_list(random_change)}
        ),
        "warnings": random_list(random_warning),
        "unknown": {"new_ids": [1]},
    }
    body_with_nulls = {
        key: rng.choice([value] * 6 + [None]) for key, value in body.items()
    }
    text = json.dumps(
        {key: value for key, value in body_with_nulls.items() if rng.random() < 0.8}
    )
    return {
        "doc_id": doc_id,
        "list_name": rng.choice(["east", "East", "west"]),
        "commit_sha": rng.choice(["abc", "0123456789"]),
        "created_at": _random_timestamp(rng),
        "diff_json": rng.choice([text] * 15 + [None, text[:-1], "{}", "", f"[{text}]"]),
    }
