"""Slow but simple pure-Python reference implementations used to verify the Spark jobs."""

import ast
import csv
import io
import re
from collections import Counter, defaultdict

from snapgraph.columns import HEADERS, TRACKED_COLUMNS
from snapgraph.functions.cells import NULL_TOKENS


def clean(cell):
    return None if cell is None or cell in NULL_TOKENS else cell.strip()


def value(cell):
    """Parse a cell as a list, falling back to its plain text."""
    text = clean(cell)
    if not text:
        return []
    try:
        parsed = ast.literal_eval(text) if text.startswith("[") else None
    except (SyntaxError, ValueError):
        return text
    if not isinstance(parsed, list):
        return text
    decoded_items = (
        item.encode("utf-16", "surrogatepass").decode("utf-16") for item in parsed
    )
    return [item.strip() for item in decoded_items if item.strip()]


def items(cell):
    parsed = value(cell)
    return parsed if isinstance(parsed, list) else [parsed]


def normalize_cell(cell):
    parsed = value(cell)
    return sorted(parsed) if isinstance(parsed, list) else parsed


def parse_id(cell):
    match = re.fullmatch(r"([+-]?[0-9]{1,18})(\.0+)?", clean(cell) or "")
    return match and int(match[1])


def read_file(file):
    """Return an uploaded file's validation status, header, and rows keyed by column name."""
    text = file["csv_text"]
    if not file["file_name"].lower().endswith(".csv"):
        return "bad_extension", None, None
    if text is None:
        return "missing", None, None
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    table = [row for row in reader if len(row) > 1 or "".join(row).strip(" \t")]
    if not table:
        return "empty", None, None
    header = [" ".join(cell.split()) for cell in table[0]]
    column_names = [name for name in header if name]
    if (
        text.count('"') % 2
        or len(set(column_names)) < len(column_names)
        or max(map(len, table)) > len(header)
    ):
        return "malformed", None, None
    present_columns = [
        column for column in ("id", *TRACKED_COLUMNS) if HEADERS[column] in header
    ]
    records = [dict(zip(header, row, strict=False)) for row in table[1:]]
    return (
        "ok",
        header,
        [
            {column: row.get(HEADERS[column]) for column in present_columns}
            for row in records
        ],
    )


def deduplicate_by_id(rows):
    rows_by_id = {}
    for row in rows:
        rows_by_id.setdefault(parse_id(row["id"]), row)
    rows_by_id.pop(None, None)
    return rows_by_id


def neighbors(export_rows):
    """Build the partner network as an adjacency map of node -> neighbor -> edge weight."""
    network = defaultdict(Counter)
    for row in export_rows:
        if clean(row["division"]) is not None:
            division = ("division", clean(row["division"]))
            weight = max(1, len(items(row["organization_types"])))
            for name in items(row["organizations"]):
                network[division]["org", name] += weight
                network["org", name][division] += weight
    return dict(network)


def shortest_distances(network, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in network[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances
