import json
import random
import sys
from datetime import datetime
from decimal import Decimal

import pytest

from snapgraph.functions import cells
from snapgraph.functions.text import WHITESPACE
from tests.helpers import make_df, collect_tuples


def evaluate(spark, function, cases):
    """Apply the column function to each input cell and return a ``{cell: result}`` dict."""
    df = make_df(spark, [(cell,) for cell in cases], "cell string")
    return dict(collect_tuples(df, "cell", function("cell").alias("value")))


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(WHITESPACE) == {
        chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()
    }


CASES = {
    cells.clean: {
        **dict.fromkeys([None, *cells.NULL_TOKENS]),
        " NA ": "NA",
        "na": "na",
        "  ": "",
        f"{WHITESPACE}a  b{WHITESPACE}": "a  b",
        "à": "à",
        "a\xa0": "a",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
    },
    cells.items: {
        **{empty: [] for empty in [None, "", " ", "N/A", "[]", "[ ]", '["", " "]']},
        **{
            plain: [plain]
            for plain in ["A; B", "[TBD]", '["A"', '["A"] x', '"A"', '["A"]["B"]']
        },
        '["A"]': ["A"],
        '["Élan é"]': ["Élan é"],
        '["A", "B", "A"]': ["A", "B", "A"],
        "['A', \"B's\"]": ["A", "B's"],
        ' [ "  A  " ,"", "\\tB\\n" ]\n': ["A", "B"],
        '["say \\"hi\\"", "a\\\\"]': ['say "hi"', "a\\"],
        '[",", "a, b", "]"]': [",", "a, b", "]"],
        '[",x"]': [",x"],
        json.dumps(["é\N{WATER WAVE}\xa0"]): ["é\N{WATER WAVE}"],
    },
    cells.is_plain: {
        None: False,
        " ": False,
        "[]": False,
        "['A']": False,
        "A": True,
        "[A]": True,
    },
    cells.display: {None: "", '["B", "A"]': "B, A", " plain ": "plain"},
    cells.valid_id: {
        **dict.fromkeys(["7", "007", "7.0", " +7.00\n"], 7),
        **dict.fromkeys([None, "", "7.5", "1e3", "0x7", "7d", "- 7", "1" * 19, "７"]),
        "-7": -7,
        "9" * 18 + ".0": 10**18 - 1,
    },
    cells.amount: {
        **dict.fromkeys([None, "TBD", "-5", "1.234", "1.", "$", "1" * 16, "1e3"]),
        " $1,250.5 ": Decimal("1250.50"),
        "9" * 15 + ".99": Decimal("9" * 15 + ".99"),
    },
    cells.edit_time: {
        **dict.fromkeys([None, "2/30/2025 1:00", "1/1/2025 24:00"]),
        **dict.fromkeys(["2025-01-01 10:00", "1/1/25 1:00"]),
        " 2/29/2024 9:05": datetime(2024, 2, 29, 9, 5),
        "12/01/2025 23:59": datetime(2025, 12, 1, 23, 59),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_cell_parsing(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_random_lists_round_trip(spark):
    rng = random.Random(0)
    alphabet = "aaaaab é,[]'\"\\/\t\n\xa0~!"
    expected = {}
    for _ in range(5000):
        lengths = rng.choices(range(5), k=rng.randrange(4))
        items = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
        separators = (rng.choice([",", ", ", " ,"]), ":")
        cell = json.dumps(items, ensure_ascii=rng.random() < 0.2, separators=separators)
        expected[cell] = [item.strip() for item in items if item.strip()]
        expected[cell[:-1]] = [cell[:-1]]
    assert evaluate(spark, cells.items, expected) == expected


@pytest.mark.parametrize("item", ["tidy", 'needs "escapes"'])
def test_long_lists_are_not_truncated(spark, item):
    cell = json.dumps([item] * 20_000 + [item * 20_000])
    assert len(evaluate(spark, cells.items, [cell])[cell]) == 20_001


def test_cell_comparison_uses_normalized_values(spark):
    same = [
        ('["A", "B"]', "['B','A']"),
        (None, "[]"),
        (" ", "NA"),
        (" A", "A\t"),
        (None, None),
    ]
    different = [
        ("A", '["A"]'),
        ('["A"]', '["A", "A"]'),
        ('["a"]', '["A"]'),
        (None, " NA"),
    ]
    df = make_df(spark, same + different, "a string, b string")
    fingerprints_differ = (cells.fingerprint("a") != cells.fingerprint("b")).alias(
        "by_digest"
    )
    for a, b, *results in collect_tuples(
        df, "a", "b", cells.values_differ("a", "b"), fingerprints_differ
    ):
        assert results == [(a, b) in different] * 2
