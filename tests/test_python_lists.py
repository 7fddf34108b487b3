"""Test Python list literal parsing against ast.literal_eval."""

import ast
import random

from snapgraph import compare, load_registry, read_export
from snapgraph.jobs.load import load_export
from snapgraph.operators.registry import parse_python_lists
from tests.helpers import make_export, make_df, get_physical_plan, collect_tuples

ELEMENTS = [
    *[
        "'a'",
        '" b, 7 "',
        '"it\'s"',
        "''",
        r'"q\"]"',
        "True",
        "False",
        "None",
        "7",
        "-7",
        "+ 7",
    ],
    *[
        "000",
        "-0",
        "7.0",
        "000.50",
        "5.",
        ".5",
        "-0.0",
        "100.0",
        "0.0001",
        "0.00001234",
        "1e3",
    ],
    *[
        "1.5E-7",
        "1e16",
        "123456789012345678901234567890",
        "0.1234567890123456789",
        "9" * 15 + ".0",
    ],
]
MALFORMED = [
    "[,]",
    "[007]",
    "[TBD,]",
    "[1-2]",
    "[1,,]",
    "[, 5]",
    "[1 2]",
    "['a'",
    "[1.2.3]",
    "[.]",
]
MALFORMED += ["[Nonesuch]", "[true]", "[--1]", "[1e]", "1, 2", "NA", "[1] x", "[-]"]


def parse_with_spark(spark, texts):
    df = parse_python_lists(
        make_df(spark, enumerate(texts), "n int, cell string"), "cell"
    )
    return [row[1:] for row in collect_tuples(df, "n", "is_list", "items")]


def parse_with_python(text):
    return [str(item).strip() for item in ast.literal_eval(text) if str(item).strip()]


def test_list_parsing_matches_python(spark):
    rng = random.Random(3)
    lists = [[item] for item in ELEMENTS] + [
        rng.choices(ELEMENTS, k=4) for _ in range(200)
    ]
    separators, suffixes = [",", " ,\n"], ["]", ", ]"]
    texts = [
        "[" + rng.choice(separators).join(items) + rng.choice(suffixes)
        for items in lists
    ]
    assert parse_with_spark(spark, texts) == [
        (True, parse_with_python(text)) for text in texts
    ]


def test_decimal_formatting_matches_python(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(1000):
        digits = "".join(rng.choices("000123456789", k=rng.randint(1, 15)))
        digits = "0" * rng.randrange(7) + digits + "0" * rng.randrange(7)
        point_index = rng.randint(0, len(digits))
        texts.append(f"[{digits[:point_index]}.{digits[point_index:]}]")
    assert parse_with_spark(spark, texts) == [
        (True, parse_with_python(text)) for text in texts
    ]


def test_malformed_input_is_plain_text_and_empty_input_is_empty_list(spark):
    assert parse_with_spark(spark, MALFORMED) == [(False, [text]) for text in MALFORMED]
    assert parse_with_spark(spark, [None, "", "[]", "[ ]"]) == [(True, [])] * 4


def test_parses_very_long_list(spark):
    assert parse_with_spark(spark, ["[" + "1, 'a', " * 20_000 + "]"]) == [
        (True, ["1", "a"] * 20_000)
    ]


def test_load_parses_python_lists_only_when_enabled(spark, tmp_path):
    export = make_export(
        spark, {"status": " ['a',] ", "programs": "[1, 2]", "investments": " NA"}
    )
    columns = ("status", "programs", "investments", "plain_columns")
    assert collect_tuples(load_registry(export), *columns) == [
        (["['a',]"], ["[1, 2]"], ["NA"], ["programs", "status", "investments"])
    ]
    expected = [(["a"], ["1", "2"], ["NA"], ["investments"])]
    loaded_df = load_registry(export, python_lists=True)
    assert collect_tuples(
        loaded_df, *columns
    ) == expected and "Python" not in get_physical_plan(loaded_df)
    result = load_export(spark, export, tmp_path, python_lists=True)
    assert collect_tuples(result.table, *columns) == expected


def test_trailing_comma_is_not_a_change_with_python_lists_enabled(spark):
    exports = [
        make_export(spark, {"id": 1, "organizations": c})
        for c in ('["A", "7"]', "[7, 'A',]")
    ]
    for python_lists, change in [(False, "changed"), (True, "same")]:
        snapshots = (
            read_export(spark, export, python_lists=python_lists) for export in exports
        )
        assert collect_tuples(compare(*snapshots), "change") == [(change,)]
