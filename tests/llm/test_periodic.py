"""Tests for periodic run detection. Inline texts are synthetic."""

import random

import numpy as np
import pytest

from snapgraph.llm import periodic
from snapgraph.llm.periodic.matching import SuffixArrayIndex
from snapgraph.llm.periodic.wavelet import NOT_FOUND, WaveletTree
from tests.helpers import get_physical_plan, collect_dicts, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    sort_rows,
    random_words,
    words,
)


def brute_force_runs(tokens, min_words=12):
    """Find periodic runs by trying every period at every position."""
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(tokens) // 2 + 1):
        is_match = np.concatenate(
            [[False], token_ids[:-period] == token_ids[period:], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long_enough = lengths >= max(min_words, 2 * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def remove_repeated_words(tokens, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(tokens) if i not in dropped]


def assert_matches_brute_force(spark, rows, min_words=12):
    expected = []
    for doc_id, text in rows:
        runs = brute_force_runs(words(text), min_words)
        remaining = remove_repeated_words(words(text), runs)
        expected.append(
            (
                doc_id,
                len(words(text)),
                len(words(text)) - len(remaining),
                remaining,
                runs,
            )
        )
    docs = make_docs(spark, rows).selectExpr("*", "1 AS found", "2 AS runs")
    actual = [
        (doc_id, n_words, n_dropped, words(text), [tuple(run.values()) for run in runs])
        for doc_id, n_words, n_dropped, text, runs in collected(
            periodic.find_runs(docs, min_words)
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)


def make_repetitive_texts():
    rng = random.Random(5)
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        fibonacci,
        "".join("ab"[n.bit_count() % 2] for n in range(600)),
        "a" * 11,
        "a" * 12,
    ]
    texts += [("ab" * n + "a") * 2 for n in (3, 20, 70)] + [
        ("a" * 40 + "b") * 5,
        "a" * 700,
    ]
    texts += ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(100)]
    for _ in range(200):
        text = ""
        for _ in range(4):
            text += "".join(rng.choices("abc", k=rng.randrange(6)))
            text += text[rng.randrange(len(text) + 1) :] * rng.randrange(4)
        texts.append(text)
    return [" ".join(text) for text in texts]


def test_range_successors_match_linear_scan():
    rng = np.random.default_rng(1)
    for size in (1, 2, 63, 64, 65, 256, 1000):
        values = rng.permutation(size)
        ranges = np.sort(rng.integers(0, size + 1, (2, 300)), axis=0)
        lower_bounds = rng.integers(0, 2 * size + 2, 300)
        expected = [
            min(
                (value for value in values[low:high] if value >= lower_bound),
                default=NOT_FOUND,
            )
            for low, high, lower_bound in zip(*ranges, lower_bounds)
        ]
        assert WaveletTree(values).successor(ranges, lower_bounds).tolist() == expected


@pytest.mark.parametrize("level", [0, 1, 3, 4])
def test_progressions_match_occurrences_in_window(level):
    text = "<" + "".join(make_repetitive_texts()[:8]).replace(" ", "") + ">"
    index = SuffixArrayIndex(np.array(list(text.encode())))
    length = 1 << level
    starts = np.arange(0, len(text), length)
    rounds = list(index.progressions(level, starts, 2 * length - 1, 4 * length - 2))
    actual = [
        (start, first + step * n)
        for progressions in rounds
        for start, first, step, count in zip(*progressions)
        for n in range(count)
    ]
    assert len(rounds) <= 3
    assert sorted(actual) == [
        (start, shift)
        for start in starts
        for shift in range(2 * length - 1, 4 * length - 1)
        if text[start : start + length] == text[start + shift : start + shift + length]
    ]


@pytest.mark.parametrize("min_words", [2, 5, 12, 13, 30])
def test_runs_match_brute_force(spark, min_words):
    assert_matches_brute_force(
        spark, [*enumerate(make_repetitive_texts()), *EDGE_CASE_ROWS], min_words
    )


def test_finds_tandem_repeats_for_every_period_and_offset(spark):
    tandem_repeats = [
        [f"lead{n}" for n in range(offset)] + [f"w{n}" for n in range(period)] * 2
        for period in range(1, 140)
        for offset in range(4)
    ]
    texts = [" ".join(repeat[:end]) for repeat in tandem_repeats for end in (None, -1)]
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_runs_do_not_cross_document_boundaries(spark):
    actual = periodic.find_runs(
        make_docs(spark, [(n, "a b c d e f g") for n in range(9)], 1)
    )
    assert {len(row["runs"]) for row in collect_dicts(actual)} == {0}


def test_runs_match_brute_force_on_sample_data(spark, sample_folder):
    rows = read_table_rows(sample_folder, "documents")
    assert_matches_brute_force(spark, [(row["doc_id"], row["text"]) for row in rows])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " "), (2, "")]])
def test_tables_without_words(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_searches_very_long_text_without_truncation(spark):
    unit = [f"w{n}" for n in range(150_001)]
    text = " ".join([*unit, *unit, "stop", *["again"] * 200_000])
    [actual] = collect_dicts(periodic.find_runs(make_docs(spark, [(1, text)])))
    runs = [tuple(run.values()) for run in actual["runs"]]
    assert runs == [(0, 300_002, 150_001), (300_003, 200_000, 1)]
    assert actual["text"] == " ".join([*unit, "stop", "again"])


def test_collapse_runs_preserves_whitespace_and_extra_columns(spark):
    clean_text = " ".join(random_words(random.Random(2), 200)) + "\n"
    rows = [
        (1, "  Intro:\n" + "buy\tnow " * 9 + "\n\nÉnd. "),
        (2, clean_text),
        *EDGE_CASE_ROWS,
    ]
    docs = make_docs(spark, rows).selectExpr(
        "*", "length(text) AS n_chars", "7 AS found", "8 AS doc"
    )
    collapsed = periodic.collapse_runs(docs)
    expected = [(1, "  Intro:\nbuy\tnow \n\nÉnd. "), *rows[1:]]
    assert collapsed.dtypes == docs.dtypes
    assert collected(collapsed) == sort_rows(
        (doc_id, text, None if text is None else len(text), 7, 8)
        for doc_id, text in expected
    )


def test_plan_has_single_search_call_and_no_shuffle(spark, sample_folder):
    plan = get_physical_plan(
        periodic.find_runs(spark.read.parquet(f"{sample_folder}/documents.parquet"))
    )
    assert "Exchange" not in plan and plan.count("search(") == 1
