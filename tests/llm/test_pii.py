"""Tests for PII detection and redaction. All addresses, numbers, names and credentials are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from snapgraph.llm import pii, queries
from snapgraph.llm.pii import crf, features
from snapgraph.llm.pii.examples import make_examples
from snapgraph.llm.pii.patterns import find_patterns
from tests.helpers import collect_dicts, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, collected, make_docs, sort_rows


def passes_luhn(digits):
    return (
        sum(int(c) for n, d in enumerate(digits[::-1]) for c in str(int(d) << n % 2))
        % 10
        == 0
    )


def reference_patterns(text):
    """Find PII spans with naive reference regexes, which may take quadratic time."""
    validators = {
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        ): lambda m, d: True,
        ("ip", r"[0-9]+(\.[0-9]+){3}"): lambda m, d: max(map(int, m.split("."))) <= 255,
        ("card", r"[0-9]([ -]?[0-9])+"): lambda m, d: 16 <= len(d) <= 19
        and passes_luhn(d),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]"): lambda m, d: 8 <= len(d) <= 15,
    }
    return [
        (kind, *match.span())
        for (kind, pattern), is_valid in validators.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def enumerate_labellings(n_tokens, max_length, n_kinds, start=0):
    """Yield every combination of non-overlapping ``(end, start, kind)`` entities."""
    if start == n_tokens:
        yield []
        return
    yield from enumerate_labellings(n_tokens, max_length, n_kinds, start + 1)
    for end, kind in product(
        range(start + 1, min(start + max_length, n_tokens) + 1), range(n_kinds)
    ):
        for rest in enumerate_labellings(n_tokens, max_length, n_kinds, end):
            yield [(end, start, kind), *rest]


def test_patterns_match_reference_regexes():
    rng = random.Random(1)
    parts = [
        *"@@...+- ()aé_\n",
        "1",
        "07",
        "255",
        "256",
        "0000",
        "4111 1111",
        "b.c",
        "1.2.3",
    ]
    kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert find_patterns(text) == reference_patterns(text), text
        kinds |= {span.kind for span in find_patterns(text)}
    assert kinds == set(pii.PATTERN_KINDS)


@pytest.mark.parametrize("seed", range(5))
def test_expected_counts_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(1, 6, 3, 2))
    transitions = rng.normal(size=(2, 2))
    totals = []
    segment_counts = []
    transition_counts = []
    labellings = list(enumerate_labellings(6, 3, 2))
    for labelling in labellings:
        segment_counts.append(np.zeros_like(scores))
        transition_counts.append(np.zeros_like(transitions))
        for end, start, kind in labelling:
            segment_counts[-1][0, start, end - start - 1, kind] = 1
        for (end, _, prev_kind), (_, start, next_kind) in zip(labelling, labelling[1:]):
            transition_counts[-1][prev_kind, next_kind] += end == start
        totals.append(
            (segment_counts[-1] * scores).sum()
            + (transition_counts[-1] * transitions).sum()
        )

    for actual, counts in zip(
        crf.compute_expected_counts(scores, transitions),
        (segment_counts, transition_counts),
    ):
        assert actual == pytest.approx(
            np.average(counts, axis=0, weights=np.exp(totals))
        )
    segments = {
        (e, s, k, scores[0, s, e - s - 1, k])
        for labelling in labellings
        for e, s, k in labelling
    }
    best_path = crf.viterbi_decode(segments, transitions)
    assert [segment[:3] for segment in best_path] == labellings[np.argmax(totals)]


def test_held_out_accuracy():
    examples = make_examples(1500, seed=99)
    expected = {
        (line_index, span)
        for line_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    predicted = set(pii.default_model().find([line for line, _ in examples]))
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize("window_size", [40, 700, 5000])
def test_entities_do_not_depend_on_window_size(window_size):
    examples = [line for line, _ in make_examples(400, seed=5)]
    lines = [
        *examples[:50],
        " ".join(examples[50:300]),
        "",
        "x" * 9000 + " ".join(examples[300:]),
        examples[0],
    ]
    model = pii.default_model()
    assert list(model.find(lines, window_size)) == list(model.find(lines))


def test_redacts_hand_written_examples(spark):
    cases = {
        "Mail jo.doe@example.org, or call (202) 555-0143.": "Mail [EMAIL], or call [PHONE].",
        "😀\nfrom 192.0.2.17 1234567812345678 paid": "😀\nfrom [IP] [CARD] paid",
        "it is +1 (202) 555-0143 4111111111111111 now": "it is [PHONE] [CARD] now",
        "ask maría.p@example.org or jo [at] example [dot] org": "ask [EMAIL] or [EMAIL]",
        "the number 000-12-3456 is that of Dr. Jo Doe.": "the number [SSN] is that of Dr. [NAME].",
        "pay to XX00 1234 5678 9012 3456 78 today": "pay to [IBAN] today",
        f"use AKIA{'EXAMPLEX' * 2} there": "use [SECRET] there",
        'set token = "0123456789abcdef0123456789abcdef" first': 'set token = "[SECRET]" first',
    }
    non_pii_lines = [
        "On 2024-03-15 at 10:45 we sold 1,250 units for $19.99, up 12% from 2023.",
        "Licensed under the Apache License, Version 2.0. See section 4.1 and pages 120-135.",
        "The key to the secret garden has no name.",
    ]
    cases |= {line: line for line in non_pii_lines}
    docs = make_docs(spark, list(enumerate(cases)) + EDGE_CASE_ROWS)
    docs = docs.selectExpr("*", "length(text) AS n_chars", "1 AS found")
    expected = list(enumerate(cases.values())) + EDGE_CASE_ROWS
    assert collected(pii.redact(docs)) == sort_rows(
        (doc_id, text, None if text is None else len(text), 1)
        for doc_id, text in expected
    )


def test_searches_long_and_adversarial_texts_without_truncation(spark):
    fillers = [
        "a" * 500_000,
        "7" * 500_000,
        "12 " * 10_000,
        "a@" * 5000,
        "word 1\n" * 10_000,
    ]
    rows = [(n, f"{filler} or jo@example.org") for n, filler in enumerate(fillers)]
    for row in collect_dicts(pii.find_personal_data(make_docs(spark, rows))):
        end = len(rows[row["doc_id"]][1])
        assert {
            "kind": "email",
            "start": end - 14,
            "end": end,
            "by_pattern": True,
        } in row["spans"]
    assert collected(pii.find_personal_data(make_docs(spark, []))) == []


def test_trains_model_on_custom_data(spark):
    rows = [(f"badge B-{n} of 20", [("ssn", 6, 11)]) for n in range(100, 400)]
    rows += [(None, None), ("plain words", [])]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = pii.train(spark.createDataFrame(rows, schema), max_rows=250)
    redacted = pii.redact(make_docs(spark, [(1, "badge B-777 of 20")]), model)
    assert collected(redacted) == [(1, "badge [SSN] of 20")]


def test_trained_model_finds_entities_without_digits_or_cue_words(spark):
    rows = []
    for first, last in product(
        ("Ann", "Bob", "Carla", "Dieter"), ("Roe", "Poe", "Sample")
    ):
        name = f"{first} {last}"
        email = f"{first} at {last} dot org".lower()
        rows.append((f"{name} wrote back", [("name", 0, len(name))]))
        rows += [
            (f"ask {email} today", [("email", 4, 4 + len(email))]),
            ("We met at noon", []),
        ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = pii.train(spark.createDataFrame(10 * rows, schema))
    docs = make_docs(
        spark, [(1, "Jane Doe wrote\nThey left at dawn\nask jo at example dot org now")]
    )
    redacted = pii.redact(docs, model)
    assert collected(redacted) == [
        (1, "[NAME] wrote\nThey left at dawn\nask [EMAIL] now")
    ]


def test_pruning_keeps_all_segments_above_threshold(monkeypatch):
    monkeypatch.setattr(features, "_BOUNDS_AT_ONCE", 1000)
    tokens = features.TokenSequence([line for line, _ in make_examples(300, seed=7)])
    trained = pii.default_model()
    random_weights = (
        np.random.default_rng(1)
        .uniform(-1, 0.5, trained.weights.shape)
        .astype(np.float32)
    )
    thresholds = np.linspace(-1, 0, len(pii.KINDS))

    def get_spans_above_threshold(model, candidates):
        starts, ends, rows = map(np.concatenate, zip(*candidates))
        is_above = (model.scores(rows) > thresholds).any(axis=1)
        return set(zip(starts[is_above], ends[is_above]))

    for weights in (trained.weights, random_weights, np.zeros_like(random_weights)):
        model = crf.SemiMarkovCrf(weights, trained.transitions)
        expected = get_spans_above_threshold(model, tokens.candidates())
        assert (
            get_spans_above_threshold(model, tokens.promising(weights, thresholds))
            == expected
            != set()
        )


def test_tokenization_matches_reference_regex():
    rng = random.Random(2)
    parts = [
        *"aZ7é٣😀_.[( \t\0\x1c\xa0",
        "[at]",
        "(DOT]",
        " Dr",
        " is ",
        "ab",
        "señor",
        "AKIA",
    ]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        matches = list(re.finditer(r"(?i)[^\W_]+|[\[(](?:at|dot)[\])]|\S", text))
        start, end, tokens = features._split(text)
        descriptions, indices = features._describe_tokens(tokens)
        assert list(zip(start, end)) == [match.span() for match in matches]
        assert [descriptions[n] for n in indices] == [
            features._describe_token(m[0]) for m in matches
        ]


def test_query_extends_reference_patterns_on_sample_data(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_folder, "documents")
    }
    n_extra_spans = 0
    for row in collect_dicts(queries.personal_data(spark, sample_folder)):
        text = texts[row["doc_id"]]
        base_spans = [":".join(map(str, span)) for span in reference_patterns(text)]
        spans = set(row["spans"].split(",")) - {""}
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(base_spans).count(kind)
            for kind in pii.PATTERN_KINDS
        )
        assert set(base_spans) <= spans
        assert (
            not spans or base_spans or re.search(r"[0-9]{3}|token", text, re.IGNORECASE)
        )
        n_extra_spans += len(spans) - len(base_spans)
    assert n_extra_spans > 0
