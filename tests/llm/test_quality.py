import random
import re
from collections import Counter

from snapgraph.llm import quality, queries
from tests.helpers import get_physical_plan, collect_dicts, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    sort_rows,
    random_words,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + step
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for step in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(doc_words),
        len("".join(doc_words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        " ",
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(200)))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (400, " ".join(random_words(rng, 200_000))),
        (401, "again\n" * 100_000),
    ]
    docs = make_docs(spark, rows).selectExpr(
        "*", "1 AS verdict", "2 AS kept", "3 AS n_words"
    )
    expected = sort_rows((doc_id, *brute_force_counts(text)) for doc_id, text in rows)
    assert collected(quality.assess_quality(docs), "doc_id", *COUNT_COLUMNS) == expected


def test_each_rule_flags_its_low_quality_example(spark):
    clean_words = random_words(random.Random(2), 120)
    lines = [" ".join(clean_words[i : i + 10]) for i in range(0, 120, 10)]
    # Each case corrupts the clean text to violate the named rule.
    invalid_texts = {
        "too_short": " ".join(clean_words[:49]),
        "repeated_words": " ".join(clean_words[:40] * 2 + clean_words[40:]),
        "word_length": " ".join(word * 4 for word in clean_words),
        "symbols": " | ".join(clean_words),
        "capitals": " ".join(clean_words).upper(),
        "letterless_words": " ".join(clean_words + list(map(str, range(1000, 1060)))),
        "stop_words": " ".join(word for word in clean_words if word.startswith("w")),
        "duplicate_lines": "\n".join(lines + ["menu"] * 15),
        "duplicate_line_chars": "\n".join([" ".join(clean_words)] * 2),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    invalid_texts["repeated_words"] += " " + " ".join(clean_words[:3])
    rows = list(
        enumerate(
            [*invalid_texts.values(), "\n".join(lines), " ".join(clean_words[:50])]
        )
    )
    docs = make_docs(spark, rows + EDGE_CASE_ROWS)
    failed_rules = dict(
        collected(quality.assess_quality(docs), "doc_id", "failed_rules")
    )
    assert list(invalid_texts) == [rule.name for rule in quality.RULES]
    assert all(
        name in failed_rules[doc_id] for doc_id, name in enumerate(invalid_texts)
    )
    assert collected(quality.filter_by_quality(docs)) == rows[-2:]


def test_custom_rules_and_empty_input(spark):
    rules = [quality.Rule("half", "n_symbols", "n_words", at_most=0.5)]
    docs = make_docs(spark, [(1, "a #"), (2, "a # #"), (3, None)])
    assert collected(quality.filter_by_quality(docs, rules), "doc_id") == [(1,), (3,)]
    assert collected(quality.assess_quality(make_docs(spark, []))) == []


def test_query_matches_labels_without_shuffle_or_python_udfs(spark, sample_folder):
    verdicts = queries.quality_verdicts(spark, sample_folder)
    labels = {
        row["doc_id"]: row["quality"] == 1
        for row in read_table_rows(sample_folder, "labels")
    }
    rows = collect_dicts(verdicts)
    for row in rows:
        base_failed = row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        assert row["base_failed"] == base_failed and not (base_failed and row["kept"])
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )
    assert not re.search("Exchange|Python|Arrow|Generate", get_physical_plan(verdicts))
