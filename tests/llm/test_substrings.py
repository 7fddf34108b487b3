import random
from collections import Counter

import pytest

from snapgraph.llm import queries
from snapgraph.llm.substrings import (
    level_lengths,
    remove_repeated_passages,
    repeats_by_length,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    COLLIDING_WORDS,
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    apply_random_edits,
    sort_rows,
    random_words,
    run_sql,
    words,
)


def brute_force_deduplicate(rows, window):
    def ngrams(tokens):
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    counts = Counter(ngram for _, text in rows for ngram in ngrams(words(text)))
    for doc_id, text in rows:
        tokens = words(text)
        starts = [i for i, ngram in enumerate(ngrams(tokens)) if counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(tokens), len(removed), [
            w for i, w in enumerate(tokens) if i not in removed
        ]


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(35, 8) == [9, 18, 35]
    assert level_lengths(4, 1) == [1, 2, 4]
    assert level_lengths(5, 8) == [5]


@pytest.mark.parametrize("window, shortest", [(35, 8), (7, 1), (1, 1)])
def test_matches_brute_force(spark, like_a_cluster, window, shortest):
    rng = random.Random(window)
    passage = random_words(rng, 80)
    long_doc = random_words(rng, 30_000)
    texts = [
        random_words(rng, 2 * n) + apply_random_edits(rng, passage, n % 4)
        for n in range(30)
    ]
    texts += [random_words(rng, 60, vocabulary=1) for _ in range(20)]
    texts += [
        long_doc,
        long_doc[500 : 500 + window],
        long_doc[900 : 899 + window],
        ["echo"] * (window + 1),
    ]
    texts += [["z" * 40 + suffix] * window for suffix in "ab"] + [
        2 * random_words(rng, 50)
    ]
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(text)) for n, text in enumerate(texts)
    ]
    rows += EDGE_CASE_ROWS

    docs = make_docs(spark, rows).selectExpr(
        "*", "1 AS block", "2 AS row", "3 AS n_words"
    )
    deduped_df = remove_repeated_passages(
        docs, window, shortest=shortest, block_bytes=20_000
    )
    actual = collected(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows((*r[:3], words(r[3])) for r in actual) == sort_rows(
        brute_force_deduplicate(rows, window)
    )


def test_preserves_whitespace_and_windows_do_not_span_documents(spark):
    rows = [
        (1, " keep\ta b  c\nthis\n"),
        (2, "a b c"),
        (3, "A b c a"),
        (4, "b c"),
        (5, None),
    ]
    deduped_df = remove_repeated_passages(make_docs(spark, rows), 3)
    assert collected(deduped_df, "doc_id", "spans", "text") == [
        (1, [{"start": 1, "end": 4}], " keep\tthis\n"),
        (2, [{"start": 0, "end": 3}], ""),
        (3, [], "A b c a"),
        (4, [], "b c"),
        (5, [], ""),
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    shared = random_words(random.Random(1), 34)
    text_a, text_b = (
        " ".join([*shared[:9], word, *shared[9:]]) for word in COLLIDING_WORDS
    )
    deduped_df = remove_repeated_passages(
        make_docs(spark, [(1, text_a), (2, text_b), (3, text_b)]), 35
    )
    assert collected(deduped_df, "doc_id", "n_removed") == [(1, 0), (2, 35), (3, 35)]


def test_span_offsets_are_relative_to_document_start(spark):
    rows = [(n, f"own{n} a b c") for n in range(40)]
    deduped_df = remove_repeated_passages(make_docs(spark, rows), 3)
    assert collected(deduped_df.select("spans").distinct()) == [
        ([{"start": 1, "end": 4}],)
    ]


def test_window_doubles_until_no_repeats_remain(spark):
    rng = random.Random(5)
    passage = random_words(rng, 45)
    texts = [
        random_words(rng, 9) + passage[n : 45 - n] + random_words(rng, 4)
        for n in range(0, 24, 2)
    ]
    texts += [passage[:12] + random_words(rng, 3) + passage[:12], ["echo"] * 21]
    rows = [
        (n, rng.choice([" ", "\n"]).join(text)) for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS

    repeats_df = repeats_by_length(
        make_docs(spark, rows).selectExpr("*", "1 AS window"), 5, shortest=2
    )
    repeated_word_counts = Counter()
    for doc_id, n_words, text, window in collected(repeats_df):
        assert len(words(text)) == n_words and text in dict(rows)[doc_id]
        repeated_word_counts[doc_id, window] += n_words
    assert repeated_word_counts == {
        (doc_id, window): n_removed
        for window in (5, 10, 20, 40, 80)
        for doc_id, _, n_removed, _ in brute_force_deduplicate(rows, window)
        if n_removed
    }
    assert max(window for _, window in repeated_word_counts) == 40


def test_empty_input_returns_empty_result(spark):
    assert collected(repeats_by_length(make_docs(spark, []))) == []
    assert collected(remove_repeated_passages(make_docs(spark, []))) == []


def test_query_matches_sql_and_scans_input_once(spark, sample_folder):
    result_df = queries.repeated_passages(spark, sample_folder)
    assert collected(result_df) == run_sql(sample_folder, queries.REPEATED_PASSAGES_SQL)
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
