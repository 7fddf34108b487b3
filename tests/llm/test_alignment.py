"""Tests for token alignment. The texts defined here are synthetic."""

import hashlib
import random
import re
from collections import Counter
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from snapgraph.llm import alignment, queries
from snapgraph.llm.tokens.vocabulary import tokenizer_path
from tests.helpers import get_physical_plan, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    sort_rows,
    random_words,
)

COLUMNS = ("doc_id", "a_ids", "b_ids", "link_a", "link_b", "n_groups", "groups")

TRICKY_TEXTS = [
    " ",
    "a ",
    "  two  spaces   and a tail  ",
    "x" + " " * 40 + "y",
    "<|endoftext|> and <s>, </s> or <unk> <0x41>",
    "the mark \u2581 reads as a space",
    "it's 12,345.6 km\u00a0\u2014 ﬁne Ａ 日本語 🙂🙂\n\n\tend\r\n",
]


def files():
    return tokenizer_path(queries.BYTE_TOKENIZER), tokenizer_path(
        queries.SENTENCEPIECE_TOKENIZER
    )


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(str(files()[0]))
    byte_tokenizer.encode_special_tokens = True
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable_bytes = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(
            alphabet,
            printable_bytes + [n for n in range(256) if n not in printable_bytes],
        )
    )
    return (
        byte_tokenizer,
        char_to_byte,
        SentencePieceProcessor(model_file=str(files()[1])),
    )


def tokenize_both_sides(text):
    """Return the token IDs and the byte-to-token index mapping for each tokenizer."""
    byte_tokenizer, char_to_byte, sp_tokenizer = libraries()
    if not text:
        return [([], []), ([], [])]
    a_ids = byte_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b_ids = sp_tokenizer.encode(text)
    a_tokens = [
        bytes(map(char_to_byte.get, byte_tokenizer.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_tokens = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )
        for piece in sp_tokenizer.id_to_piece(b_ids)
    ]
    if not b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
        return [([], []), ([], [])]
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (a_tokens, b_tokens)
    )
    return list(zip((a_ids, b_ids), byte_to_token))


def align_by_byte(text):
    (a_ids, byte_to_a), (b_ids, byte_to_b) = tokenize_both_sides(text)
    links = sorted(set(zip(byte_to_a, byte_to_b)))
    groups = []
    for a, b in links:
        if not groups or (a not in groups[-1][0] and b not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][a], groups[-1][1][b] = str(a_ids[a]), str(b_ids[b])
    serialized_groups = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    return (
        a_ids,
        b_ids,
        [a for a, _ in links],
        [b for _, b in links],
        len(groups),
        serialized_groups,
    )


def expected_metrics(rows):
    aligned = [(doc_id, *align_by_byte(text)) for doc_id, text in rows]
    pairs_per_doc = [
        [(a[i], b[j]) for i, j in zip(link_a, link_b)]
        for _, a, b, link_a, link_b, *_ in aligned
    ]
    counts = Counter(pair for pairs in pairs_per_doc for pair in pairs)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return counts, sort_rows(
        (
            *(doc_id, len(a), len(b), n_groups, len(pairs)),
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for (doc_id, a, b, _, _, n_groups, groups), pairs in zip(aligned, pairs_per_doc)
    )


def make_mixed_rows():
    rng = random.Random(3)
    fragments = [*"ab  \n\t.,'é1ß日🙂", "the", "'s", "<s>", "\u00a0"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)
    ]
    texts = [
        *TRICKY_TEXTS,
        *random_texts,
        *(" ".join(random_words(rng, 40)) for _ in range(20)),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_links_and_groups_match_bytewise_reference(spark):
    rows = make_mixed_rows()
    docs = make_docs(spark, rows).selectExpr(
        "*", "1 AS groups", "2 AS a_ids", "3 AS start"
    )
    expected = sort_rows((doc_id, *align_by_byte(text)) for doc_id, text in rows)
    assert collected(alignment.align(docs, *files()), *COLUMNS) == expected


def test_text_that_does_not_round_trip_has_no_tokens(spark):
    aligned = alignment.align(
        make_docs(spark, [(1, "a\u2581b"), (2, "ab")], 1), *files()
    )
    assert [len(ids) for _, ids in collected(aligned, "doc_id", "a_ids")] == [0, 1]


def test_swapping_tokenizers_swaps_links(spark):
    docs = make_docs(spark, list(enumerate(TRICKY_TEXTS)))
    aligned = alignment.align(docs, *files())
    swapped = alignment.align(docs, *reversed(files()))
    assert collected(aligned, "link_a", "link_b") == collected(
        swapped, "link_b", "link_a"
    )


def test_aligns_long_text_without_truncation(spark):
    text = " ".join(random_words(random.Random(4), 250_000))
    rows = [(0, "short"), (1, text), (2, "short"), (3, text + " \u2581")]
    aligned = alignment.align(make_docs(spark, rows, 1), *files())
    actual = collected(aligned, *COLUMNS, "pairs", "pair_links")
    assert [row[:-2] for row in actual] == [
        (doc_id, *align_by_byte(text)) for doc_id, text in rows
    ]
    _, a_ids, b_ids, link_a, link_b, _, _, pairs, pair_links = actual[1]
    pair_counts = Counter(a_ids[a] << 32 | b_ids[b] for a, b in zip(link_a, link_b))
    assert list(zip(pairs, pair_links)) == sorted(pair_counts.items())


@pytest.mark.parametrize("max_frequent", [0, 20, 10**6])
def test_support_is_independent_of_max_frequent(spark, like_a_cluster, max_frequent):
    rows = make_mixed_rows()
    aligned = alignment.align(make_docs(spark, rows), *files())
    conflicting_df = aligned.selectExpr(
        "*", "7 AS row", "8 AS n_links", "9 AS `a.b`", "0 AS n_best"
    )
    support_df = alignment.with_support(conflicting_df, max_frequent)
    expected = sort_rows(
        (row[0], 7, 8, 9, *row[5:7]) for row in expected_metrics(rows)[1]
    )
    columns = ("doc_id", "row", "n_links", "`a.b`", "n_best", "count_sum")
    assert collected(support_df, *columns) == expected


def test_best_matches_returns_most_frequently_linked_token(spark):
    rows = make_mixed_rows()
    best_by_token = {}
    for (a, b), count in sorted(expected_metrics(rows)[0].items()):
        if b not in best_by_token or count > best_by_token[b][2]:
            best_by_token[b] = (b, a, count)
    matches = alignment.best_matches(alignment.align(make_docs(spark, rows), *files()))
    assert collected(matches) == sort_rows(best_by_token.values())


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "no tokens", "empty"]
)
def test_query_handles_edge_case_tables(spark, tmp_path, rows):
    make_docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collected(queries.token_alignment(spark, str(tmp_path)))
        == expected_metrics(rows)[1]
    )


def test_query_matches_reference_on_sample_data(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_folder, "documents")
    ]
    assert (
        collected(queries.token_alignment(spark, sample_folder))
        == expected_metrics(rows)[1]
    )


def test_align_does_not_shuffle(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    assert "Exchange" not in get_physical_plan(alignment.align(docs, *files()))


def test_rejects_unknown_tokenizer_file_type(spark):
    with pytest.raises(ValueError, match="ranks.txt"):
        alignment.align(make_docs(spark, []), files()[0], "ranks.txt")


def test_carry_over_distributes_values_evenly_across_links(spark):
    aligned = alignment.align(make_docs(spark, make_mixed_rows()), *files())
    loss_df = aligned.selectExpr("*", "transform(a_ids, id -> id % 7 - 3) AS loss")
    result_df = loss_df.withColumn("carried", alignment.carry_over(loss_df, "loss"))
    for row in result_df.collect():
        expected = [0.0] * len(row.b_ids)
        n_links = Counter(row.link_a)
        for a, b in zip(row.link_a, row.link_b):
            expected[b] += row.loss[a] / n_links[a]
        assert row.carried == pytest.approx(expected)
        assert sum(row.carried) == pytest.approx(sum(row.loss))


def test_carry_over_returns_null_on_length_mismatch(spark):
    aligned = alignment.align(make_docs(spark, [(1, "the cat")], 1), *files())
    loss_arrays = "array(array(1, 2), array(1, NULL), array(1), array(1, 2, 3), NULL, array(3, 4))"
    loss_df = aligned.selectExpr("*", f"explode({loss_arrays}) AS loss")
    actual = [
        row[0]
        for row in loss_df.select(alignment.carry_over(loss_df, "loss")).collect()
    ]
    assert actual == [[1, 2], [1, None], None, None, None, [3, 4]]
