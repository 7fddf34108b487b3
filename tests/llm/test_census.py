"""Test that corpus-wide counts are independent of the number of shuffle hops."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapgraph.llm import jaccard, substrings
from snapgraph.llm.support import buffers, census
from snapgraph.llm.support.words import WordIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    apply_random_edits,
    sort_rows,
    random_words,
    words,
)


def make_rows_with_duplicates():
    rng = random.Random(3)
    originals = [random_words(rng, rng.randint(30, 120)) for _ in range(25)]
    copies = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 2))
        for _ in range(35)
    ]
    return [*enumerate(map(" ".join, originals + copies)), *EDGE_CASE_ROWS]


def word_digests(texts):
    word_index = WordIndex(texts)
    return word_index.window_digests(np.arange(len(word_index)), 1)


def build_word_requests(layout, docs):
    def build_block_requests(block, rows, _):
        return layout.questions(block, word_digests(rows["text"]))

    return layout.each_block(docs, None, build_block_requests, census.MESSAGE_SCHEMA)


@pytest.mark.parametrize(("fan_out", "hops"), [(64, 1), (6, 2), (3, 3)])
def test_word_counts_match_reference(spark, fan_out, hops):
    rows = make_rows_with_duplicates()
    docs = make_docs(spark, rows)
    layout = census.Census.of(docs, 2000, fan_out)
    assert layout.hops == hops

    def lookup_counts(block, rows, responses):
        word_index = WordIndex(rows["text"])
        totals = census.counts(word_digests(rows["text"]), responses).astype(np.int64)
        return pa.table(
            {
                "text": rows["text"],
                "totals": buffers.to_lists(totals, word_index.bounds),
            }
        )

    responses = layout.answer(build_word_requests(layout, docs))
    counts_df = layout.each_block(
        docs, responses, lookup_counts, "text string, totals array<bigint>"
    )
    expected_counts = Counter(word for _, text in rows for word in words(text))
    expected = [
        (text or "", [expected_counts[word] for word in words(text)])
        for _, text in rows
    ]
    assert collected(counts_df) == sort_rows(expected)


def test_rows_per_sender_and_receiver_do_not_exceed_fan_out(spark):
    docs = make_docs(spark, make_rows_with_duplicates())
    requests = build_word_requests(census.Census.of(docs, 2000, fan_out=5), docs)
    for column in ("sender", "receiver"):
        n_groups, max_rows = (
            requests.groupBy(column).count().agg(F.count("*"), F.max("count")).first()
        )
        assert n_groups > 5 >= max_rows


def test_100_tb_input_requires_two_hops():
    n_blocks = 10**14 // buffers.SLICE_BYTES
    layout = census.Census.with_blocks(n_blocks)
    assert layout.hops == 2 and layout.fan_out <= census.FAN_OUT
    assert n_blocks <= layout.size < 1.001 * n_blocks


def test_repeated_passage_removal_is_independent_of_hop_count(spark):
    docs = make_docs(spark, make_rows_with_duplicates())
    single_hop_df = substrings.remove_repeated_passages(docs, 35)
    multi_hop_df = substrings.remove_repeated_passages(
        docs, 35, block_bytes=2000, fan_out=5
    )
    expected = collected(single_hop_df)
    assert any(n_removed for _, _, n_removed, *_ in expected)
    assert collected(multi_hop_df) == expected


def test_near_duplicate_groups_are_independent_of_hop_count(spark):
    docs = make_docs(spark, make_rows_with_duplicates())
    expected = collected(jaccard.JaccardJoin(docs).groups())
    assert any(doc_id != component for doc_id, _, component, _ in expected)
    assert (
        collected(jaccard.JaccardJoin(docs, block_bytes=2000, fan_out=5).groups())
        == expected
    )
