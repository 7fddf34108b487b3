import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from snapgraph.llm import queries
from snapgraph.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    sketches,
)
from snapgraph.llm.support.words import WordIndex
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    COLLIDING_WORDS,
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    apply_random_edits,
    sort_rows,
    lower_ascii,
    random_words,
    words,
)


def shingles(text, length):
    tokens = words(lower_ascii(text))
    starts = range(max(len(tokens) - length + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + length]) for start in starts)


def links(sets, threshold):
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def brute_force_groups(rows, length, threshold):
    sets = [shingles(text, length) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for i, j, _ in links(sets, threshold):
        merged = groups[i] | groups[j]
        for idx in merged:
            groups[idx] = merged

    def min_doc_id(indices):
        return min(
            (rows[idx][0] for idx in indices if rows[idx][0] is not None), default=None
        )

    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            min_doc_id(group),
            min_doc_id(idx for idx in group if sets[idx] == shingle_set),
        )
        for (doc_id, _), shingle_set, group in zip(rows, sets, groups)
    )


def make_corpus(seed):
    """Generate near-duplicate clusters, a long chain of overlaps, and texts sharing a passage."""
    rng = random.Random(seed)
    texts = []
    for size in (1, 2, 4, 9, 12, 18, 33, 66, 130, 260, 3000):
        original = random_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 30))
            for _ in range(6)
        ]
    cluster_base = random_words(rng, 120)
    chain = random_words(rng, 400)
    shared_passage = random_words(rng, 70)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 6)) for _ in range(90)
    ]
    texts += [chain[start : start + 100] for start in range(0, 120, 4)]
    texts += [shared_passage + random_words(rng, rng.randint(1, 40)) for _ in range(40)]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([str.upper, str])(" ".join(text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 0.9, 1])
def test_similar_pairs_share_a_probe_and_satisfy_hamming_bound(threshold):
    texts = [text for _, text in make_corpus(seed=2)]
    config = sketches.SimilarityConfig(2, Fraction(str(threshold)))
    shingle_sets = sketches.ShingleSets(pa.chunked_array([texts]), 2)
    hashes_and_bounds = shingle_sets.hashes, shingle_sets.bounds
    segments = sketches.SketchSegments(*hashes_and_bounds, config)
    _, inverse, counts = np.unique(
        segments.keys, return_inverse=True, return_counts=True
    )
    probes, doc_indices = segments.probes(counts[inverse])
    folded_sketches = sketches.build_folded_sketches(*hashes_and_bounds, config)

    sets = [shingles(text, 2) for text in texts]
    assert np.diff(hashes_and_bounds[1]).tolist() == list(map(len, sets))
    for i, j, _ in links(sets, threshold):
        assert set(probes[doc_indices == i]) & set(probes[doc_indices == j])
        assert np.bitwise_count(folded_sketches[i] ^ folded_sketches[j]).sum() <= len(
            sets[i] ^ sets[j]
        )


@pytest.mark.parametrize("length, threshold, tile", [(3, 0.9, 2500), (5, 0.8, 1 << 20)])
def test_groups_and_pairs_match_brute_force(spark, length, threshold, tile):
    rows = (
        make_corpus(seed=length)
        + EDGE_CASE_ROWS
        + [(None, "one"), (9100, "ÉTÉ"), (9101, "été")]
    )
    docs = make_docs(spark, rows).selectExpr(
        "*", "1 AS digest", "2 AS row", "3 AS component_id"
    )
    join = JaccardJoin(docs, length, threshold, block_bytes=20_000, tile_shingles=tile)
    expected = brute_force_groups(rows, length, threshold)
    assert collected(join.groups()) == expected

    representative_ids = {row[3] for row in expected} - {None}
    representatives = sorted(
        {row for row in rows if row[0] in representative_ids and row[1]}
    )
    pairs = links([shingles(text, length) for _, text in representatives], threshold)
    assert collected(join.pairs()) == sort_rows(
        (representatives[i][0], representatives[j][0], score) for i, j, score in pairs
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    groups = near_duplicate_groups(
        make_docs(spark, rows), shingle_words=1, threshold=0.9
    )
    assert collected(groups, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = " ".join(random_words(random.Random(3), 100))
    rows = [
        (5, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text),
        (6, "other"),
    ]
    rows += [(7, None), (8, ""), (8, "")]
    deduplicated_df = drop_near_duplicates(
        make_docs(spark, rows).selectExpr("*", "1 AS leads", "2 AS doc")
    )
    expected = [(4, text + " more"), (6, "other"), (7, None), (8, ""), (8, "")]
    assert collected(deduplicated_df) == [(*row, 1, 2) for row in expected]


def test_empty_input_returns_no_groups(spark):
    assert collected(near_duplicate_groups(make_docs(spark, []))) == []


def test_hash_collisions_do_not_cause_false_matches(spark):
    word_a, word_b = COLLIDING_WORDS
    assert len(set(WordIndex(pa.array(COLLIDING_WORDS)).hashes)) == 1
    texts = [
        word_a,
        word_b,
        f"{word_a} {word_b}",
        f"{word_b} {word_a}",
        f"a b {word_a} c",
        f"a b {word_b} c",
        word_a,
    ]
    rows = list(enumerate(texts))
    for length in (1, 3):
        groups = near_duplicate_groups(make_docs(spark, rows), length, 0.9)
        assert collected(groups, "doc_id", "n_shingles", "component_id") == [
            row[:3] for row in brute_force_groups(rows, length, 0.9)
        ]


def test_query_matches_reference_on_sample_data(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_folder, "documents")
    ]
    assert collected(
        queries.near_duplicates(spark, sample_folder)
    ) == brute_force_groups(rows, 3, 0.9)
