import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
from tokenizers import Tokenizer

from snapgraph.llm import queries
from snapgraph.llm.tokens import packing
from snapgraph.llm.tokens.bin_slack import solve_subset_sum, plan_bins
from snapgraph.llm.tokens.vocabulary import tokenizer_path
from tests.helpers import get_physical_plan, collect_dicts, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    sort_rows,
    random_words,
)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.PACKING_TOKENIZER)))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = [*encoding.ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def validated_sequence_sizes(placements):
    """Return the token count of each sequence, asserting that it has no gaps or overlaps."""
    sizes = defaultdict(int)
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == sizes[row["sequence_id"]]
        sizes[row["sequence_id"]] += row["length"]
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def test_subset_sum_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        length_counts = {
            length: rng.randint(0, 3) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randrange(70)
        choices = product(
            *(range(0, size * count + 1, size) for size, count in length_counts.items())
        )
        chosen = solve_subset_sum(length_counts, capacity)
        assert chosen <= Counter(length_counts)
        assert sum(chosen.elements()) == max(
            total for total in map(sum, choices) if total <= capacity
        )


def test_bin_plan_beats_greedy_packing_and_does_not_grow_with_counts():
    # Always taking the longest piece that fits would leave 3 + 3 + 3, and need 2.1 billion bins.
    billion = 10**9
    patterns = list(plan_bins({5: billion, 4: billion, 3: 3 * billion, 2: billion}, 10))
    assert [sum(pattern.pieces.elements()) for pattern in patterns] == [10, 10, 10]
    assert sum(pattern.bins for pattern in patterns) == 2 * billion


@pytest.mark.parametrize("broadcast", [True, False])
def test_packs_every_piece_exactly_once(spark, like_a_cluster, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(packing, "_BROADCAST_SLOTS", 0)
    rng = random.Random(2)
    rows = [(n, " ".join(random_words(rng, rng.randrange(30)))) for n in range(150)]
    rows += [(n, "a hot length") for n in range(200, 300)] + EDGE_CASE_ROWS
    rows += [
        (300, "a " * 63),
        (301, "a " * 64),
        (302, " ".join(random_words(rng, 5000))),
    ]
    docs = make_docs(spark, rows).selectExpr("*", "1 AS length")
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path(queries.PACKING_TOKENIZER), 64, end_id=1
    )
    packed = packing.pack(
        pieces.selectExpr("*", "'x' AS rank", "'y' AS row", "-1 AS offset"), 64
    )
    assert collected(packed, *pieces.columns) == sort_rows(expected_pieces(rows, 64))
    assert ("BroadcastHashJoin [length" in get_physical_plan(packed)) == broadcast

    placements = collect_dicts(packed)
    sizes = validated_sequence_sizes(placements)
    assert max(sizes) <= 64 and len(sizes) <= 1.02 * sum(sizes) / 64 + 1
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(packing.assemble_sequences(packed))
    }
    for row in placements:
        assert sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])


def test_pack_sequences_matches_two_step_packing_and_shuffles_token_ids_once(
    spark, like_a_cluster, monkeypatch, task_metrics
):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 64)
    random_hex_expr = "array_join(transform(sequence(1, length DIV 8), n -> sha2(id || ' ' || n, 256)), '')"
    pieces = spark.range(900, numPartitions=3).selectExpr(
        "nullif(id, 5) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 800, 8 * (1 + pmod(hash(id), 500))) AS length",
        "id",
    )
    pieces = pieces.selectExpr(
        "*", f"unhex({random_hex_expr}) AS ids", "'x' AS row", "'y' AS block"
    )
    with task_metrics() as tasks:
        actual = collected(packing.pack_sequences(pieces, 4096))
    assert actual == collected(packing.assemble_sequences(packing.pack(pieces, 4096)))
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 1.1 * sum(len(ids) for _, ids, _, _ in actual)


def test_training_sequences_contain_all_sample_tokens(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_folder, "documents")
    ]
    actual = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in collected(
            queries.training_sequences(spark, sample_folder)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 4096])
    ]
    assert sort_rows(actual) == sort_rows(
        piece[::4] for piece in expected_pieces(rows, 4096)
    )


def test_handles_empty_tables_and_rejects_oversized_pieces(spark):
    assert (
        collected(packing.pack(queries.training_pieces(make_docs(spark, [])), 8)) == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_query_matches_reference_on_sample_data(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_folder, "documents")
    ]
    placements = collect_dicts(queries.packed_pieces(spark, sample_folder))
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 4096)
    ]
    assert sort_rows(tuple(row.values())[:5] for row in placements) == sort_rows(
        expected
    )
    sizes = validated_sequence_sizes(placements)
    assert max(sizes) <= 4096 and len(sizes) <= sum(sizes) // 4096 + 2
