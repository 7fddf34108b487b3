import math
import random

import pytest

from snapgraph.llm import queries, search
from tests.llm.corpus import collected, sort_rows, run_sql


def make_vectors(spark, rows):
    rows = [(*row, "clash", "clash") for row in rows]
    schema = "vec_id bigint, embedding array<double>, vector string, score string"
    return search.quantize(spark.createDataFrame(rows, schema))


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbors = []
    for query_id, query in set(vectors):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        neighbors += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(neighbors)


def test_handles_ties_and_edge_case_vectors_across_tiles_and_passes(
    spark, like_a_cluster
):
    rng = random.Random(1)
    rows = [
        (n, [rng.choice([-0.3, 0.0, 0.004, 0.25]) for _ in range(4)]) for n in range(60)
    ]
    rows += [(n, [0.25, 0.25, 0.25, 0.25]) for n in range(100, 130)]
    rows += [
        (-1, []),
        (-2, [1.0]),
        (-2, [1.0]),
        (-2, [0.5, 1.0]),
        (-3, [0.0] * 4),
        (None, [1.0]),
    ]
    rows += [(201, None), (202, [1.0, None]), (203, [math.nan]), (204, [-math.inf])]
    vectors = make_vectors(spark, rows)
    actual = search.top_k(vectors, vectors, 5, block_rows=25, bits_per_pass=6)
    assert collected(actual) == brute_force_top_k(rows, 5)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0])], [(1, [3e6, 1 / 256]), (2, [3e6, 3 / 256]), (3, [3e6, 2 / 256])]],
    ids=["empty", "alone", "few and too large for doubles"],
)
def test_fewer_candidates_than_k(spark, rows):
    vectors = make_vectors(spark, rows)
    assert collected(
        search.top_k(vectors, vectors, 5, bits_per_pass=16)
    ) == brute_force_top_k(rows, 5)


def test_blocks_of_wide_vectors_are_sized_in_bytes(spark):
    rng = random.Random(2)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(3072)]) for n in range(30)]
    vectors = make_vectors(spark, rows)
    block_bytes = 10 * 3072 * 8
    assert search._compute_block_stats(vectors, 16384, block_bytes)[0] == 3
    actual = search.top_k(
        vectors, vectors, 5, block_bytes=block_bytes, bits_per_pass=16
    )
    assert collected(actual) == brute_force_top_k(rows, 5)


def test_vectors_are_shuffled_once_regardless_of_pass_count(
    spark, like_a_cluster, task_metrics
):
    vector_expr = "transform(sequence(1, 512), n -> xxhash64(id, n) % 200) AS vector"
    vectors = spark.range(1000).selectExpr("id AS vec_id", vector_expr)
    results, shuffle_bytes = [], []
    for bits_per_pass in (13, 7):
        with task_metrics() as tasks:
            settings = {"block_rows": 400, "bits_per_pass": bits_per_pass}
            actual = search.top_k(vectors.filter("vec_id < 20"), vectors, 5, **settings)
            results.append(collected(actual))
        shuffle_bytes.append(
            sum(t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks)
        )
    assert len(results[0]) == 100 and results[0] == results[1]
    assert shuffle_bytes[1] < 1.1 * shuffle_bytes[0]


def test_raises_when_scores_could_overflow(spark):
    vectors = make_vectors(spark, [(1, [1e30]), (2, [1e30])])
    with pytest.raises(ValueError, match="overflow"):
        search.top_k(vectors, vectors, 1)


def test_query_matches_reference_sql(spark, sample_folder):
    actual = queries.nearest_vectors(spark, sample_folder)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collected(actual) == run_sql(sample_folder, queries.NEAREST_VECTORS_SQL)
