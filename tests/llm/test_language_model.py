import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from snapgraph.llm import language_model, queries
from snapgraph.llm.language_model.network import Network
from tests.helpers import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    sort_rows,
    lower_ascii,
    random_words,
    words,
)

SMALL_SETTINGS = language_model.Settings(
    common_tokens=50, ending_classes=7, earlier_symbols=(4, 2)
)


def tokens(text):
    return [*words(lower_ascii(text)), None]


def random_network():
    rng = np.random.default_rng(0)
    network = Network(rng.dirichlet(np.ones(12)), SMALL_SETTINGS)
    network.weights[:, :-1] = rng.normal(0, 0.4, network.weights[:, :-1].shape)
    return network, rng


@pytest.mark.parametrize(
    "max_frequent", [1, 100, 1 << 22], ids=["joined", "mixed", "in memory"]
)
def test_counts_and_base_scores_match_brute_force(spark, max_frequent):
    rng = random.Random(1)
    train_rows = [
        (n, " ".join(random_words(rng, 80, 300)).title()) for n in range(40)
    ] + EDGE_CASE_ROWS
    rows = [
        *train_rows,
        (50, " ".join(random_words(rng, 50_000, 600))),
        (51, "ÉTÉ unseen"),
    ]
    model = language_model.train(
        make_docs(spark, train_rows), SMALL_SETTINGS, max_frequent=max_frequent
    )
    docs = make_docs(spark, rows).selectExpr("*", "1 AS row", "2 AS score")
    actual = collected(language_model.score(docs, model))

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens(text)),
        )
        for doc_id, text in rows
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-11
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def reference_score(text, counts, network):
    """Return the log10 probability of a text, computing a full softmax for each token."""

    def to_bytes(token):
        return (token or "").encode()

    def to_symbol(token):
        if token in common_tokens:
            return common_tokens.index(token)
        last_bytes = to_bytes(token)[:-4:-1].ljust(3, b"\0")
        suffix_hash = sum(byte * 257 ** (2 - i) for i, byte in enumerate(last_bytes))
        return len(common_tokens) + suffix_hash % SMALL_SETTINGS.ending_classes

    common_tokens = sorted(counts, key=lambda token: (-counts[token], to_bytes(token)))[
        : SMALL_SETTINGS.common_tokens
    ]
    masses = np.array(
        [0.0] * len(common_tokens) + [0.1] * SMALL_SETTINGS.ending_classes
    )
    for token, count in counts.items():
        masses[to_symbol(token)] += count + 0.1
    sizes = [
        len(masses),
        len(masses) + 2,
        *(n + 2 for n in SMALL_SETTINGS.earlier_symbols),
    ]
    output_embeddings, *context_embeddings = np.split(
        network.weights[:, :-1].astype(float), np.cumsum(sizes)[:-1]
    )

    score, history = 0.0, []
    for token in tokens(text):
        predicted = np.eye(SMALL_SETTINGS.dimensions)[0]
        for lag, vectors in enumerate(context_embeddings, 1):
            row = min(history[-lag], len(vectors) - 2) if lag <= len(history) else -1
            predicted += vectors[row]
        odds = masses * np.exp(output_embeddings @ predicted)
        history.append(symbol := to_symbol(token))
        score += math.log10(
            odds[symbol] / odds.sum() * (counts[token] + 0.1) / masses[symbol]
        )
    return score


def test_scores_match_full_softmax_regardless_of_partitioning(spark, configure):
    rng = random.Random(3)
    long_word = "Donaudampfschifffahrtsgesellschaftskapitän"
    rows = [
        (n, f" {long_word} ".join(random_words(rng, 60, 90))) for n in range(80)
    ] + EDGE_CASE_ROWS
    counts = Counter(token for _, text in rows for token in tokens(text))
    settings = replace(SMALL_SETTINGS, shard_bytes=20_000, rounds=2)
    weights = []
    for partitions in (1, 13):
        configure({"spark.sql.shuffle.partitions": str(partitions)})
        rng.shuffle(rows)
        model = language_model.train(make_docs(spark, rows, partitions), settings)
        weights.append(model.lookup.network.weights)
    assert np.array_equal(*weights)

    texts = [text for _, text in rows[:20]] + [
        None,
        f"unseen {long_word}s the {long_word}",
    ]
    actual = sorted(
        collected(language_model.score(make_docs(spark, enumerate(texts)), model))
    )
    expected = [reference_score(text, counts, model.lookup.network) for text in texts]
    assert [row[4] for row in actual] == pytest.approx(expected, rel=1e-5)


def test_probabilities_sum_to_one_in_every_context():
    network, _ = random_network()
    contexts = np.indices(network.context_shape).reshape(3, -1)
    normalizers = network.log_normalizers(contexts).reshape(network.context_shape)
    total = sum(
        unigram_prob
        * np.exp(
            network.log_gains(np.full(contexts.shape[1], symbol), contexts, normalizers)
        )
        for symbol, unigram_prob in enumerate(network.unigram)
    )
    assert total == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_difference_of_contrastive_objective():
    network, rng = random_network()
    symbols = rng.integers(12, size=(1, 6))
    noise = rng.integers(12, size=(1, 4))
    contexts = network.contexts(symbols[0], np.array([0, 2, 6]))

    def objective():
        def odds(targets):
            return (
                np.exp(
                    network.log_gains(
                        targets, contexts, np.zeros(network.context_shape)
                    )
                )
                / 4
            )

        noise_loss = sum(
            np.log1p(odds(np.full(6, symbol))).sum() for symbol in noise[0]
        )
        return -np.log1p(1 / odds(symbols[0])).sum() - noise_loss

    gradient = network.gradient(symbols, contexts[:, None], noise)
    step = rng.normal(0, 1e-3, gradient.shape)
    network.weights[:, :-1] += step
    objective_plus = objective()
    network.weights[:, :-1] -= 2 * step
    assert objective_plus - objective() == pytest.approx(
        2 * (gradient * step).sum(), rel=0.01
    )


def test_model_learns_word_order(spark):
    rng = random.Random(2)

    def make_cyclic_words():
        start = rng.randrange(30)
        return [f"w{(start + step) % 30}" for step in range(400)]

    train_docs = make_docs(
        spark, [(n, " ".join(make_cyclic_words())) for n in range(1500)]
    )
    test_words = make_cyclic_words()
    docs = make_docs(
        spark,
        [
            (1, " ".join(test_words)),
            (2, " ".join(rng.sample(test_words, len(test_words)))),
        ],
    )
    scores = language_model.score(
        docs, language_model.train(train_docs, SMALL_SETTINGS)
    )
    ordered, shuffled = collect_dicts(scores.orderBy("doc_id"))
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert ordered["perplexity"] < 2 and shuffled["perplexity"] > 30


def test_empty_tables(spark):
    model = language_model.train(make_docs(spark, []), SMALL_SETTINGS)
    assert collected(language_model.score(make_docs(spark, []), model)) == []
    (row,) = collect_dicts(
        language_model.score(make_docs(spark, [(1, "new words")]), model)
    )
    assert (row["n_tokens"], row["n_known"]) == (3, 0)
    assert (row["base_score"], row["perplexity"]) == pytest.approx((0, 7), abs=1e-4)


def test_query_beats_unigram_baseline_on_held_out_documents(spark, sample_folder):
    rows = collect_dicts(queries.language_model_scores(spark, sample_folder))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 10 == 0) for r in rows
    )
    n_train_tokens = sum(row["n_tokens"] for row in rows if not row["held_out"])
    assert {row["train_tokens"] for row in rows} == {n_train_tokens}
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
