"""Compute the probability of each text under a trained language model.

The network predicts the probability of a token's symbol. A suffix class splits its probability
among its tokens in proportion to their smoothed counts, so the model covers a training vocabulary
of any size. Counts of frequent tokens come from a broadcast lookup, and the rest from a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.language_model.symbols import tokenize
from snapgraph.llm.language_model.training import LanguageModel, ScoringModel
from snapgraph.llm.support import buffers, cluster, documents

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_gains double, "
    "rare array<binary>"
)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs`` with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the text including its end token, and ``perplexity`` is
    derived from it. ``base_score`` is the log10 probability under a smoothed unigram model with a
    single unknown token. ``n_known`` counts the tokens seen in training.

    A null or empty text has only the end token. Rows are scored independently, and only the ID
    and text columns are read. Long texts are not split and need about 20 times their size in
    memory.
    """
    settings = model.lookup.network.settings
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.lookup)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            yield _score_batch(batch, broadcast_model.value)

    texts = docs.select(documents.doc_id(), documents.text())
    scored = cluster.checkpoint_with_row_ids(
        texts.mapInArrow(score_partition, _SCORE_SCHEMA), "row"
    )

    # Correct for rare tokens, which were scored as unknown above. Decimals make the sum
    # independent of row order.
    log_correction = F.log10(1 + F.col("n") / settings.smoothing).cast(
        "decimal(18, 14)"
    )
    rare_stats = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(
            model.counts.select("token", log_correction.alias("above_unknown")), "token"
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum("above_unknown").cast("double").alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))

    def log_smoothed_total(n_unknown: int) -> float:
        return math.log10(
            model.n_tokens + settings.smoothing * (model.n_distinct + n_unknown)
        )

    n_tokens = F.col("n_tokens")
    log_prob = (
        log_counts
        - n_tokens * log_smoothed_total(settings.ending_classes)
        + F.col("log_gains")
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - n_tokens * log_smoothed_total(1)).alias("base_score"),
        log_prob.alias("score"),
        F.pow(10, -log_prob / n_tokens).alias("perplexity"),
    )


def _score_batch(batch: pa.RecordBatch, model: ScoringModel) -> pa.RecordBatch:
    network = model.network
    tokens, offsets = tokenize(batch["text"])
    symbols = model.alphabet.symbols(tokens)
    gains = network.log_gains(
        symbols, network.contexts(symbols, offsets), model.log_normalizers
    )
    indices = pc.index_in(tokens, model.frequent["token"].combine_chunks())
    counts = model.frequent["n"].combine_chunks().take(indices).fill_null(0).to_numpy()
    rare_offsets = buffers.sizes_to_offsets(counts == 0)[offsets]
    log_counts = np.log10(counts + network.settings.smoothing)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - rare_offsets),
            "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
            "log_gains": np.add.reduceat(gains, offsets[:-1]) / math.log(10),
            "rare": buffers.to_lists(tokens.filter(counts == 0), rare_offsets),
        }
    )
