"""Train the language model on all texts of a corpus.

Spark counts every token. The network is then trained by iterative parameter mixing (McDonald,
Hall and Mann, 2010): in each round, every shard trains a copy of the current model on its own
texts, and the results are averaged. Shards are assigned by content hash and have the same target
size in any corpus, so the updates depend on neither the partitioning nor the cluster size.

Only fixed-size arrays are collected to the driver; the token counts stay in a DataFrame.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.llm.language_model.network import Network, Settings
from snapgraph.llm.language_model.symbols import (
    Vocabulary,
    get_suffix_classes,
    tokenize,
)
from snapgraph.llm.support import buffers, cluster, documents
from snapgraph.sources.scratch import release

# Weight deltas are rounded to a multiple of this, so their float64 sum is order-independent.
_QUANTIZATION_STEP = 2.0**-30
# Number of parts the weights are split into. Each part is summed by a separate task.
_N_PARTS = 64
_CONTEXTS_PER_TASK = 8192


@dataclass(frozen=True)
class ScoringModel:
    """The state broadcast to scoring tasks, including the network and ``frequent`` token counts."""

    alphabet: Vocabulary
    network: Network
    log_normalizers: np.ndarray
    frequent: pa.Table


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the count ``n`` of every training ``token``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lookup: ScoringModel


def train(
    docs: DataFrame, settings: Settings = Settings(), *, max_frequent: int = 1 << 22
) -> LanguageModel:
    """Train a language model on every token of ``docs``, including those of duplicate rows.

    Tokens with a relative frequency above ``1 / max_frequent`` are kept in memory, so there are
    fewer than ``max_frequent`` of them. The most frequent of these become the network's common
    tokens. The model does not depend on how ``docs`` is ordered or partitioned. Only the ID and
    text columns are read, and an empty input gives a model with no known tokens.
    """
    spark = docs.sparkSession
    cluster.ship_library(spark)
    texts = docs.select(documents.row_key(), documents.text())
    counts = cluster.checkpoint_and_cleanup(
        _count_tokens(texts, settings.ending_classes)
    )

    class_totals, class_distinct = np.zeros((2, settings.ending_classes), np.int64)
    for suffix_class, *stats in (
        counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    ):
        class_totals[suffix_class], class_distinct[suffix_class] = stats
    n_tokens = int(class_totals.sum())
    frequent = (
        counts.filter(F.col("n") > n_tokens // max_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    common = frequent.slice(0, settings.common_tokens)
    vocab = Vocabulary(
        pa.array(common["token"].to_pylist(), pa.binary()), settings.ending_classes
    )

    # Each suffix class covers its tokens outside the common set, plus one unknown token.
    common_mass = common["n"].to_numpy() + settings.smoothing
    class_mass = class_totals + settings.smoothing * (class_distinct + 1)
    class_mass -= np.bincount(
        common["ending"].to_numpy(), common_mass, settings.ending_classes
    )
    masses = np.concatenate([common_mass, class_mass])

    network = Network(masses / masses.sum(), settings)
    _train_network(network, vocab, texts, n_tokens)
    scoring_model = ScoringModel(
        vocab,
        network,
        _compute_log_normalizers(spark, network),
        frequent.select(["token", "n"]),
    )
    return LanguageModel(
        counts.select("token", "n"), n_tokens, int(class_distinct.sum()), scoring_model
    )


def _count_tokens(texts: DataFrame, n_classes: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches, 2 * buffers.SLICE_BYTES):
            tokens, counts = pc.value_counts(tokenize(batch["text"])[0]).flatten()
            suffix_classes = get_suffix_classes(tokens, n_classes)
            yield pa.record_batch(
                {"token": tokens, "ending": suffix_classes, "n": counts}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token binary, ending bigint, n bigint"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("n").alias("n"))


def _train_network(
    network: Network, vocab: Vocabulary, texts: DataFrame, n_tokens: int
) -> None:
    """Train in rounds that grow geometrically, from one shard to most of the shards.

    Small early rounds establish a common embedding space before many shards train independently.
    """
    settings = network.settings
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(n_bytes / settings.shard_bytes)
    sharded = texts.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)))
    round_ends = (
        np.unique(np.ceil(np.geomspace(n_shards, 1, settings.rounds)))
        .astype(int)
        .tolist()
    )
    # Checkpoint the early rounds' texts to avoid a full corpus scan in each of those rounds.
    early_texts = cluster.checkpoint_and_cleanup(
        sharded.filter(F.col("shard") < max(round_ends[:-1], default=0))
    )
    for start, end in pairwise([0, *round_ends]):
        round_texts = (sharded if end == n_shards else early_texts).filter(
            F.col("shard").between(start, end - 1)
        )
        _train_round(network, vocab, round_texts, n_tokens * (end - start) / n_shards)
    release(early_texts)


def _train_round(
    network: Network, vocab: Vocabulary, texts: DataFrame, expected_tokens: float
) -> None:
    """Update the weights with the mean of the per-shard deltas, weighted by token count."""
    spark = texts.sparkSession
    seed = network.settings.seed
    broadcast_model = spark.sparkContext.broadcast((network, vocab))
    part_offsets = np.linspace(0, network.weights.size, _N_PARTS + 1).astype(np.int64)
    schema = "part bigint, tokens bigint, change binary"

    def train_shard(key: tuple, rows: pa.Table) -> pa.Table:
        base_network, vocab = broadcast_model.value
        local_network = copy.deepcopy(base_network)
        rng = np.random.default_rng([seed, key[0].as_py()])
        n_tokens = 0
        sorted_rows = documents.sort_by_row_key(rows).combine_chunks()
        for batch in buffers.slice_batches(sorted_rows.to_batches()):
            tokens, offsets = tokenize(batch["text"])
            symbols = vocab.symbols(tokens)
            n_tokens += len(symbols)
            local_network.learn(symbols, local_network.contexts(symbols, offsets), rng)
        weighted_delta = (local_network.weights - base_network.weights).ravel() * (
            n_tokens / expected_tokens
        )
        delta = buffers.to_binary(
            np.round(weighted_delta / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
            part_offsets,
        )
        return pa.table(
            {"part": range(_N_PARTS), "tokens": [n_tokens] * _N_PARTS, "change": delta}
        )

    # Shards are small but compute-heavy, so fix the partition count to stop AQE coalescing them.
    repartitioned = texts.repartition(cluster.get_shuffle_partitions(spark), "shard")
    deltas = repartitioned.groupBy("shard").applyInArrow(train_shard, schema)
    sums = (
        deltas.groupBy("part")
        .applyInArrow(_sum_batches, schema)
        .toArrow()
        .sort_by("part")
    )
    if len(sums):
        delta, _ = buffers.from_binary(sums["change"], np.float64)
        scale = expected_tokens / sums["tokens"][0].as_py()
        network.weights += scale * delta.reshape(network.weights.shape)
    broadcast_model.unpersist()


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_delta, n_tokens = 0.0, 0
    for batch in batches:
        deltas = buffers.from_binary(batch["change"], np.float32)[0].reshape(
            len(batch), -1
        )
        total_delta += deltas.sum(axis=0, dtype=np.float64)
        n_tokens += pc.sum(batch["tokens"]).as_py()
    sums = {
        "part": batch["part"][:1],
        "tokens": [n_tokens],
        "change": [total_delta.tobytes()],
    }
    yield pa.record_batch(sums)


def _compute_log_normalizers(spark: SparkSession, network: Network) -> np.ndarray:
    """Compute log Z for every possible context."""
    shape = network.context_shape
    broadcast_network = spark.sparkContext.broadcast(network)

    def add_log_z(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = np.array(np.unravel_index(batch["id"].to_numpy(), shape))
            yield batch.append_column(
                "log_z", pa.array(broadcast_network.value.log_normalizers(contexts))
            )

    n_contexts = math.prod(shape)
    context_ids = spark.range(
        n_contexts, numPartitions=math.ceil(n_contexts / _CONTEXTS_PER_TASK)
    )
    table = context_ids.mapInArrow(add_log_z, "id bigint, log_z double").toArrow()
    broadcast_network.unpersist()
    return table.sort_by("id")["log_z"].to_numpy().reshape(shape)
