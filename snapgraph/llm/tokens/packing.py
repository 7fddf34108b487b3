"""Pack documents into fixed-capacity training sequences, splitting only those that exceed it.

Spark computes a histogram of piece lengths, :mod:`bin_slack` builds a bin-packing plan from it, and
Spark then assigns each piece to a slot by its rank among pieces of the same length. The plan covers
the whole corpus, so no sequences are wasted at partition boundaries, and its size is bounded by
the capacity.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.support import buffers, cluster, documents
from snapgraph.llm.tokens import bpe, vocabulary
from snapgraph.llm.tokens.bin_slack import PackingPattern, plan_bins
from snapgraph.operators.ranking import with_row_numbers
from snapgraph.sources.scratch import materialize_bucketed, release

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
# Broadcast plans with up to this many slots (48 bytes each) to avoid join skew on common lengths.
_BROADCAST_SLOTS = 500_000

# Pieces per block. A block comes from one task, is stored together, and gets its placements in one row.
BLOCK_PIECES = 1 << 13


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the IDs into pieces of at most ``capacity``.

    ``tokenizer_path`` may point to any ``tokenizers`` file. Returns ``doc_id``, ``piece``
    (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32 bytes). Null or empty text
    produces one piece containing only ``end_id``, and duplicate rows each produce their own pieces.
    Other columns are ignored. Long texts are encoded in one pass, using about 20 times their size
    in memory.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = vocabulary.share(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.get_worker_encoder(
            bpe.fastest_encoder, tokenizer_broadcast
        )
        for batch in buffers.slice_batches(batches, 2 * buffers.SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = buffers.sizes_to_offsets(-(-doc_lengths // capacity))
            doc_indices = buffers.parent_indices(piece_offsets)
            piece_indices = buffers.places(piece_offsets)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": buffers.to_binary(
                        ids, buffers.sizes_to_offsets(piece_lengths)
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(documents.doc_id(), documents.text()).mapInArrow(
        tokenize_batches, schema
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Pieces of equal
    length are assigned in ``doc_id``, ``piece`` order, and duplicate rows are placed separately.
    """
    pieces = pieces.drop("sequence_id", "offset")
    checkpointed_df = cluster.checkpoint_with_row_ids(
        pieces.select("length", "doc_id", "piece", F.struct("*").alias("columns")),
        "row",
    )
    # Out-of-range lengths are grouped under null, so this collects at most ``capacity + 1`` rows.
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(checkpointed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slot_table = _build_slot_table(plan_bins(histogram, capacity))
    slots_df = pieces.sparkSession.createDataFrame(slot_table)
    if len(slot_table) <= _BROADCAST_SLOTS:
        slots_df = F.broadcast(slots_df)

    order_by = [F.asc_nulls_last("doc_id"), "piece", "row"]
    ranked_df = with_row_numbers(
        checkpointed_df, "rank", order_by, within=["length"], start=0
    )
    release(checkpointed_df)
    return (
        ranked_df.join(slots_df, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "columns.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    Read a sequence's tokens with ``numpy.frombuffer(ids, "<u4")``. ``offsets`` and ``doc_ids`` are
    parallel arrays holding each piece's start position and source document.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run :func:`pack` and :func:`assemble_sequences`, shuffling the token IDs once instead of twice.

    The IDs are materialized by the tasks that produced them, and only the piece lengths are ranked
    and packed. The placements are then joined back to the IDs. Columns not produced by
    :func:`tokenize_into_pieces` are ignored.
    """
    numbered_df = pieces.selectExpr(
        "doc_id", "piece", "length", "ids", "monotonically_increasing_id() AS row"
    )
    blocks_df = numbered_df.withColumn("block", F.expr(f"row DIV {BLOCK_PIECES}"))
    bucketed_df = materialize_bucketed(
        blocks_df, "block", max(pieces.rdd.getNumPartitions(), 1), gathered=True
    )
    sorted_slots = F.sort_array(
        F.collect_list(F.struct("row", "sequence_id", "offset"))
    )
    slots_df = (
        pack(bucketed_df.drop("ids"), capacity)
        .groupBy("block")
        .agg(sorted_slots.alias("places"))
    )
    slot = F.expr(f"places[int(row % {BLOCK_PIECES})]")
    packed_df = bucketed_df.join(
        cluster.checkpoint_and_cleanup(slots_df).hint("merge"), "block"
    ).withColumn("own", slot)
    return assemble_sequences(
        packed_df.select("doc_id", "ids", "own.sequence_id", "own.offset")
    )


def _build_slot_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per pattern and piece length, mapping a rank range to sequences and offsets."""
    rows, next_rank, first_sequence = [], {}, 0
    for n_bins, length_counts in patterns:
        offset = 0
        for length, count in sorted(length_counts.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n_bins * count
            rows.append(
                (length, first_rank, next_rank[length], count, first_sequence, offset)
            )
            offset += length * count
        first_sequence += n_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
