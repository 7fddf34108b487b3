"""Remove passages that occur more than once in a corpus, found by level-wise doubling.

A window of words can only repeat if both of its halves do. So all short windows are counted over
the corpus, those made of two repeated halves are counted at twice the length, and so on up to
the full window. A block of documents in which no candidate survives asks nothing further. Longer
repeats are covered by their windows, so removal needs no further level;
:func:`repeats_by_length` doubles on until no candidate is left anywhere.

The shorter levels only rule windows out, and cost four bytes of shuffle per candidate. The last
level decides, by 128 bits of the SHA-256 digest of each surviving window's bytes.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.support import buffers, census, cluster, documents
from snapgraph.llm.support.words import WordIndex, window_hashes, count_remaining_words

_RESULT_SCHEMA = (
    f"row {documents.ROW_KEY_TYPE}, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, text string"
)
_PASSAGE_SCHEMA = f"row {documents.ROW_KEY_TYPE}, n_words bigint, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    shortest: int = 8,
    block_bytes: int = buffers.SLICE_BYTES,
    fan_out: int = census.FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document, so no tie-breaking is needed.
    Words are compared without normalization, ignoring the whitespace between them, and always
    against the original input. Doubling starts at ``shortest`` words or somewhat more. Like
    ``block_bytes`` and ``fan_out``, which configure :mod:`census` partitioning, it only affects
    performance.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (0-based word indices, end exclusive) and the remaining ``text`` with its original whitespace.
    Null text has no words and is returned as an empty string. Duplicate rows count as repeats, and
    other columns are not read. Long texts are processed whole, using about 30 times their size in
    memory.
    """
    layout = census.Census.of(docs, block_bytes, fan_out)
    return _run_prefix_doubling(
        docs, window, shortest, layout, _remove_repeated_spans, _RESULT_SCHEMA
    )


def repeats_by_length(
    docs: DataFrame,
    window: int = 50,
    *,
    shortest: int = 8,
    block_bytes: int = buffers.SLICE_BYTES,
) -> DataFrame:
    """Return the passages that would be removed at ``window``, ``2 * window``, ``4 * window``, etc.

    Useful for distinguishing boilerplate from duplicated documents and for tuning the window size.
    Each level searches only the previous level's passages, stopping when a level finds none.

    Returns one row per passage and level with ``doc_id``, ``n_words``, ``text`` and ``window``.
    Null, empty and unique texts produce no rows. Duplicate rows count as repeats, and each produces
    its own passages.
    """
    levels = []
    while not levels or not docs.isEmpty():
        layout = census.Census.of(docs, block_bytes)
        passages = _run_prefix_doubling(
            docs, window, shortest, layout, _extract_passages, _PASSAGE_SCHEMA
        )
        docs = cluster.checkpoint_and_cleanup(
            passages.withColumn("window", F.lit(window).cast("bigint"))
        )
        levels.append(docs)
        window = shortest = 2 * window
    return reduce(DataFrame.union, levels)


def _run_prefix_doubling(
    docs: DataFrame,
    window: int,
    shortest: int,
    layout: census.Census,
    output_fn: Callable,
    schema: str,
) -> DataFrame:
    """Run each level up to ``window``, then apply ``output_fn`` to each block and its final counts."""
    if window < 1 or shortest < 1:
        raise ValueError("window and shortest must be at least one word")
    responses = None
    for prev_length, length in pairwise([None, *level_lengths(window, shortest)]):
        request_fn = partial(
            _build_count_requests, layout, prev_length, length, length == window
        )
        responses = layout.answer(
            layout.each_block(docs, responses, request_fn, census.MESSAGE_SCHEMA)
        )
    result = layout.each_block(docs, responses, partial(output_fn, window), schema)
    return result.select(
        documents.doc_id_from_key("row").alias("doc_id"), *result.columns[1:]
    )


def level_lengths(window: int, shortest: int) -> list[int]:
    """Return lengths that double up to ``window``. Halves of an odd length overlap by one word."""
    half = (window + 1) // 2
    return (
        [*level_lengths(half, shortest), window]
        if shortest <= half < window
        else [window]
    )


def _build_count_requests(
    layout: census.Census,
    prev_length: int | None,
    length: int,
    is_final_level: bool,
    block: int,
    docs: pa.Table,
    responses: pa.Table | None,
) -> pa.Table:
    """Build count requests for the block's windows whose ``prev_length`` halves both repeat."""
    if prev_length and not len(responses):
        return responses
    words = WordIndex(docs["text"])
    is_candidate = count_remaining_words(words.bounds) >= length
    if prev_length:
        is_repeated = np.zeros(len(words) + length - prev_length, bool)
        is_repeated[_find_repeated_starts(words, prev_length, False, responses)] = True
        is_candidate &= is_repeated[: len(words)] & is_repeated[length - prev_length :]
    starts = np.flatnonzero(is_candidate)
    requests = layout.questions(block, _keys(words, starts, length, is_final_level))
    if not len(starts):
        return requests
    passthrough = census.make_passthrough_message(
        block, np.packbits(is_candidate).tobytes()
    )
    return pa.concat_tables([requests, passthrough])


def _keys(
    words: WordIndex, starts: np.ndarray, length: int, is_final_level: bool
) -> np.ndarray:
    """Return each window's aggregation key: a digest at the final level, otherwise a hash."""
    if is_final_level:
        return words.window_digests(starts, length)
    return window_hashes(words.hashes, length)[starts]


def _find_repeated_starts(
    words: WordIndex, length: int, is_final_level: bool, responses: pa.Table
) -> np.ndarray:
    """The first words of the windows that were asked for and found more than once."""
    if not len(responses):
        return np.empty(0, np.int64)
    starts = np.flatnonzero(
        np.unpackbits(
            np.frombuffer(census.read_passthrough_payload(responses), np.uint8)
        )
    )
    return starts[
        census.counts(_keys(words, starts, length, is_final_level), responses) > 1
    ]


def _merge_repeated_spans(
    words: WordIndex, window: int, responses: pa.Table
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent repeated windows into (document index, start, end) arrays."""
    starts = _find_repeated_starts(words, window, True, responses)
    doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    is_span_start = (np.diff(starts, prepend=0) > window) | (
        np.diff(doc_idx, prepend=-1) > 0
    )
    return (
        doc_idx[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
    )


def _extract_passages(
    window: int, block: int, docs: pa.Table, responses: pa.Table
) -> pa.Table:
    """Return the text of each repeated span in the block."""
    words = WordIndex(docs["text"])
    doc_idx, starts, ends = _merge_repeated_spans(words, window, responses)
    byte_offsets = np.column_stack([words.starts[starts], words.ends[ends - 1]]).ravel()
    gaps_and_spans = buffers.to_binary(words.data, np.append(0, byte_offsets))
    texts = gaps_and_spans.take(np.arange(1, len(byte_offsets), 2)).view(pa.string())
    return pa.table(
        {"row": docs["row"].take(doc_idx), "n_words": ends - starts, "text": texts}
    )


def _remove_repeated_spans(
    window: int, block: int, docs: pa.Table, responses: pa.Table
) -> pa.Table:
    """Remove the repeated spans from the block's texts."""
    words = WordIndex(docs["text"])
    doc_idx, starts, ends = _merge_repeated_spans(words, window, responses)
    span_offsets = np.searchsorted(starts, words.bounds)

    # Also remove each span's trailing whitespace, up to the next word or the end of the text.
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    cut_starts = words.starts[starts]
    cut_ends = np.minimum(next_word_starts, words.text_ends[doc_idx])
    mask_deltas = np.zeros(len(words.data), np.int8)
    for positions, delta in (
        (words.text_starts, 1),
        (words.text_ends, -1),
        (cut_starts, -1),
        (cut_ends, 1),
    ):
        mask_deltas[positions] += delta
    output_bytes = words.data[np.cumsum(mask_deltas, dtype=np.int8) > 0]
    output_offsets = buffers.sizes_to_offsets(words.text_ends - words.text_starts)
    output_offsets -= buffers.sizes_to_offsets(cut_ends - cut_starts)[span_offsets]

    doc_starts = words.bounds[doc_idx]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "row": docs["row"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(buffers.sizes_to_offsets(ends - starts)[span_offsets]),
            "spans": buffers.to_lists(spans, span_offsets),
            "text": buffers.to_binary(output_bytes, output_offsets).view(pa.string()),
        }
    )
