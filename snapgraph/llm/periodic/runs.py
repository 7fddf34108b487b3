"""Detect runs: maximal periodic word sequences that span at least two full periods.

In a run of period ``q``, at least ``q`` consecutive words equal those ``q`` positions later. They
contain a full *dyadic block*, of length ``L = 2 ** k`` and aligned to a multiple of ``L``, if
``2L - 1 <= q``. Each such block is therefore searched for at offsets ``2L - 1`` to ``4L - 2``
(:mod:`matching`). The offset of each occurrence is a candidate period, and the match is then
extended in both directions. This finds every run, takes ``n log n`` steps for ``n`` words, and
compares the actual words rather than their hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.periodic.matching import SuffixArrayIndex
from snapgraph.llm.support import buffers, cluster, documents
from snapgraph.llm.support.words import WordIndex

MIN_WORDS = 12

_RESULT_SCHEMA = """n_words bigint, n_dropped bigint, text string,
    runs array<struct<start: bigint, length: bigint, period: bigint>>"""

# Texts are indexed in batches of up to this size, so that the index still fits in the CPU cache.
_SLICE_BYTES = 1 << 20


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, the collapsed ``text`` and ``runs`` per row.

    Each run has a 0-based ``start`` word, a ``length`` of at least ``min_words``, and its smallest
    ``period``, which is at most half its length. Runs may overlap or nest, and are sorted by
    start, then period. A word is dropped, along with the preceding whitespace, if it falls after
    the first period of any run containing it. All other whitespace is preserved.

    Null or empty text yields no runs and an empty string. Duplicate rows are processed
    independently, other columns are not read, and empty input gives empty output. No shuffle is
    required. Long texts are indexed in full, using about 200 bytes per word.
    """
    detected = docs.select(
        documents.doc_id(), _detect_runs(docs, min_words).alias("found")
    )
    return detected.select("doc_id", "found.*")


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse the runs in each text as in :func:`find_runs`, preserving all other columns.

    Null texts and texts without runs are returned unchanged.
    """
    wrapped = documents.wrap(docs).withColumn("found", _detect_runs(docs, min_words))
    return documents.unwrap(
        wrapped, F.when(F.col("found.n_dropped") > 0, F.col("found.text"))
    )


def _detect_runs(docs: DataFrame, min_words: int) -> Column:
    if min_words < 2:
        raise ValueError("A run has at least two words")
    cluster.ship_library(docs.sparkSession)

    @F.arrow_udf(_RESULT_SCHEMA)
    def detect_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in buffers.slice_batches(
            (pa.record_batch({"text": b}) for b in batches), _SLICE_BYTES
        ):
            yield _search_batch(WordIndex(batch["text"]), min_words)

    return detect_runs_udf(documents.text())


def _search_batch(words: WordIndex, min_words: int) -> pa.StructArray:
    # Text ``t`` lies between separators ``t`` and ``t + 1``.
    separators = words.bounds + np.arange(len(words.bounds))
    start, end, period = _find_runs(
        SuffixArrayIndex(_symbols(words, separators)), min_words
    )
    text_ids = np.searchsorted(separators, start) - 1
    runs = pa.StructArray.from_arrays(
        [start - separators[text_ids] - 1, end - start, period],
        ["start", "length", "period"],
    )
    drop_start_counts = np.bincount(
        start + period - text_ids - 1, minlength=len(words) + 1
    )
    drop_end_counts = np.bincount(end - text_ids - 1, minlength=len(words) + 1)
    drop_mask = np.cumsum(drop_start_counts - drop_end_counts)[:-1] > 0
    columns = {
        "n_words": np.diff(words.bounds),
        "n_dropped": np.diff(buffers.sizes_to_offsets(drop_mask)[words.bounds]),
        "text": _drop_words(words, drop_mask),
        "runs": buffers.to_lists(runs, np.searchsorted(start, separators)),
    }
    return pa.record_batch(columns).to_struct_array()


def _symbols(words: WordIndex, separators: np.ndarray) -> np.ndarray:
    """Encode words as integer IDs scoped to their text, giving each separator a unique ID."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    word_bytes = buffers.to_binary(words.data, offsets).take(
        np.arange(0, 2 * len(words), 2)
    )
    text_ids = buffers.parent_indices(words.bounds)
    size = separators[-1] + 1
    symbols = np.arange(size)
    word_ids = word_bytes.dictionary_encode().indices.to_numpy()
    symbols[np.arange(len(words)) + text_ids + 1] = (text_ids + 1) * size + word_ids
    return symbols


def _find_runs(index: SuffixArrayIndex, min_length: int) -> np.ndarray:
    """Return the start, end and smallest period of every run, sorted by start and period."""
    pos, period = np.concatenate(
        [np.empty((2, 0), np.int64), *_generate_candidates(index, min_length)], 1
    )
    start = pos - index.match_before(pos, period)
    end = pos + period + index.match_after(pos, period)
    runs = np.stack([start, end, period])[
        :, end - start >= np.maximum(min_length, 2 * period)
    ]
    # Multiples of a run's period match the same range, so deduplicate, keeping the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _generate_candidates(
    index: SuffixArrayIndex, min_length: int
) -> Iterator[np.ndarray]:
    """Yield (block start, shift) pairs where a block recurs but the preceding block does not."""
    # At least half of any run recurs, so blocks that fit in half the minimum run length cover all
    # short periods.
    min_level = ((min_length + 3) // 4).bit_length() - 1
    for level in range(min_level, len(index.names) - 1):
        length = 1 << level
        block_starts = np.arange(0, len(index.names[level]), length)
        min_shift = 1 if level == min_level else 2 * length - 1
        max_shift = 4 * length - 2
        for starts, first, step, count in index.progressions(
            level, block_starts, min_shift, max_shift
        ):
            offsets = buffers.sizes_to_offsets(count)
            parents = buffers.parent_indices(offsets)
            candidates = np.stack(
                [
                    starts[parents],
                    first[parents] + step[parents] * buffers.places(offsets),
                ]
            )
            yield candidates[:, ~index.block_before_matches(level, *candidates)]


def _drop_words(words: WordIndex, drop_mask: np.ndarray) -> pa.Array:
    """Remove the words selected by ``drop_mask``, which must not include any text's first word."""
    cut_points = words.ends[
        np.flatnonzero(np.diff(drop_mask, prepend=False, append=False)) - 1
    ]
    boundaries = np.sort(
        np.concatenate([words.text_starts, cut_points, words.text_ends])
    )
    retained_slices = buffers.to_binary(words.data, boundaries).take(
        np.arange(0, len(boundaries), 2)
    )
    data, offsets = buffers.from_binary(retained_slices)
    first_slice_indices = np.searchsorted(
        boundaries[::2], np.append(words.text_starts, len(words.data))
    )
    return buffers.to_binary(data, offsets[first_slice_indices]).view(pa.string())
