"""Shingle sets, their parity sketches, and the bounds that make the sketch join exact.

In a parity sketch, each shingle flips the bit indexed by its hash. Shared shingles flip the same
bits, so the Hamming distance between two sketches is at most the size of the symmetric difference
of their sets. This holds at any sketch width, and two widths are used:

- The full sketch has one bit per 64-bit hash value. It is split into equal *segments*, each stored
  as the XOR of the positions of its set bits. Sketches at distance ``d`` differ in at most ``d``
  segments, so by the pigeonhole principle they agree on at least one of any ``d + 1``.
- The *folded* sketch has about two bits per shingle, and its Hamming distance is computed directly.

The number of segments needed depends on set size, so sets are joined per size *band*, spanning one
power of two to the next. Each pair is joined in the band of its smaller set.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapgraph.llm.support import buffers
from snapgraph.llm.support.words import (
    WordIndex,
    mix64,
    window_hashes,
    exact_window_ids,
    count_remaining_words,
)

# Extra segments let a set skip those that are frequent because of boilerplate.
_SEGMENTS_PER_DIFFERENCE = 2
# At this width, bit collisions cancel out about 6% of the maximum allowed difference.
_FOLDED_BITS_PER_DIFFERENCE = 16
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``shingle_words``) and minimum Jaccard similarity (``threshold``)."""

    shingle_words: int
    threshold: Fraction

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of the given ``size``."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can match a set of the given ``size``."""
        return size * self.threshold.denominator // self.threshold.numerator


class ShingleSets:
    """The distinct shingles of a batch of texts. Those of text ``t`` span ``bounds[t:t + 2]``.

    ASCII letters are lowercased. A text with fewer than ``length`` words forms a single shingle.
    ``numbers`` holds the shingle IDs, sorted ascending within each text. Within the batch, two
    shingles have the same ID if and only if they have the same words.
    """

    def __init__(self, texts: pa.ChunkedArray, length: int):
        self._words = WordIndex(pc.ascii_lower(texts))
        self._length = length
        word_counts = np.diff(self._words.bounds)
        padding = np.where(word_counts > 0, np.maximum(length - word_counts, 0), 0)
        self._filled_at = np.repeat(self._words.bounds[1:], padding)
        encoded = self._words.spaced.dictionary_encode()
        self._spellings = pa.concat_arrays([pa.array([b" "]), encoded.dictionary])
        self._word_numbers = np.insert(
            encoded.indices.to_numpy() + 1, self._filled_at, 0
        )

        padded_bounds = buffers.sizes_to_offsets(word_counts + padding)
        starts = np.flatnonzero(count_remaining_words(padded_bounds) >= length)
        keys = buffers.parent_indices(padded_bounds)[starts] << 32
        keys |= exact_window_ids(self._word_numbers, length)[starts]
        keys, first_indices = np.unique(keys, return_index=True)
        self._starts = starts[first_indices]
        self.numbers = keys.astype(np.uint32)
        self.bounds = np.searchsorted(keys >> 32, np.arange(len(word_counts) + 1))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each shingle, stable across tasks. Colliding shingles flip the same bit."""
        word_hashes = np.insert(self._words.hashes, self._filled_at, 0)
        return window_hashes(word_hashes, self._length)[self._starts]

    def digest(self, text_idx: int) -> bytes:
        """Return a 128-bit truncated SHA-256 of a text's shingle strings, ordered by hash."""
        text_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        starts = self._starts[text_slice][np.argsort(self.hashes[text_slice])]
        hasher = sha256()
        for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
            positions = starts[offset : offset + _SHINGLES_PER_BATCH, None] + np.arange(
                self._length
            )
            words = self._spellings.take(self._word_numbers[positions.ravel()])
            hasher.update(buffers.from_binary(words)[0])
        return hasher.digest()[:16]


class SketchSegments:
    """Full sketches of a batch of sets, segmented once per size band in which a set may match.

    Sketch ``s`` belongs to set ``owner[s]`` and has the segments ``keys[bounds[s]:bounds[s + 1]]``,
    of which up to ``tolerance[s]`` may differ from those of a matching set. Each key also encodes
    its band and position.
    """

    def __init__(
        self,
        shingle_hashes: np.ndarray,
        set_bounds: np.ndarray,
        similarity: SimilarityConfig,
    ):
        sizes = np.diff(set_bounds)
        bands_per_set = (
            _size_band(sizes)
            - _size_band(similarity.smallest_partner(sizes))
            + (sizes > 0)
        )
        sketch_bounds = buffers.sizes_to_offsets(bands_per_set)
        self.owner = buffers.parent_indices(sketch_bounds)
        band_offset = buffers.places(sketch_bounds)
        set_size = sizes[self.owner]
        band = _size_band(set_size) - band_offset
        band_max_size = (2 << band) - 1

        max_match_size = np.where(
            band_offset == 0, similarity.largest_partner(set_size), band_max_size
        )
        self.tolerance = similarity.max_difference(set_size, max_match_size)
        band_max_difference = similarity.max_difference(
            band_max_size, similarity.largest_partner(band_max_size)
        )
        n_segments = _SEGMENTS_PER_DIFFERENCE * (band_max_difference + 1)
        self.bounds = buffers.sizes_to_offsets(n_segments)

        shingle_idx = np.repeat(set_bounds[self.owner], set_size) + buffers.places(
            buffers.sizes_to_offsets(set_size)
        )
        bit_positions = shingle_hashes[shingle_idx]
        high_bits = (bit_positions >> np.uint64(33)).astype(np.int64)
        segment_idx = np.repeat(self.bounds[:-1], set_size) + (
            high_bits * np.repeat(n_segments, set_size) >> 31
        )
        segment_ids = buffers.places(self.bounds) * 64 + np.repeat(band, n_segments)
        self.keys = mix64(segment_ids.astype(np.uint64))
        np.bitwise_xor.at(self.keys, segment_idx, bit_positions)
        self.keys = mix64(self.keys)

    def probes(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select join keys by prefix filtering on ``counts``; return the keys and their set indices.

        A sketch's prefix is its ``tolerance + 1`` rarest keys. All sketches use the same ordering,
        so the rarest key shared by two matching sets is in both prefixes. Keys that occur only
        once count toward the prefix but need no join, which alone prunes most documents.
        """
        sketch_idx = buffers.parent_indices(self.bounds)
        n_needed = (
            self.tolerance
            + 1
            - np.diff(buffers.sizes_to_offsets(counts == 1)[self.bounds])
        )
        shared_idx = np.flatnonzero((counts > 1) & (n_needed[sketch_idx] > 0))
        shared_idx = shared_idx[
            np.lexsort(
                (self.keys[shared_idx], counts[shared_idx], sketch_idx[shared_idx])
            )
        ]
        rank = buffers.places(
            buffers.sizes_to_offsets(np.bincount(sketch_idx[shared_idx]))
        )
        probe_idx = shared_idx[rank < n_needed[sketch_idx[shared_idx]]]
        return self.keys[probe_idx], self.owner[sketch_idx[probe_idx]]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def build_folded_sketches(
    shingle_hashes: np.ndarray, bounds: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return one row of 64-bit words per set, wide enough to separate near misses from matches."""
    mean_size = len(shingle_hashes) // (len(bounds) - 1)
    max_difference = similarity.max_difference(mean_size, mean_size)
    width = _FOLDED_BITS_PER_DIFFERENCE * max_difference // 64 + 1
    sketches = np.zeros((len(bounds) - 1) * width, np.uint64)
    word_idx = (
        buffers.parent_indices(bounds) * width
        + (shingle_hashes >> np.uint64(6)).astype(np.int64) % width
    )
    np.bitwise_xor.at(
        sketches, word_idx, np.uint64(1) << (shingle_hashes & np.uint64(63))
    )
    return sketches.reshape(-1, width)
