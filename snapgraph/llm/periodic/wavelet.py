"""Wavelet tree for vectorized range successor queries."""

import numpy as np

# Sentinel returned when a range has no successor; larger than any text position.
NOT_FOUND = np.iinfo(np.int32).max

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _BitVector:
    """Packed bit vector with a precomputed rank (count of preceding ones) per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._n_zeros = len(bits) - np.count_nonzero(bits)

    def children(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to its left (0-bit) and right (1-bit) child ranges on the next level."""
        word_index = ranges >> 6
        rank = self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & _LOW_BIT_MASKS[ranges & 63]
        )
        return ranges - rank, self._n_zeros + rank


class WaveletTree:
    """Wavelet tree over non-negative integers, with one level per bit, most significant first.

    Each level stores its nodes contiguously, all left children first, as a single bit vector.
    """

    def __init__(self, values: np.ndarray):
        self._levels: dict[int, _BitVector] = {}
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels[bit] = _BitVector(is_set)
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successor(self, ranges: np.ndarray, lower_bound: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``lower_bound`` in ``values[ranges[0]:ranges[1]]``.

        Ranges with no such value give ``NOT_FOUND``.
        """
        n_smaller = self._count_below(ranges, lower_bound)
        exists = (n_smaller < ranges[1] - ranges[0]) & (
            lower_bound >> len(self._levels) == 0
        )
        successors = np.full(len(lower_bound), NOT_FOUND, np.int64)
        successors[exists] = self._nth_smallest(ranges[:, exists], n_smaller[exists])
        return successors

    def _count_below(self, ranges: np.ndarray, limit: np.ndarray) -> np.ndarray:
        count = np.zeros(len(limit), np.int64)
        for bit, level in self._levels.items():
            left, right = level.children(ranges)
            go_right = limit >> bit & 1
            count += go_right * (left[1] - left[0])
            ranges = left + go_right * (right - left)
        return count

    def _nth_smallest(self, ranges: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rank), np.int64)
        for bit, level in self._levels.items():
            left, right = level.children(ranges)
            go_right = (rank >= left[1] - left[0]).astype(np.int64)
            value |= go_right << bit
            rank = rank - go_right * (left[1] - left[0])
            ranges = left + go_right * (right - left)
        return value
