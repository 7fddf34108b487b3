"""Internal pattern matching: find other occurrences of a block of text within a given window.

The occurrences of a block form a contiguous range of the suffix array. Finding the first one at
or after a given position is therefore a range successor query, answered by a wavelet tree over
that array.
"""

from collections.abc import Iterator

import numpy as np

from snapgraph.llm.periodic.wavelet import WaveletTree


class SuffixArrayIndex:
    """Suffix array index over ``symbols``. The first and last symbols must be unique sentinels.

    ``names[k][i]`` is the rank of suffix ``i`` by its first ``2 ** k`` symbols: the start of the
    suffix array range that shares this prefix. On the last level, all ranks are distinct.
    """

    def __init__(self, symbols: np.ndarray):
        self.names: list[np.ndarray] = []
        suffixes = np.arange(len(symbols), dtype=np.int32)
        ranks = np.empty_like(suffixes)
        tied = suffixes.copy()
        keys = symbols
        # Prefix doubling. Each round re-sorts only the ranges whose suffixes are still tied.
        while len(tied):
            order = np.argsort(keys)
            suffixes[tied] = suffixes[tied[order]]
            is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
            ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
            tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
            starts = suffixes[tied]
            length = 1 << len(self.names)
            keys = (
                ranks[starts].astype(np.int64) * len(symbols) + ranks[starts + length]
            )
            self.names.append(ranks.copy())
        self._tree = WaveletTree(suffixes)

    def match_after(self, position: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length at ``position`` and ``position + shift``."""
        end = position.astype(np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            end += (ranks[end] == ranks[end + shift]) << level
        return end - position

    def match_before(self, position: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length before ``position`` and ``position + shift``."""
        start = position.astype(np.int64)
        for level in reversed(range(len(self.names))):
            start -= self.block_before_matches(level, start, shift) << level
        return position - start

    def block_before_matches(
        self, level: int, position: np.ndarray, shift: np.ndarray
    ) -> np.ndarray:
        """Check whether the ``2 ** level`` symbols before ``position`` recur at offset ``shift``."""
        ranks = self.names[level]
        start = np.maximum(position - (1 << level), 0)
        return ranks[start] == ranks[start + shift]

    def progressions(
        self, level: int, starts: np.ndarray, min_shift: int, max_shift: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Find repeats of ``2 ** level``-symbol blocks at shifts ``min_shift`` to ``max_shift``.

        Yields arithmetic progressions as (block start, first shift, step, count). The first two
        occurrences determine the step, and the progression extends while the text keeps that
        period. A window as wide as its block contains at most one progression, so few iterations
        are needed.
        """
        range_starts = self.names[level][starts]
        sizes = np.bincount(self.names[level])[range_starts]
        starts = starts[sizes > 1]
        ranges = np.stack([range_starts, range_starts + sizes])[:, sizes > 1]
        lower_bound = min_shift
        while len(starts):
            first = self._tree.successor(ranges, starts + lower_bound) - starts
            in_window = first <= max_shift
            starts = starts[in_window]
            ranges = ranges[:, in_window]
            first = first[in_window]
            step = self._tree.successor(ranges, starts + first + 1) - starts - first
            has_next = first + step <= max_shift
            extension = np.zeros_like(first)
            extension[has_next] = self.match_after(
                (starts + first)[has_next], step[has_next]
            ) - (1 << level)
            count = 1 + np.minimum(step + extension, max_shift - first) // step
            yield starts, first, step, count
            lower_bound = (first + (count - 1) * step + 1)[has_next]
            starts = starts[has_next]
            ranges = ranges[:, has_next]
