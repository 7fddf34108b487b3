"""Vectorized byte pair encoding that applies merges to many words at once."""

import numpy as np
import pyarrow as pa

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, given in rank order as rows of ``left``, ``right`` and ``merged`` token IDs."""

    def __init__(self, rules: np.ndarray, n_ids: int):
        left, right, self._merged = np.asarray(rules, np.int64).reshape(-1, 3).T
        self._n_ids = n_ids
        keys = left * n_ids + right
        order = np.argsort(keys)
        # Append a sentinel larger than every key so that searches need no bounds check.
        self._keys = np.append(keys[order], n_ids * n_ids)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

        creation_rank = np.full(n_ids, -1)
        creation_rank[self._merged] = np.arange(len(keys))
        if np.any(
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(keys))
        ):
            raise ValueError("A merge uses a token that a later merge makes")

        # Collect the pairs of base symbols that meet at the boundary of some merge.
        first_symbol = list(range(n_ids))
        last_symbol = list(range(n_ids))
        boundary_pairs = []
        for a, b, merged_id in zip(
            left.tolist(), right.tolist(), self._merged.tolist(), strict=True
        ):
            boundary_pairs.append(last_symbol[a] * n_ids + first_symbol[b])
            first_symbol[merged_id], last_symbol[merged_id] = (
                first_symbol[a],
                last_symbol[b],
            )
        self._seams = np.unique([*boundary_pairs, n_ids * n_ids])

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to each word and return the token IDs and their word offsets.

        Each iteration merges all occurrences of each word's lowest-ranked pair, left to right, and
        drops finished words from the working arrays. Words are first split at positions that no
        merge can span, since long words would otherwise need one iteration per distinct pair.
        """
        symbols = symbols.astype(np.int64)
        is_start = np.zeros(len(symbols) + 1, bool)
        pair_keys = symbols[:-1] * self._n_ids + symbols[1:]
        is_start[1:-1] = (
            self._seams[_search_sorted(self._seams, pair_keys)] != pair_keys
        )
        is_start[offsets] = True

        # ``ranks[i]`` is the rank of the pair that starts at symbol ``i``.
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        self._rank_pairs(ranks, symbols, np.flatnonzero(~is_start[1:]))
        source_indices = np.arange(len(symbols))
        tokens = np.full(len(symbols), -1)
        while len(symbols):
            starts = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts[:-1]), np.diff(starts)
            )
            is_active = min_ranks != _NO_MERGE
            tokens[source_indices[~is_active]] = symbols[~is_active]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            is_active[pair_starts + 1] = False
            ranks[pair_starts] = -1
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            source_indices = source_indices[is_active]
            is_start = is_start[np.append(is_active, True)]

            merged_indices = np.flatnonzero(ranks < 0)
            ranks[merged_indices] = _NO_MERGE
            self._rank_pairs(
                ranks, symbols, merged_indices[~is_start[merged_indices + 1]]
            )
            self._rank_pairs(
                ranks, symbols, merged_indices[~is_start[merged_indices]] - 1
            )
        token_indices = np.flatnonzero(tokens >= 0)
        return tokens[token_indices], np.searchsorted(token_indices, offsets)

    def _rank_pairs(
        self, ranks: np.ndarray, symbols: np.ndarray, pair_starts: np.ndarray
    ) -> None:
        """Update ``ranks`` in place for the pairs at ``pair_starts``, using binary search."""
        keys = symbols[pair_starts] * self._n_ids + symbols[pair_starts + 1]
        indices = _search_sorted(self._keys, keys)
        ranks[pair_starts] = np.where(
            self._keys[indices] == keys, self._ranks[indices], _NO_MERGE
        )


def _search_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Binary search for ``keys``, deduplicating them first because their cardinality is low."""
    encoded = pa.array(keys).dictionary_encode()
    return np.searchsorted(sorted_values, encoded.dictionary.to_numpy())[
        encoded.indices.to_numpy()
    ]


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of consecutive starts (as in ``aaaa``)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
    )
    return starts[(starts - run_starts) % 2 == 0]
