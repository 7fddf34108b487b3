"""Minimum bin slack heuristic for bin packing, applied to a histogram of item lengths.

Each bin is seeded with the longest remaining item (Fleszar and Hindi, "New heuristics for
one-dimensional bin-packing", 2002). A subset-sum search over the available lengths then finds the
combination that leaves the least slack. That pattern is repeated for as many bins as the histogram
allows, so the running time depends on the capacity rather than the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A pattern repeated ``bins`` times; ``pieces`` maps each item length to its count per bin."""

    bins: int
    pieces: Counter


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover all items in ``histogram``, which maps length to count."""
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pieces = Counter({longest: 1}) + solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(n_bins, pieces)


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the items whose total length is closest to ``capacity`` without exceeding it.

    Bit ``n`` of the ``reachable`` bitset is set if a subset of the items seen so far sums to ``n``.
    Items are tried in ``histogram`` order; putting the longest first saves short items for later
    bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in histogram.items():
        if reachable >> capacity:
            break
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected
