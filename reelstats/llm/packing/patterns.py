"""Plan sequence packing from a histogram of piece lengths.

Each pattern is repeated as many times as the counts allow, so the cost depends on the sequence
capacity rather than on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_SIZE = 3
# The combination cache is cleared, and rebuilt on demand, once it exceeds this many lengths.
_MAX_INDEXED_LENGTHS = 20_000_000


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, each with one piece per entry of ``lengths``."""

    lengths: tuple[int, ...]
    copies: int


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use each piece once: exact fits first, then best fit for the rest.

    When pieces are scarce, filling one gap with several of them can leave other gaps unfilled.
    A plan is therefore built for each maximum complement size, and the one with the fewest
    sequences is returned.
    """
    plans = (
        _plan_greedy(counts, capacity, size)
        for size in range(MAX_COMPLEMENT_SIZE, 0, -1)
    )
    return min(plans, key=lambda patterns: sum(pattern.copies for pattern in patterns))


def _plan_greedy(
    counts: Mapping[int, int], capacity: int, max_size: int
) -> list[PackingPattern]:
    """Start each sequence with the longest piece left and fill its gap with the fewest pieces."""
    index = _PieceIndex(counts, capacity)
    patterns = []
    leftovers = Counter()
    for length in sorted(counts, reverse=True):
        while index.available[length]:
            prefix = index.opening(capacity)
            complement = index.complement(
                capacity - sum(prefix), max_size, reserved=prefix
            )
            if complement is None:
                leftovers[length] += index.consume((length,)).copies
            else:
                patterns.append(index.consume(prefix + complement))
    return patterns + _best_fit_decreasing(leftovers, capacity)


class _PieceIndex:
    """Available piece counts, with a hash index from a sum to its combinations of lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self.available[list(counts)] = list(counts.values())
        self._index: dict[tuple[int, int], np.ndarray] = {}
        self._indexed_lengths = 0

    def opening(self, capacity: int) -> tuple[int, ...]:
        """Select the longest piece, then more while the gap is too wide to have many exact fits."""
        lengths: list[int] = []
        for length in np.flatnonzero(self.available)[::-1].tolist():
            needed = (capacity - sum(lengths)) // length - (MAX_COMPLEMENT_SIZE - 1)
            lengths += [length] * min(max(needed, not lengths), self.available[length])
            if needed <= self.available[length]:
                break
        return tuple(lengths)

    def complement(
        self, gap: int, max_size: int, reserved: tuple[int, ...]
    ) -> tuple[int, ...] | None:
        """Return up to ``max_size`` lengths that sum to ``gap``, or None if there are none.

        Prefers the most plentiful of the smallest combinations, to conserve rare lengths.
        """
        if gap == 0:
            return ()
        unreserved = self.available - np.bincount(
            reserved, minlength=len(self.available)
        )
        for size in range(1, max_size + 1):
            combos = self._combinations(size, gap)
            needed = (combos[:, None] == combos[None]).sum(axis=0)
            max_copies = (unreserved[combos] // needed).min(axis=0)
            if max_copies.any():
                return tuple(combos[:, max_copies.argmax()].tolist())
        return None

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove as many full copies of ``lengths`` as are available and return the pattern."""
        distinct, needed = np.unique(lengths, return_counts=True)
        copies = int((self.available[distinct] // needed).min())
        self.available[distinct] -= copies * needed
        return PackingPattern(lengths, copies)

    def _combinations(self, size: int, total: int) -> np.ndarray:
        """Return the combinations of ``size`` available lengths that sum to ``total``.

        Each column is one combination, in descending order of length.
        """
        if (size, total) not in self._index:
            if self._indexed_lengths > _MAX_INDEXED_LENGTHS:
                self._index, self._indexed_lengths = {}, 0
            self._index[size, total] = self._enumerate(size, total)
            self._indexed_lengths += self._index[size, total].size
        combos = self._index[size, total]
        self._index[size, total] = combos[:, self.available[combos].all(axis=0)]
        return self._index[size, total]

    def _enumerate(self, size: int, total: int) -> np.ndarray:
        if size == 1:
            return np.array([[total]])
        lengths = np.flatnonzero(self.available[:total]).astype(np.int32)
        choices = [lengths[lengths * size >= total], lengths[lengths * 2 < total]][
            : size - 1
        ]
        leading = np.stack(np.meshgrid(*choices, indexing="ij")).reshape(size - 1, -1)
        combos = np.vstack([leading, total - leading.sum(axis=0, dtype=np.int32)])
        return combos[:, (combos[-1] > 0) & (np.diff(combos, axis=0) <= 0).all(axis=0)]


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that can fit it."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next((g for g in range(length, capacity) if by_gap.get(g)), capacity)
            prefix, copies = (
                by_gap[gap].pop() if gap < capacity else PackingPattern((), remaining)
            )
            count = min(gap // length, remaining)
            filled = min(copies, remaining // count)
            by_gap[gap - count * length].append(
                PackingPattern(prefix + (length,) * count, filled)
            )
            if prefix and filled < copies:
                by_gap[gap].append(PackingPattern(prefix, copies - filled))
            remaining -= filled * count
    return [pattern for patterns in by_gap.values() for pattern in patterns]
