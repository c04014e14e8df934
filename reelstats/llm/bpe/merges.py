"""Exact BPE: merge the lowest-rank adjacent pair, leftmost first, until no rule applies."""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from reelstats.llm.ragged import Ragged

# Longer words are merged one at a time using a heap, to avoid time quadratic in their length.
MAX_VECTORIZED_SYMBOLS = 64


class MergeRules:
    """A vocabulary's merge rules ``(left id, right id, merged id)``, highest priority first."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._no_rule = len(rules)
        self._pairs = pd.Index(np.fromiter(self._rank_of, np.int64))
        self._ranks = np.array([*self._rank_of.values(), self._no_rule], np.int32)
        self._merged = np.array([merged for *_, merged in rules], np.uint32)

    def apply(self, words: Ragged) -> Ragged:
        """Return the token ids of each word. Each word is a non-empty row of single-byte ids."""
        lengths = words.lengths
        long_idx = np.flatnonzero(lengths > MAX_VECTORIZED_SYMBOLS)
        results = [
            (
                long_idx,
                Ragged.of_lists([self._merge_one(words[i].tolist()) for i in long_idx]),
            )
        ]

        # Process words of equal width as one matrix. Each merge reduces the width by one, so the
        # merged rows are batched with the words whose initial length is that new width.
        max_width = min(lengths.max(initial=1), MAX_VECTORIZED_SYMBOLS)
        word_idx = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.uint32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_idx = np.flatnonzero(lengths == width)
            new_symbols = words.take(new_idx).values.reshape(-1, width)
            new_ranks = np.full(new_symbols.shape, self._no_rule, np.int32)
            new_ranks[:, :-1] = self._rank(new_symbols[:, :-1], new_symbols[:, 1:])
            word_idx = np.concatenate([word_idx, new_idx])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack([ranks, new_ranks])

            positions = ranks.argmin(axis=1)
            active = ranks[np.arange(len(positions)), positions] != self._no_rule
            tokens = symbols[~active].ravel()
            results.append(
                (
                    word_idx[~active],
                    Ragged(tokens, np.arange(0, tokens.size + 1, width)),
                )
            )
            word_idx = word_idx[active]
            symbols, ranks = self._merge_at(
                symbols[active], ranks[active], positions[active]
            )
        return Ragged.assemble(results)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_at(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at each row's position; ``ranks[:, i]`` ranks the pair ``(i, i + 1)``."""
        rows = np.arange(len(positions))
        width = symbols.shape[1] - 1
        merged = self._merged[ranks[rows, positions]]
        prefix_mask = np.arange(width) < positions[:, None]
        symbols = np.where(prefix_mask, symbols[:, :-1], symbols[:, 1:])
        ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
        symbols[rows, positions] = merged
        for left in (positions - 1, positions):
            row = np.flatnonzero((left >= 0) & (left < width - 1))
            column = left[row]
            ranks[row, column] = self._rank(
                symbols[row, column], symbols[row, column + 1]
            )
        return symbols, ranks

    def _merge_one(self, symbols: list[int | None]) -> list[int]:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == end:
                return None
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = [(rank, pos) for pos in range(end) if (rank := rank_at(pos)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]
