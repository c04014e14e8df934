"""Order MinHash (Marcais, DeBlasio, Pandey and Kingsford, 2019)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Bounds memory usage: longer texts are ranked with fewer hash functions per batch.
_RANKS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch of a text's ``sample_size`` smallest shingles under ``num_samples`` hash functions.

    Samples preserve text order, so two texts collide only if they share the sampled shingles in
    the same order. When shared shingles are in the same order, the collision probability is about
    the Jaccard similarity to the power ``sample_size``. With the defaults, the false negative rate
    is about 1 in 17,000 at similarity 0.8, and 1 in 30 billion at 0.9.
    """

    num_samples: int = 32
    sample_size: int = 6
    seed: int = 0

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket hash per sample, or an empty array if there are no shingles.

        Short texts also use samples of size two, as they have too few shingles for larger ones.
        """
        sizes = [self.sample_size] * (len(shingles) > self.sample_size)
        sizes += [min(2, len(shingles))] * (0 < len(shingles) < 5 * self.sample_size)
        return np.concatenate(
            [np.empty(0, np.int64), *(self._hashed(shingles, n) for n in sizes)]
        )

    def samples(self, shingles: np.ndarray, size: int) -> np.ndarray:
        """Return one row per hash function with its ``size`` smallest shingles in text order."""
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        batch_size = max(1, _RANKS_PER_BATCH // len(keys))
        indices = [
            np.argpartition(self._rankers[start : start + batch_size] * keys, size - 1)[
                :, :size
            ].copy()
            for start in range(0, self.num_samples, batch_size)
        ]
        return shingles[np.sort(np.concatenate(indices))]

    def _hashed(self, shingles: np.ndarray, size: int) -> np.ndarray:
        weighted = self.samples(shingles, size) * self._place_weights[:, :size]
        return weighted.sum(axis=1).view(np.int64)

    @cached_property
    def _rankers(self) -> np.ndarray:
        rng = np.random.default_rng([self.seed, 0])
        return rng.integers(1 << 32, size=(self.num_samples, 1), dtype=np.uint32) | 1

    @cached_property
    def _place_weights(self) -> np.ndarray:
        rng = np.random.default_rng([self.seed, 1])
        shape = (self.num_samples, max(self.sample_size, 2))
        return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
