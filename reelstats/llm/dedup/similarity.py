"""Similarity criteria for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelstats.llm.dedup.alignment import within_edit_distance
from reelstats.llm.ragged import Ragged
from reelstats.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    hash_windows,
    splitmix64_mix,
    split_words,
)

# Lets a similarity exactly at the threshold pass despite floating-point rounding.
TOLERANCE = 1e-9


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word, ignoring case, whitespace and ASCII punctuation."""
    words = Words.of_lists(split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC))
    vocabulary = words.spellings.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    return Ragged(hashes[words.numbers.values], words.numbers.offsets)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: both Jaccard and edit similarity must reach ``threshold``.

    Jaccard similarity uses occurrence-labelled shingles of ``shingle_words`` words. Edit similarity
    is one minus the word-level edit distance divided by the length of the longer text.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the shingle hashes in text order, each labelled with its occurrence index."""
        hashes = hash_windows(
            Ragged(word_hashes, np.array([0, len(word_hashes)])), self.shingle_words
        )
        return label_occurrences(hashes.values)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        all_shingles = np.sort(
            np.concatenate([self.shingles(left), self.shingles(right)])
        )
        overlap = np.count_nonzero(all_shingles[1:] == all_shingles[:-1])
        if not overlap or overlap + TOLERANCE < self.threshold * (
            len(all_shingles) - overlap
        ):
            return False
        max_edits = int((1 - self.threshold) * max(len(left), len(right)) + TOLERANCE)
        return within_edit_distance(left.tolist(), right.tolist(), max_edits)


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Mix each hash with its occurrence index so that repeated values become distinct."""
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] != sorted_hashes[:-1]).all():
        return hashes
    sort_indices = np.argsort(hashes, kind="stable")
    occurrences = np.empty(len(hashes), np.uint64)
    occurrences[sort_indices] = np.arange(len(hashes)) - sorted_hashes.searchsorted(
        sorted_hashes
    )
    # splitmix64_mix(0) is 0, so a first occurrence keeps its hash.
    return hashes + splitmix64_mix(occurrences)
