"""Tokenize batches of text into dictionary-encoded words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``numbers`` has one row per text of indices into ``spellings``."""

    numbers: Ragged
    spellings: pa.Array

    @staticmethod
    def of_lists(word_lists: pa.LargeListArray) -> "Words":
        encoded = word_lists.values.dictionary_encode()
        word_ids = Ragged(encoded.indices.to_numpy(), word_lists.offsets.to_numpy())
        return Words(word_ids, encoded.dictionary)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each word in the vocabulary."""
        return np.bincount(self.numbers.values, minlength=len(self.spellings))


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> pa.LargeListArray:
    """Split each text into byte tokens on spaces and the ASCII ``separators``, lowercasing A-Z."""
    raw = Ragged.of_bytes(texts)
    translation_table = bytes(
        SPACE if code in separators else code for code in range(256)
    ).lower()
    normalized = np.frombuffer(
        raw.values.tobytes().translate(translation_table), np.uint8
    )
    in_word = normalized != SPACE
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[raw.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = Ragged(normalized[in_word], lengths_to_offsets(ends - starts))
    return pa.LargeListArray.from_arrays(
        np.searchsorted(starts, raw.offsets), words.to_binary()
    )


def join_words(word_lists: pa.LargeListArray) -> pa.Array:
    """Join each list of words into a space-separated byte string."""
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_windows(rows: Ragged, window_size: int) -> Ragged:
    """Compute a 64-bit hash per sliding window; rows shorter than ``window_size`` produce none."""
    mixed = splitmix64_mix(rows.values)
    hashes = mixed.copy()
    for offset in range(1, window_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-offset] += mixed[offset:]
    counts = np.maximum(rows.lengths - window_size + 1, 0)
    return Ragged(
        hashes[concat_ranges(rows.offsets[:-1], counts)], lengths_to_offsets(counts)
    )
