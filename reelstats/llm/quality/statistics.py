"""Language-independent text statistics used as features by the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelstats.llm.batches import sanitize_text, with_arrow_columns
from reelstats.llm.ragged import Ragged
from reelstats.llm.words import Words, hash_windows, split_words

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "sentence_mark": _SENTENCE_PUNCTUATION.encode(),
    "exclamation": b"!?",
    "symbol": bytes(
        set(string.punctuation.encode()) - set(f"{_SENTENCE_PUNCTUATION}!?".encode())
    ),
    "line_break": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *(f"{name}_share" for name in BYTE_CLASSES),
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "word_concentration",
)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``statistics``, the values of :data:`STATISTICS`; all zero for a null or empty text."""

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.FixedSizeListArray.from_arrays(
                compute_text_statistics(texts).ravel(), len(STATISTICS)
            )
        ]

    return with_arrow_columns(
        docs, sanitize_text(text), compute_batch, "statistics array<double>"
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per statistic."""
    columns = [*_byte_statistics(Ragged.of_bytes(texts)), *_word_statistics(texts)]
    return np.column_stack(columns)


def _byte_statistics(texts: Ragged) -> list[np.ndarray]:
    counts = np.stack([np.bincount(text, minlength=256) for text in texts])
    freqs = counts / np.maximum(texts.lengths, 1)[:, None]
    entropy = -(freqs * np.log2(freqs, out=np.zeros_like(freqs), where=counts > 0)).sum(
        axis=1
    )
    return [
        *(freqs[:, list(members)].sum(axis=1) for members in BYTE_CLASSES.values()),
        entropy,
    ]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of_lists(split_words(texts))
    word_ids = words.numbers
    word_lengths = Ragged.of_bytes(words.spellings).lengths
    has_letter = pc.match_substring_regex(words.spellings, r"[a-z\x80-\xff]")
    num_words = np.maximum(word_ids.lengths, 1)

    def mean_per_text(values_by_word_id: np.ndarray) -> np.ndarray:
        return word_ids.sums(values_by_word_id[word_ids.values]) / num_words

    word_counts = _value_counts(word_ids)
    trigram_counts = _value_counts(hash_windows(word_ids, 3))
    return [
        np.log1p(word_ids.lengths),
        np.log1p(mean_per_text(word_lengths)),
        mean_per_text(word_lengths <= 3),
        mean_per_text(~has_letter.to_numpy(zero_copy_only=False)),
        word_counts.sums(word_counts.values - 1) / num_words,
        trigram_counts.sums(trigram_counts.values - 1) / num_words,
        np.sqrt(word_counts.sums(word_counts.values * (word_counts.values - 1)))
        / num_words,
    ]


def _value_counts(rows: Ragged) -> Ragged:
    """Count the occurrences of each distinct value within each row."""
    sorted_values = np.concatenate([np.sort(row) for row in rows])
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[rows.offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Ragged(np.diff(run_starts), np.searchsorted(run_starts, rows.offsets))
