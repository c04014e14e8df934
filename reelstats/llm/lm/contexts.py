"""Bit predictors indexed by a hash of the preceding bytes.

Each text is normalised to lowercased words separated by single spaces, plus an end-of-text byte.
Bytes are encoded as nibbles, with a single nibble for frequent bytes, which nearly halves the bits
to predict. Each predictor hashes its context to a slot of 16 cells, one per nibble value. Training
accumulates counts in the cells, which give the odds of each of the nibble's four bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.ragged import Ragged, lengths_to_offsets
from reelstats.llm.words import SPACE, join_words

# Context lengths in bytes. An extra predictor uses up to the last eight bytes of the current word.
CONTEXT_ORDERS = (2, 3, 5)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
# Low orders have few distinct contexts, so they do not benefit from larger hash tables.
MAX_SLOT_BITS_BY_ORDER = {2: 16, 3: 18}
HISTORY_BYTES = 8
CELLS_PER_SLOT = 16
BITS_PER_NIBBLE = 4
# Quantization step for log odds, which are stored as int8.
LOG_ODDS_STEP = 0.1

_END_OF_TEXT = b"\n"
_ESCAPE_NIBBLE = 15
_PRIOR_COUNT = 0.3
_CONTEXT_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_HASH_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)

# For each of the four bits of each nibble: its value, and its tree node's index in the half slot.
_NIBBLE_BITS = np.arange(CELLS_PER_SLOT) >> np.arange(BITS_PER_NIBBLE)[::-1, None] & 1
_TREE_NODES = np.broadcast_arrays(
    0, 1, 2 + _NIBBLE_BITS[1], 4 + 2 * _NIBBLE_BITS[1] + _NIBBLE_BITS[2]
)
_TREE_NODE_SHIFTS = 8 * np.array(_TREE_NODES, np.uint64)
_SIGNED_STEPS = np.where(_NIBBLE_BITS, LOG_ODDS_STEP, -LOG_ODDS_STEP).astype(np.float32)


@dataclass(frozen=True)
class Stream:
    """Concatenated texts, each left-padded with end-of-text bytes so contexts never span texts."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    # Each byte's offset within its word, capped at HISTORY_BYTES - 1.
    depths: np.ndarray

    @staticmethod
    def of_words(words: pa.LargeListArray) -> "Stream":
        padding, terminator, separator = (
            pa.scalar(part, pa.large_binary())
            for part in (_END_OF_TEXT * HISTORY_BYTES, _END_OF_TEXT, b"")
        )
        texts = Ragged.of_bytes(
            pc.binary_join_element_wise(
                padding, join_words(words), terminator, separator
            )
        )
        in_word = (texts.values != SPACE) & (texts.values != ord(_END_OF_TEXT))
        depths = np.zeros(len(in_word), np.uint8)
        same_word = np.ones(len(in_word), bool)
        for lag in range(1, HISTORY_BYTES):
            same_word[lag:] &= in_word[:-lag]
            depths += same_word
        starts = texts.offsets[:-1] + HISTORY_BYTES
        return Stream(texts.values, starts, texts.lengths - HISTORY_BYTES, depths)

    def history(self, positions: np.ndarray) -> np.ndarray:
        """Return the eight bytes before each position as a uint64, with the most recent highest."""
        windows = np.ndarray(
            len(self.data) - HISTORY_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return windows[positions - HISTORY_BYTES]


class ContextPredictors:
    """Maps a stream's nibbles to table cells, using codes based on corpus byte frequencies."""

    def __init__(self, byte_counts: np.ndarray, slot_bits: int):
        bit_limits = [
            MAX_SLOT_BITS_BY_ORDER.get(order, slot_bits) for order in CONTEXT_ORDERS
        ]
        self._slot_bits = [min(bits, slot_bits) for bits in (*bit_limits, slot_bits)]
        *self._first_slots, num_slots = lengths_to_offsets(
            [1 << bits for bits in self._slot_bits]
        ).tolist()
        self.num_cells = num_slots * CELLS_PER_SLOT
        ranks = np.argsort(np.argsort(-byte_counts, kind="stable")).tolist()
        codes = [
            (
                [_ESCAPE_NIBBLE] * (rank // _ESCAPE_NIBBLE) + [rank % _ESCAPE_NIBBLE]
                if rank < 2 * _ESCAPE_NIBBLE
                else [_ESCAPE_NIBBLE, _ESCAPE_NIBBLE, *divmod(rank, CELLS_PER_SLOT)]
            )
            for rank in ranks
        ]
        nibbles = Ragged.of_lists(codes, np.int64)
        prefixes = [
            int.from_bytes(bytes(code[:i])) for code in codes for i in range(len(code))
        ]
        self._steps = Ragged(np.arange(len(nibbles.values)), nibbles.offsets)
        self._nibbles = nibbles.values
        self._prefixes = np.array(prefixes, np.uint64) * _PREFIX_HASH_MULTIPLIER

    def cells(
        self, stream: Stream, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell per predictor and nibble, and each nibble's index into ``positions``."""
        nibble_indices = self._steps.take(stream.data[positions].astype(np.intp))
        byte_indices = nibble_indices.row_numbers()
        positions = positions[byte_indices]
        history = stream.history(positions)
        prefixes = self._prefixes[nibble_indices.values]
        nibbles = self._nibbles[nibble_indices.values]
        word_bits = np.uint8(8) * (stream.depths[positions] + np.uint8(1))
        cells = np.empty((NUM_PREDICTORS, len(positions)), np.int64)
        for i, context_bits in enumerate(
            [*(8 * order for order in CONTEXT_ORDERS), word_bits]
        ):
            slots = np.right_shift(
                history, 64 - context_bits, out=cells[i].view(np.uint64)
            )
            slots += prefixes
            slots *= _CONTEXT_HASH_MULTIPLIER
            slots >>= 64 - self._slot_bits[i]
            slots += self._first_slots[i]
        cells <<= BITS_PER_NIBBLE
        cells += nibbles
        return cells, byte_indices


def counts_to_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert whole slots of counts to the log odds of a 1 at each tree node, one byte per cell.

    Each half slot stores the root and the seven nodes of one subtree in level order, so a nibble
    lookup needs only one eight-byte read.
    """
    branch_counts = counts.reshape(-1, CELLS_PER_SLOT).astype(np.float32)
    half_slots = np.empty((len(branch_counts), 2, CELLS_PER_SLOT // 2), np.int8)
    for width in (4, 2, 1):
        half_slots[:, :, width : 2 * width] = _quantized_log_odds(
            branch_counts
        ).reshape(-1, 2, width)
        branch_counts = branch_counts[:, 0::2] + branch_counts[:, 1::2]
    half_slots[:, :, 0] = _quantized_log_odds(branch_counts)
    return half_slots.ravel()


def lookup_bit_log_odds(cells: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the log odds of the bits encoded by ``cells``, shaped (predictor, bit, nibble)."""
    nibbles = cells[0] & (CELLS_PER_SLOT - 1)
    half_slots = log_odds.view("<u8").take(cells >> (BITS_PER_NIBBLE - 1))
    node_log_odds = np.empty((len(cells), BITS_PER_NIBBLE, len(nibbles)), np.int8)
    np.right_shift(
        half_slots[:, None],
        _TREE_NODE_SHIFTS.take(nibbles, axis=1),
        out=node_log_odds,
        casting="unsafe",
    )
    return node_log_odds * _SIGNED_STEPS.take(nibbles, axis=1)


def _quantized_log_odds(branch_counts: np.ndarray) -> np.ndarray:
    """Return the quantized log odds of the second count in each adjacent pair."""
    odds = (branch_counts[:, 1::2] + _PRIOR_COUNT) / (
        branch_counts[:, 0::2] + _PRIOR_COUNT
    )
    return np.clip(np.rint(np.log(odds) / LOG_ODDS_STEP), -127, 127)
