"""Online logistic mixing of bit predictors (Mahoney, 2005).

The predictors' log odds are summed with weights gated on the byte's offset within its word. An
adaptive map then calibrates the result by how reliable that confidence level has been so far. Both
stages train online: a text is scored in chunks, and parameters are updated only after each chunk
is scored. Every text starts from the initial parameters, so its score is a true probability that
is independent of other scored texts, and many texts can be processed in one batch.
"""

from collections.abc import Iterator

import numpy as np

from reelstats.llm.lm.contexts import (
    HISTORY_BYTES,
    ContextPredictors,
    Stream,
    lookup_bit_log_odds,
)
from reelstats.llm.ragged import concat_ranges

# Chunks double in size, so that learning starts early and long texts need few iterations.
FIRST_CHUNK_BYTES = 64
BLOCK_BYTES = 16_384

INITIAL_WEIGHTS = (0.05, 0.35, 0.3, 0.35)
# Initial inverse learning rates for the mixer weights and the calibration gains.
WEIGHT_INERTIA = 60.0
GAIN_INERTIA = 100.0

_NUM_GATES = HISTORY_BYTES
_CONFIDENCE_LEVELS = 6
# Prevents float32 underflow in the product of a nibble's four bit probabilities.
_MAX_LOG_ODDS = 20.0


def iter_blocks(stream: Stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, chunk lengths, byte positions), covering each chunk once, in order."""
    offset = 0
    while len(active_ids := np.flatnonzero(stream.lengths > offset)):
        chunk_size = min(max(offset, FIRST_CHUNK_BYTES), BLOCK_BYTES)
        for start in range(0, len(active_ids), BLOCK_BYTES // chunk_size):
            text_ids = active_ids[start : start + BLOCK_BYTES // chunk_size]
            lengths = np.minimum(stream.lengths[text_ids] - offset, chunk_size)
            yield text_ids, lengths, concat_ranges(
                stream.starts[text_ids] + offset, lengths
            )
        offset += chunk_size


def code_lengths(
    stream: Stream, predictors: ContextPredictors, log_odds: np.ndarray
) -> np.ndarray:
    """Return each text's code length in bits (its negative log2 probability)."""
    num_texts = len(stream.starts)
    weights = _OnlineOptimizer(num_texts, _NUM_GATES, INITIAL_WEIGHTS, WEIGHT_INERTIA)
    gains = _OnlineOptimizer(num_texts, _CONFIDENCE_LEVELS, (1.0,), GAIN_INERTIA)
    bits = np.zeros(num_texts)
    for text_ids, lengths, positions in iter_blocks(stream):
        cells, byte_indices = predictors.cells(stream, positions)
        chunk_indices = np.repeat(np.arange(len(text_ids)), lengths)[byte_indices]
        bit_log_odds = lookup_bit_log_odds(cells, log_odds)

        # Log odds are for the observed bit. Both stages are odd functions of the log odds, so
        # the opposite bit gets the complementary probability.
        gates = chunk_indices * _NUM_GATES + stream.depths[positions][byte_indices]
        mixed = np.einsum("pbn,pn->bn", bit_log_odds, weights.look_up(text_ids, gates))
        levels = np.minimum(np.abs(mixed), _CONFIDENCE_LEVELS - 1).astype(np.intp)
        levels += chunk_indices * _CONFIDENCE_LEVELS
        calibrated = mixed * gains.look_up(text_ids, levels)[0]
        probs = 1 / (1 + np.exp(np.minimum(-calibrated, _MAX_LOG_ODDS)))
        chunk_starts = np.searchsorted(chunk_indices, np.arange(len(text_ids)))
        bits[text_ids] -= np.add.reduceat(
            np.log2(probs.prod(axis=0)), chunk_starts, dtype=np.float64
        )

        errors = 1 - probs
        nibble_counts = np.diff(chunk_starts, append=len(chunk_indices))
        weights.learn(
            text_ids,
            gates,
            np.einsum("pbn,bn->pn", bit_log_odds, errors),
            nibble_counts,
        )
        gains.learn(text_ids, levels, (errors * mixed)[None], nibble_counts)
    return bits


class _OnlineOptimizer:
    """Per-text parameter sets, updated by gradient ascent with a decaying learning rate."""

    def __init__(
        self, num_texts: int, num_sets: int, start: tuple[float, ...], inertia: float
    ):
        self._values = np.tile(
            np.array(start, np.float32)[:, None, None], (num_texts, num_sets)
        )
        self._inertia = np.full((num_texts, num_sets), inertia)

    def look_up(self, text_ids: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Return the parameter sets at ``chosen``, flat indices into the sets of ``text_ids``."""
        return (
            self._values[:, text_ids]
            .reshape(len(self._values), -1)
            .take(chosen, axis=1)
        )

    def learn(
        self,
        text_ids: np.ndarray,
        chosen: np.ndarray,
        sample_grads: np.ndarray,
        nibble_counts: np.ndarray,
    ) -> None:
        num_sets = self._inertia.shape[1]
        gradients = np.stack(
            [
                np.bincount(chosen.ravel(), grad.ravel(), len(text_ids) * num_sets)
                for grad in sample_grads
            ]
        ).reshape(len(sample_grads), len(text_ids), num_sets)
        # Including the gradient magnitude bounds the step size after confident mispredictions.
        self._inertia[text_ids] += nibble_counts[:, None] / num_sets + np.abs(
            gradients
        ).sum(axis=0)
        self._values[:, text_ids] += gradients / self._inertia[text_ids]
