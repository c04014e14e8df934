"""Ragged arrays: variable-length rows in one flat array, for vectorized batch processing."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_lists(rows: Sequence[Sequence[int]], dtype: type = np.uint32) -> "Ragged":
        values = np.fromiter(chain.from_iterable(rows), dtype)
        return Ragged(values, lengths_to_offsets([len(row) for row in rows]))

    @staticmethod
    def of_bytes(strings: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """View an Arrow string or binary array as rows of ``dtype``. Nulls are not supported."""
        if not len(strings):
            return Ragged.of_lists([], dtype)
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def assemble(parts: Sequence[tuple[np.ndarray, "Ragged"]]) -> "Ragged":
        """Merge ``(original row indices, rows)`` pairs, restoring the original row order."""
        row_indices = np.concatenate([indices for indices, _ in parts])
        inverse = np.empty(len(row_indices), np.int64)
        inverse[row_indices] = np.arange(len(row_indices))
        values = np.concatenate([part.values for _, part in parts])
        lengths = np.concatenate([part.lengths for _, part in parts])
        return Ragged(values, lengths_to_offsets(lengths)).take(inverse)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup`` at that index."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        dtype = np.float64 if weights.dtype.kind == "f" else np.int64
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the bytes of each row."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
