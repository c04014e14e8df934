"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc that determines it, so words with a common suffix have the
same remaining output and share states. The serialized format consists of flat arrays read without
copying, so all processes on a machine share one memory-mapped copy.
"""

import mmap
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np

from reelstats.llm.ragged import Ragged

_MAGIC_BYTES = b"LEXICON1"
_END_OF_WORD = 256
_NUM_LABELS = 257

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly these words to their ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(group: list[_Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, members in groupby(group, lambda entry: entry[0][depth]):
            members = list(members)
            prefix = _common_prefix([ids for _, ids in members])
            target = (
                0
                if label == _END_OF_WORD
                else build_state(members, depth + 1, len(prefix))
            )
            arcs.append((label, target, prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    words = sorted(((*word, _END_OF_WORD), tuple(ids)) for word, ids in entries.items())
    start_state = build_state(words, 0, 0)
    arcs = [
        (state, *arc)
        for outgoing_arcs, state in states.items()
        for arc in outgoing_arcs
    ]
    outputs = Ragged.of_lists([ids for *_, ids in arcs])
    sections = [
        np.array([start_state, len(arcs)], "<i8"),
        np.array([state * _NUM_LABELS + label for state, label, _, _ in arcs], "<i8"),
        outputs.offsets.astype("<i8"),
        np.array([target for _, _, target, _ in arcs], "<u4"),
        outputs.values.astype("<u4"),
    ]
    return _MAGIC_BYTES + b"".join(section.tobytes() for section in sections)


def _common_prefix(sequences: list[tuple[int, ...]]) -> tuple[int, ...]:
    first, last = min(sequences), max(sequences)
    return first[
        : next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
    ]


class Transducer:
    """A zero-copy view of a transducer serialized by :func:`compile_transducer`."""

    def __init__(self, buffer: bytes | mmap.mmap):
        if buffer[: len(_MAGIC_BYTES)] != _MAGIC_BYTES:
            raise ValueError("not a compiled lexicon")
        self._start, num_arcs = np.frombuffer(
            buffer, "<i8", 2, len(_MAGIC_BYTES)
        ).tolist()
        int64_data = np.frombuffer(buffer, "<i8", 2 * num_arcs + 3, len(_MAGIC_BYTES))
        uint32_data = np.frombuffer(
            buffer, "<u4", offset=len(_MAGIC_BYTES) + int64_data.nbytes
        )
        self._keys = int64_data[2 : 2 + num_arcs]
        self._targets = uint32_data[:num_arcs]
        self._outputs = Ragged(uint32_data[num_arcs:], int64_data[2 + num_arcs :])

    @staticmethod
    def memory_mapped(path: str) -> "Transducer":
        with open(path, "rb") as file:
            return Transducer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    @property
    def num_states(self) -> int:
        return self._start + 1

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return the indices and token ids of the words found, using a vectorized traversal."""
        labels = np.insert(
            words.values.astype(np.int16), words.offsets[1:], _END_OF_WORD
        )
        paths = Ragged(
            np.zeros(len(labels), np.int32), words.offsets + np.arange(len(words) + 1)
        )
        accepted = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self._keys) else 0)
        positions = paths.offsets[active]
        states = np.full(len(active), self._start)
        while len(active):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            paths.values[positions] = arcs
            found = self._keys[arcs] == lookup_keys
            at_end = labels[positions] == _END_OF_WORD
            accepted[active[found & at_end]] = True
            still_active = found & ~at_end
            active = active[still_active]
            positions = positions[still_active] + 1
            states = self._targets[arcs[still_active]].astype(np.int64)
        matched_indices = np.flatnonzero(accepted)
        return matched_indices, paths.take(matched_indices).expand(self._outputs)
