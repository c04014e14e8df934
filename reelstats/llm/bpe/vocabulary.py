"""A byte-level BPE vocabulary loaded from a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.bpe.merges import MergeRules
from reelstats.llm.bpe.splitting import (
    CHAR_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    bytes_of,
)
from reelstats.llm.bpe.transducer import Transducer
from reelstats.llm.ragged import Ragged

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class Vocabulary:
    """Batch encoder and decoder that matches the ``tokenizers`` library.

    Does not insert special tokens, truncate or pad. A special token's string in the input is
    encoded as that token. Tokenizer files that require unsupported features are rejected.
    """

    def __init__(self, config: dict):
        model = config["model"]
        decoder = config["decoder"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError("only plain byte-level BPE models are supported")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"decoder {decoder['type']} is not supported")
        self.splitter = PreTokenizer(config)

        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [chr(code) for code in sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)]
        self._inner_ids = np.array([ids[c] for c in alphabet], np.uint32)
        self._last_ids = np.array([ids[c + suffix] for c in alphabet], np.uint32)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeRules(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )

        specials = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._special_ids = Ragged.of_lists([[token_id] for token_id in specials])
        self._special_words = pa.array(
            [SPECIAL_TOKEN_MARKER + content for content in specials.values()],
            pa.large_binary(),
        )

        # Without a decoder, tokens are output verbatim and separated by spaces.
        self._separator = b"" if decoder else b" "
        to_bytes = bytes_of if decoder else str.encode
        decoded = {
            token_id: to_bytes(token) for token, token_id in ids.items()
        } | specials
        self._shown = pa.array(
            [decoded.get(i) for i in range(max(decoded) + 2)], pa.large_binary()
        )

    @staticmethod
    def from_file(path: str | os.PathLike) -> "Vocabulary":
        return Vocabulary(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array, lexicon: Transducer | None = None) -> Ragged:
        words = self.splitter.split(texts)
        return words.numbers.expand(self.encode_words(words.spellings, lexicon))

    def encode_words(
        self, words: pa.Array, lexicon: Transducer | None = None
    ) -> Ragged:
        """Return each word's token ids from ``lexicon``, falling back to BPE merges."""
        word_bytes = Ragged.of_bytes(words)
        special_idx = pc.index_in(words, self._special_words).fill_null(-1).to_numpy()
        special_rows = np.flatnonzero(special_idx >= 0)
        pending = np.flatnonzero(special_idx < 0)
        parts = [(special_rows, self._special_ids.take(special_idx[special_rows]))]
        if lexicon is not None:
            hits, ids = lexicon.look_up(word_bytes.take(pending))
            parts.append((pending[hits], ids))
            pending = np.delete(pending, hits)
        parts.append(
            (pending, self._merges.apply(self._byte_ids(word_bytes.take(pending))))
        )
        return Ragged.assemble(parts)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        is_token = self._shown.is_valid().to_numpy(zero_copy_only=False)
        is_known = is_token.take(ids.values, mode="clip")
        if not is_known.all():
            ids = ids.where(is_known)
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._shown.take(ids.values)
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary()))
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    def _byte_ids(self, words: Ragged) -> Ragged:
        ids = self._inner_ids[words.values]
        last_positions = words.offsets[1:] - 1
        ids[last_positions] = self._last_ids[words.values[last_positions]]
        return Ragged(ids, words.offsets)
