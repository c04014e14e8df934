"""Pre-tokenization: split texts into the words that BPE merges are applied to."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from reelstats.llm.ragged import Ragged
from reelstats.llm.words import SPACE, Words

# Prefix that distinguishes special tokens from regular words; this byte never occurs in UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map printable bytes to themselves and all others to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 0x100)
)

# The two supported schemes, as defined in tokenizer files: GPT-2 keeps each word's leading space,
# while CLIP lowercases words and drops whitespace.
_GPT2_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CLIP_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_GPT2_SCHEME = (None, {**_BYTE_LEVEL, "use_regex": True})
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_CLIP_SCHEME = (
    {"type": "Sequence", "normalizers": _CLIP_NORMALIZERS},
    {"type": "Sequence", "pretokenizers": _CLIP_PRE_TOKENIZERS},
)

# Covers the UTF-8 lead byte of every whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def bytes_of(spelling: str) -> bytes:
    """Decode a byte-level token string to its raw bytes."""
    return spelling.translate(CHAR_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Splits text using the normalizer, word pattern and special tokens of a tokenizer file."""

    def __init__(self, config: dict):
        scheme = (config["normalizer"], config["pre_tokenizer"])
        if scheme not in (_GPT2_SCHEME, _CLIP_SCHEME):
            raise ValueError(
                "the tokenizer's normalizer or pre-tokenizer is not supported"
            )
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        for token in config["added_tokens"]:
            if " " in token["content"] or any(
                token[option] for option in unsupported_options
            ):
                raise ValueError(f"added token {token['content']!r} is not supported")

        self._lower_case = scheme == _CLIP_SCHEME
        self._word = regex.compile(
            _CLIP_WORD_PATTERN if self._lower_case else _GPT2_WORD_PATTERN
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode_rules = Tokenizer.from_str(json.dumps(config | empty_model))
        specials = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = specials[::-1]
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, self._specials)) or '(?!)'})"
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in specials]
        ] = False

    def split(self, texts: pa.Array) -> Words:
        """Split each text into words, processing each distinct space-delimited segment once."""
        segments = Words.of_lists(self._stretches(texts))
        segment_texts = segments.spellings.cast(pa.large_string())
        # Text below U+0300 is already in NFC and is classified the same by all Unicode versions.
        fallback_mask = pc.match_substring_regex(segment_texts, r"[^\x00-\x{2FF}]")
        for token in self._specials:
            fallback_mask = pc.or_(
                fallback_mask, pc.match_substring(segment_texts, token)
            )
        findall = self._word.findall
        lowercase = self._lower_case
        word_lists = [
            (
                self._split_unusual(text)
                if fallback
                else findall(text.lower() if lowercase else text)
            )
            for text, fallback in zip(
                segment_texts.to_numpy(zero_copy_only=False),
                fallback_mask.to_numpy(zero_copy_only=False),
            )
        ]
        words = Words.of_lists(pa.array(word_lists, pa.large_list(pa.large_binary())))
        return Words(segments.numbers.expand(words.numbers), words.spellings)

    def _stretches(self, texts: pa.Array) -> pa.LargeListArray:
        """Split before each space guaranteed to start a word; no rule crosses these boundaries."""
        raw = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(raw.values) + 1, bool)
        spaces = np.flatnonzero(raw.values[:-1] == SPACE)
        is_boundary[spaces] = self._starts_word[raw.values[spaces + 1]]
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Ragged(raw.values, boundaries).to_binary()
        return pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, raw.offsets), segments
        )

    def _split_unusual(self, text: str) -> list[bytes]:
        tokenizer, words = self._unicode_rules, []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
                continue
            normalized = (
                tokenizer.normalizer.normalize_str(part)
                if tokenizer.normalizer
                else part
            )
            words += [
                bytes_of(word)
                for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return words
