"""Byte-pair encoding with a memory-mapped lexicon of the corpus's frequent words."""

from reelstats.llm.bpe.encoding import build_lexicon, decode, encode, round_trip
from reelstats.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "build_lexicon", "decode", "encode", "round_trip"]
