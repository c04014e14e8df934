"""Pack tokenized documents into fixed-capacity training sequences."""

from reelstats.llm.packing.sequences import assemble_sequences, cut_pieces, pack_pieces

__all__ = ["assemble_sequences", "cut_pieces", "pack_pieces"]
