"""Near-duplicate document detection using Order MinHash."""

from reelstats.llm.dedup.classes import drop_near_duplicates, near_duplicate_classes
from reelstats.llm.dedup.similarity import Similarity
from reelstats.llm.dedup.sketches import OrderMinHash

__all__ = [
    "OrderMinHash",
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_classes",
]
