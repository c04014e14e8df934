"""Score texts with language models trained on the corpus."""

from reelstats.llm.lm.scoring import LanguageModel, score_texts, train_language_model

__all__ = ["LanguageModel", "score_texts", "train_language_model"]
