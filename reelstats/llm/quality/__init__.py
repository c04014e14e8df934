"""Quality filtering and boilerplate removal for training documents."""

from reelstats.llm.quality.classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from reelstats.llm.quality.lines import LineLimits, remove_frequent_lines
from reelstats.llm.quality.rules import apply_quality_rules, with_text_measures
from reelstats.llm.quality.statistics import with_statistics

__all__ = [
    "LineLimits",
    "QualityModel",
    "apply_quality_rules",
    "fit_quality_model",
    "remove_frequent_lines",
    "with_quality_score",
    "with_statistics",
    "with_text_measures",
]
