"""Scan texts for licenses using prioritized signature rules.

A single Aho-Corasick pass finds the rules' keywords, so only the few patterns that could match a
text are run on it. Detections contained in a higher-priority one are then suppressed: "GNU Lesser
General Public License version 3" is reported as LGPL 3, and not also as an unversioned LGPL.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import Columns, sanitize_text, with_arrow_columns
from reelstats.llm.licenses.signatures import PRIORITIES, Signature, builtin_signatures
from reelstats.llm.words import NOT_ALPHANUMERIC, join_words, split_words


class Detection(NamedTuple):
    """A license match spanning the zero-based word offsets ``[start, end)``."""

    label: str
    kind: str
    priority: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, the ``detections`` in text order, and a ``score`` from 0 to 1.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    score is the highest detected priority divided by 100. Null or empty texts have no detections
    and score 0, and long texts are not truncated. Duplicate rows are preserved, and existing
    columns with the output names are overwritten. No shuffle is required.
    """
    rules = builtin_signatures() if signatures is None else tuple(signatures)

    def scan_batch(texts: pa.Array) -> Columns:
        words = split_words(texts, NOT_ALPHANUMERIC)
        normalised = join_words(words).cast(pa.large_string()).to_pylist()
        return [
            pc.list_value_length(words),
            list(map(_get_scanner(rules).scan, normalised)),
        ]

    detection_type = (
        "struct<label: string, kind: string, priority: int, start: long, end: long>"
    )
    schema = f"n_words long, detections array<{detection_type}>"
    max_priority = F.coalesce(F.array_max("detections.priority"), F.lit(0))
    return with_arrow_columns(docs, sanitize_text(text), scan_batch, schema).withColumn(
        "score", max_priority / 100
    )


class Scanner:
    """Matches compiled signatures against normalised text with single spaces between words."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )") for rule in signatures
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(signatures):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword].append(rule_id)
        self._prefilter = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._prefilter.add_word(keyword, tuple(rule_ids))
        self._prefilter.make_automaton()

    def scan(self, text: str) -> list[Detection]:
        hits = (
            {rule_ids for _, rule_ids in self._prefilter.iter(text)}
            if self._signatures
            else ()
        )
        return suppress_contained(self.detect(text, sorted(set().union(*hits))))

    def detect(self, text: str, rule_ids: Iterable[int]) -> list[Detection]:
        """Return the leftmost non-overlapping matches of each signature indexed by ``rule_ids``."""
        padded, detections = f" {text} ", []
        for rule_id in rule_ids:
            rule = self._signatures[rule_id]
            start = 0
            char_offset = 0
            for match in self._patterns[rule_id].finditer(padded):
                start = start + padded.count(" ", char_offset, match.start())
                char_offset = match.start()
                end = start + match[0].count(" ")
                detections.append(
                    Detection(rule.label, rule.kind, rule.priority, start, end)
                )
        return detections


def suppress_contained(detections: Iterable[Detection]) -> list[Detection]:
    """Drop detections contained in one of equal or higher priority, keeping the first on ties.

    Mentions and detections that only partially overlap are always kept.
    """
    retained = []
    max_ends = dict.fromkeys(PRIORITIES.values(), -math.inf)
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, -d.priority)):
        is_contained = any(
            end >= detection.end
            for priority, end in max_ends.items()
            if priority >= detection.priority
        )
        if detection.kind == "mention" or not is_contained:
            retained.append(detection)
            max_ends[detection.priority] = max(
                max_ends[detection.priority], detection.end
            )
    return retained


@lru_cache(maxsize=2)
def _get_scanner(signatures: tuple[Signature, ...]) -> Scanner:
    return Scanner(signatures)
