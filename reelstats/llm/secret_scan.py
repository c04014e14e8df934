"""Detect and redact credentials in text using regex patterns and entropy.

Pattern rules match known formats: assignments to names such as ``password``, access key ids and
long hexadecimal strings. In addition, every long run of key characters is a candidate for entropy
detection. For each character class, Shannon entropy is computed over a sliding window on the
candidate's runs of that class. High-entropy spans are reported unless the candidate is allow-listed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import (
    vectorize_row_function,
    sanitize_text,
    with_arrow_columns,
)

REDACTED = "[SECRET]"
MIN_KEY_LENGTH = 16
_MIN_LENGTH_QUANTIFIER = f"{{{MIN_KEY_LENGTH},}}"


class Span(NamedTuple):
    """The location of a secret as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class PatternRule:
    """A regex rule that reports matches whose ``secret`` group is at least ``min_length`` long."""

    kind: str
    pattern: re.Pattern
    min_length: int


PATTERN_RULES = (
    PatternRule(
        "assign",
        re.compile(
            r"""(?=[psta])(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    PatternRule("access", re.compile(r"(?P<secret>AKIA[A-Z0-9]+)"), 18),
    PatternRule("hex", re.compile(r"(?P<secret>[0-9a-f]{16,})"), 16),
)
PATTERN_KINDS = [rule.kind for rule in PATTERN_RULES]


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold: ``min_bits`` per character over ``window`` characters.

    Short runs contain few or no full windows, so they are also checked with windows of
    ``MIN_KEY_LENGTH``. The threshold for these is lowered to keep the same margin below the
    maximum entropy for the window length.
    """

    kind: str
    runs: re.Pattern
    window: int
    min_bits: float


def _single_case_pattern(letters: str) -> re.Pattern:
    """Match single-case runs of digits and ``letters``; leading digits join the next letter's run."""
    upper = letters.upper()
    return re.compile(
        rf"(?!\d*+[{upper}])[0-9{letters}]{_MIN_LENGTH_QUANTIFIER}|[0-9{upper}]{_MIN_LENGTH_QUANTIFIER}"
    )


# Ordered from smallest to largest alphabet. Nearly all uniformly random strings of 32 characters
# (16 for hex) meet these thresholds. Lowering them for the larger alphabets would cause more false
# positives on names.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", _single_case_pattern("a-f"), 16, 2.5),
    CharacterClass("entropy_base36", _single_case_pattern("a-z"), 20, 3.6),
    CharacterClass(
        "entropy_base64",
        re.compile(rf"[A-Za-z0-9+/_-]{_MIN_LENGTH_QUANTIFIER}"),
        20,
        3.8,
    ),
)
_KIND_ORDER = {
    rule.kind: index for index, rule in enumerate(PATTERN_RULES + CHARACTER_CLASSES)
}
_CANDIDATE_PATTERN = re.compile(rf"[A-Za-z0-9+/_-]{_MIN_LENGTH_QUANTIFIER}")
_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class AllowList:
    """False-positive patterns: ``values`` match the candidate, ``contexts`` the text just before it."""

    values: Sequence[str] = (
        r"^(?:[A-Z]?[a-z]++|[A-Z]++)$",  # a long word
        r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++\d{0,4}$",  # camel case
        r"^[/_+-]*+(?:(?:[A-Z]?[a-z]++\d{0,2}|[A-Z]++\d{0,2}|\d++)(?:[/_+-]++|$))++$",  # a path
        r"^(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$",  # a UUID
        r"^sha(?:1|256|384|512)-",  # a Subresource Integrity hash
        r"(?i:example|placeholder|changeme|xxxxxx|abcdefgh|01234567|12345678)",
    )
    contexts: Sequence[str] = (
        r"(?i:\b(?:commit|checksum|digest|etag|md5|sha-?(?:1|256|512))\W{1,4})",
        r";base64,",
    )

    def allows(self, text: str, start: int, end: int) -> bool:
        value = text[start:end]
        context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        return any(re.search(pattern, value) for pattern in self.values) or any(
            re.search(rf"(?:{pattern})\Z", context) for pattern in self.contexts
        )


def scan_secrets(
    docs: DataFrame, allow_list: AllowList = AllowList(), text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of spans from :func:`find_secrets`, empty for null or empty text.

    Runs in time linear in the text length, without a shuffle. Duplicate rows and other columns are
    preserved, and an existing ``secrets`` column is replaced.
    """
    scan = vectorize_row_function(lambda text: (find_secrets(text, allow_list),))
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_arrow_columns(docs, sanitize_text(text_col), scan, schema)


def redact_secrets(
    docs: DataFrame, allow_list: AllowList = AllowList(), text_col: str = "text"
) -> DataFrame:
    """Add a ``redacted`` column with each secret in the text replaced by :data:`REDACTED`.

    Overlapping or adjacent spans are merged, and ``n_redacted`` counts the replacements. For
    assignments, only the value is redacted. Edge cases are handled as in :func:`scan_secrets`.
    """

    def redact(text: str) -> tuple[str, int]:
        parts, cursor = [], 0
        for _, start, end in find_secrets(text, allow_list, values_only=True):
            if start > cursor or not parts:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return REDACTED.join([*parts, text[cursor:]]), len(parts)

    schema = "redacted string, n_redacted long"
    return with_arrow_columns(
        docs, sanitize_text(text_col), vectorize_row_function(redact), schema
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def find_secrets(
    text: str, allow_list: AllowList = AllowList(), *, values_only: bool = False
) -> list[Span]:
    """Return all secret spans, sorted by start offset and then by rule order.

    Spans of different kinds may overlap. A pattern rule's span covers the whole match, including
    the name in an assignment, unless ``values_only`` is set. The allow-list applies only to entropy
    detection; pattern matches are always reported.
    """
    spans = [
        Span(rule.kind, *match.span("secret" if values_only else 0))
        for rule in PATTERN_RULES
        for match in rule.pattern.finditer(text)
        if len(match["secret"]) >= rule.min_length
    ]
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        if not allow_list.allows(text, *candidate.span()):
            spans += _find_entropy_spans(text, *candidate.span())
    return sorted(spans, key=lambda span: (span.start, _KIND_ORDER[span.kind]))


def window_entropies(run: str, window: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, computed incrementally."""
    n_log_n = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, n_log_n_sum = Counter(), 0.0
    for end, incoming in enumerate(run, 1):
        counts[incoming] += 1
        n_log_n_sum += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        if end >= window:
            yield math.log2(window) - n_log_n_sum / window
            outgoing = run[end - window]
            counts[outgoing] -= 1
            n_log_n_sum += n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] + 1]


def _find_entropy_spans(text: str, start: int, end: int) -> list[Span]:
    """Return merged high-entropy spans, each labelled with the narrowest class that detects it."""
    kind_by_range: dict[tuple[int, int], str] = {}
    for char_class in CHARACTER_CLASSES:
        for run in char_class.runs.finditer(text, start, end):
            for rel_start, rel_end in _high_entropy_ranges(run[0], char_class):
                kind_by_range.setdefault(
                    (run.start() + rel_start, run.start() + rel_end), char_class.kind
                )
    return [Span(kind, *bounds) for bounds, kind in kind_by_range.items()]


def _high_entropy_ranges(run: str, char_class: CharacterClass) -> list[list[int]]:
    """Return high-entropy ranges in ``run``, extended over gaps and margins shorter than a window."""
    ranges, window = [], char_class.window
    if len(run) < 2 * MIN_KEY_LENGTH:
        short_threshold = char_class.min_bits - math.log2(window / MIN_KEY_LENGTH)
        if max(window_entropies(run, MIN_KEY_LENGTH)) >= short_threshold:
            return [[0, len(run)]]
    for start, entropy in enumerate(window_entropies(run, window)):
        if entropy >= char_class.min_bits:
            end = start + window if start + 2 * window <= len(run) else len(run)
            if ranges and start < ranges[-1][1] + window:
                ranges[-1][1] = end
            else:
                ranges.append([start if start >= window else 0, end])
    return ranges
