"""License signature rules and a parser for the format documented in ``signatures.txt``."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

# Ordered from weakest to strongest evidence. A mention is a bare phrase and is never suppressed.
PRIORITIES = {
    "mention": 30,
    "family": 50,
    "name": 70,
    "wording": 80,
    "variant": 90,
    "tag": 100,
}

_MACROS = {
    "LICENSE": "licen[cs]e",
    "UNDER": "(?:licen[cs]ed|released|distributed|available|published) under "
    "(?:the terms of )?(?:the |an? )?",
    "VERSION": " ?(?:version |ver |v ?)?",
    "CC": "(?:cc|creative commons|creativecommons org licenses)",
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
    "GAP": "(?:[^ ]+ ){0,12}?",
}
_MACRO_PATTERN = re.compile(r" ?<(VERSION)> ?|<(UNDER|GAP)> |<([A-Z]+)>")


@dataclass(frozen=True)
class Signature:
    """A regex ``pattern`` over whole normalised words, run only on texts containing a keyword."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str

    @property
    def priority(self) -> int:
        return PRIORITIES[self.kind]


def builtin_signatures() -> tuple[Signature, ...]:
    source = resources.files(__package__) / "signatures.txt"
    return tuple(parse_signatures(source.read_text(encoding="utf-8")))


def parse_signatures(source: str) -> Iterator[Signature]:
    for line in source.splitlines():
        if line.strip() and not line.startswith("#"):
            label, kind, keywords, pattern = (
                field.strip() for field in line.split(";")
            )
            if kind not in PRIORITIES:
                raise ValueError(f"unknown kind of signature in: {line}")
            expanded = _MACRO_PATTERN.sub(
                lambda match: _MACROS[match[match.lastindex]], pattern
            )
            yield Signature(label, kind, tuple(keywords.split(", ")), expanded)
