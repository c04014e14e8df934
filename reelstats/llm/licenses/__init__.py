"""Detect license and copyright statements in text."""

from reelstats.llm.licenses.scanning import Scanner, scan_licenses
from reelstats.llm.licenses.signatures import (
    Signature,
    builtin_signatures,
    parse_signatures,
)

__all__ = [
    "Scanner",
    "Signature",
    "builtin_signatures",
    "parse_signatures",
    "scan_licenses",
]
