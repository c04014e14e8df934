"""A chat template that renders turns as a single string and parses them back losslessly."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from reelstats.llm.chat.layouts import Turn

_ESCAPE_PATTERN = re.compile(r"\\(?:\\|\{([0-9a-f]+)\})")


@dataclass(frozen=True)
class Template:
    """Renders each turn as ``<opening> <role>: <text><closing>`` followed by a newline.

    In roles and texts, backslashes are doubled and the first character of each control string is
    escaped as a backslash followed by its hex code point in braces. Message content can therefore
    never open or close a turn. The loss mask covers the texts of ``trained_roles``.
    """

    opening: str = "###"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^\w\s\\{}:][^\s\\]*", s)
            for s in (self.opening, self.closing)
        ):
            raise ValueError(
                "control strings must start with a symbol and hold no space or \\"
            )
        if any(
            self.closing.startswith(self.closing[i:])
            for i in range(1, len(self.closing))
        ):
            raise ValueError("the closing string must not end as it begins")

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss mask as end-exclusive code point spans."""
        blocks, spans, offset = [], [], 0
        for role, text in turns:
            header = (
                f"{self.opening} {self.escape(role).replace(':', _escape_char(':'))}: "
            )
            body = self.escape(text)
            start = offset + len(header)
            if role in self.trained_roles:
                spans.append((start, start + len(body)))
            blocks.append(f"{header}{body}{self.closing}\n")
            offset += len(blocks[-1])
        return "".join(blocks), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text from :meth:`render` into turns, raising ``ValueError`` if it is malformed."""
        *blocks, remainder = formatted.split(f"{self.closing}\n")
        matches = [self._turn.fullmatch(block) for block in blocks]
        if remainder or not all(matches):
            raise ValueError("the text does not follow the chat template")
        return [Turn(*map(self.unescape, match.groups())) for match in matches]

    def escape(self, text: str) -> str:
        return self._control.sub(
            lambda match: _escape_char(match[0]), text.replace("\\", "\\\\")
        )

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(
            lambda match: chr(int(match[1], 16)) if match[1] else "\\", text
        )

    @cached_property
    def _control(self) -> re.Pattern:
        """Pattern matching the first character of each control string, including overlaps."""
        delimiters = (self.opening, self.closing)
        return re.compile(
            "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in delimiters)
        )

    @cached_property
    def _turn(self) -> re.Pattern:
        return re.compile(f"{re.escape(self.opening)} ([^:]*): (.*)", re.DOTALL)


def _escape_char(char: str) -> str:
    return f"\\{{{ord(char):x}}}"
