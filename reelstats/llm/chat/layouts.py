"""Declarative mappings from chat record layouts to turns.

A path identifies a nested field, with dots between keys and ``[]`` for list elements, as in
``messages[].content[].text``.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import xxhash

# Dataset-specific aliases for the three canonical roles. Other roles pass through unchanged.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
}


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class Say:
    """Extracts one turn from the ``text`` paths, taking its role from ``role_path`` or ``role``."""

    text: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    optional: bool = False

    def turns(self, record: object) -> Iterator[Turn]:
        text = "\n\n".join(
            part for path in self.text for part in _texts_at(record, path) if part
        )
        role = (
            next(_texts_at(record, self.role_path), "") if self.role_path else self.role
        )
        if text or not self.optional:
            yield Turn(ROLE_ALIASES.get(role, role), text)

    def fits(self, paths: frozenset[str], prefix: str = "") -> bool:
        return self.optional or any(prefix + path in paths for path in self.text)


@dataclass(frozen=True)
class Each:
    """Extracts turns by applying ``steps`` to every element of the list at ``path``."""

    path: str
    steps: tuple[Say, ...]
    optional: bool = False

    def turns(self, record: object) -> Iterator[Turn]:
        for element in _values_at(record, f"{self.path}[]"):
            for step in self.steps:
                yield from step.turns(element)

    def fits(self, paths: frozenset[str]) -> bool:
        return self.optional or all(
            step.fits(paths, f"{self.path}[].") for step in self.steps
        )


@dataclass(frozen=True)
class Layout:
    """Named extraction steps, matching records that have a text path for every required step."""

    name: str
    steps: tuple[Say | Each, ...]

    def turns(self, record: object) -> list[Turn]:
        return [turn for step in self.steps for turn in step.turns(record)]


_SYSTEM_STEP = Say(
    ("system", "system_prompt", "system_instruction.parts[].text"),
    "system",
    optional=True,
)


def _message_list_layout(
    name: str, path: str, role_path: str, *text_paths: str
) -> Layout:
    return Layout(
        name, (_SYSTEM_STEP, Each(path, (Say(text_paths, role_path=role_path),)))
    )


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_paths: tuple[str, ...]
) -> Layout:
    history_steps = (
        Say(("user", "prompt"), "user"),
        Say(("assistant", "response"), "assistant"),
    )
    history = Each("history", history_steps, optional=True)
    return Layout(
        name,
        (
            _SYSTEM_STEP,
            history,
            Say(prompt_paths, "user"),
            Say(response_paths, "assistant"),
        ),
    )


# Order matters: the first matching layout is used.
LAYOUTS = (
    _message_list_layout("messages", "messages", "role", "content", "content[].text"),
    _message_list_layout("from_value", "conversations", "from", "value"),
    _message_list_layout("parts", "contents", "role", "parts[].text"),
    _message_list_layout("dialogue", "dialogue.turns", "speaker", "utterance"),
    _message_list_layout("turns", "turns", "role", "text"),
    _prompt_response_layout(
        "instruction", ("instruction", "input", "context"), ("output", "response")
    ),
    _prompt_response_layout("prompt", ("prompt",), ("completion", "response")),
    _prompt_response_layout("preference", ("prompt", "question"), ("chosen",)),
    _prompt_response_layout(
        "question", ("passage", "question"), ("answer", "response")
    ),
)


def field_paths(value: object, prefix: str = "") -> frozenset[str]:
    """Return the paths of all fields in a JSON value, including null fields."""
    if isinstance(value, dict):
        fields = [
            (f"{prefix}.{key}" if prefix else key, field)
            for key, field in value.items()
        ]
    elif isinstance(value, list):
        fields = [(f"{prefix}[]", element) for element in value]
    else:
        return frozenset()
    nested_paths = (field_paths(field, path) for path, field in fields)
    return frozenset(path for path, _ in fields).union(*nested_paths)


def schema_fingerprint(paths: frozenset[str]) -> str:
    """Hash a record's field paths, independently of its values, key order and list lengths."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def detect_layout(paths: frozenset[str], layouts: Sequence[Layout]) -> Layout | None:
    return next(
        (
            layout
            for layout in layouts
            if all(step.fits(paths) for step in layout.steps)
        ),
        None,
    )


@cache
def _keys(path: str) -> list[str]:
    return re.findall(r"\[\]|[^.\[]+", path)


def _values_at(record: object, path: str) -> list:
    values = [record]
    for key in _keys(path):
        if key == "[]":
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
        else:
            values = [
                value[key]
                for value in values
                if isinstance(value, dict) and key in value
            ]
    return values


def _texts_at(record: object, path: str) -> Iterator[str]:
    for value in _values_at(record, path):
        if isinstance(value, str):
            # Replace lone surrogates, which JSON can encode but are not valid characters.
            yield value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        elif isinstance(value, int | float):
            yield json.dumps(value)
