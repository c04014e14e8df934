"""Normalize conversations with different record layouts into a single training format."""

from reelstats.llm.chat.digests import digest_conversations
from reelstats.llm.chat.formatting import (
    gather_turns,
    with_formatted_text,
    with_parsed_text,
    with_turns,
)
from reelstats.llm.chat.layouts import LAYOUTS, Each, Layout, Say
from reelstats.llm.chat.template import Template

__all__ = [
    "LAYOUTS",
    "Each",
    "Layout",
    "Say",
    "Template",
    "digest_conversations",
    "gather_turns",
    "with_formatted_text",
    "with_parsed_text",
    "with_turns",
]
