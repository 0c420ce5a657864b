"""ChatML template, with escaping that prevents message content from injecting turns.

Every marker starts with ``<|``. In roles and message text, that sequence is split by a backslash and existing
backslashes are doubled, so markers can be found by substring search and escaping is always reversible.
"""

from __future__ import annotations

import re

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# In training, a turn's two markers and two newlines count as one token each.
TURN_OVERHEAD_TOKENS = 4

_ESCAPE_PATTERN = re.compile(r"\\([\\|n])")
_UNESCAPE_MAP = {"\\": "\\", "|": "|", "n": "\n"}


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_role(role: str) -> str:
    """Escape a role, including newlines, which would otherwise terminate it."""
    return escape(role).replace("\n", "\\n")


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[1]], text)


def format_turn_header(escaped_role: str) -> str:
    return f"{TURN_START}{escaped_role}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a ChatML string into unescaped ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(TURN_START).partition("\n")
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]
