"""Shell-style glob patterns.

``*`` matches any sequence of characters, ``?`` a single character, ``[a-k]`` one in the set and ``[!a-k]``
one not in the set. Wildcards never match a slash, and a name that starts with a dot is matched only by a
pattern segment that also starts with a dot.
"""

from __future__ import annotations

import re
from itertools import takewhile

_WILDCARD = re.compile(r"\*+|\?|\[(?P<negated>!?+)(?P<members>\]?+[^\]/]*)\]")
_CHAR_CLASS_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def has_wildcard(pattern: str) -> bool:
    """Return whether ``pattern`` contains a wildcard."""
    return _WILDCARD.search(pattern) is not None


def split_literal_prefix(pattern: str) -> tuple[str, str]:
    """Split ``pattern`` into its literal folder prefix, including the trailing slash, and the remainder."""
    literal_segments = takewhile(
        lambda segment: not has_wildcard(segment), pattern.split("/")[:-1]
    )
    prefix = "".join(f"{segment}/" for segment in literal_segments)
    return prefix, pattern[len(prefix) :]


def expand_input_pattern(pattern: str | None) -> list[str]:
    """Expand an input argument into glob patterns. A literal path matches a file or the files in a folder."""
    if not pattern:
        return []
    return [pattern] if has_wildcard(pattern) else [pattern, f"{pattern.rstrip('/')}/*"]


def to_regex(pattern: str) -> str:
    """Translate a glob pattern into a regular expression for full matching, valid in both Java and Python."""
    return "/".join(map(_segment_to_regex, pattern.split("/")))


def _segment_to_regex(segment: str) -> str:
    parts = [] if segment.startswith(".") else [r"(?!\.)"]
    position = 0
    for wildcard in _WILDCARD.finditer(segment):
        parts += [
            re.escape(segment[position : wildcard.start()]),
            _wildcard_to_regex(wildcard),
        ]
        position = wildcard.end()
    return "".join([*parts, re.escape(segment[position:])])


def _wildcard_to_regex(wildcard: re.Match[str]) -> str:
    if wildcard["members"] is None:
        return "[^/]" if wildcard[0] == "?" else "[^/]*"
    ranges = [
        (low, high or low)
        for low, high in _CHAR_CLASS_MEMBER.findall(wildcard["members"])
    ]
    char_class = "".join(
        f"{re.escape(low)}-{re.escape(high)}" for low, high in ranges if low <= high
    )
    if wildcard["negated"]:
        return f"[^/{char_class}]"
    return f"(?!/)[{char_class}]" if char_class else "(?!)"
