"""A declarative chat template that defines the allowed role transitions, the turn markers and the loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

START, REJECTED = "start", "rejected"
_ESCAPE_SEQUENCE = re.compile(r"\\(.?)", re.DOTALL)


class TurnFormat(NamedTuple):
    """The markers around a role's text, and whether the loss covers the text and the closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, in which each transition emits the segments of one turn.

    All markers are control strings. A marker inside a text is escaped with a backslash after its first character, and
    existing backslashes are doubled. This prevents marker injection and lets the text be restored exactly.

    Attributes:
        transitions: for each state, the next state by role. The machine begins in ``START``; any unlisted role
            leads to the absorbing state ``REJECTED``.
        accepting: the states in which a valid conversation may end.
        begin: the marker before the first turn.
        other_role: the fallback markers for a role without a format: before its name, after its name and after its text.
    """

    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    formats: Mapping[str, TurnFormat]
    begin: str = "<s>"
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        edges = [
            edge for by_role in self.transitions.values() for edge in by_role.items()
        ]
        if not {
            START,
            *self.accepting,
            *(state for _, state in edges),
        } <= self.transitions.keys() - {REJECTED}:
            raise ValueError(
                "Every state, the start included, needs an entry in the transitions."
            )
        if not {role for role, _ in edges} <= self.formats.keys():
            raise ValueError("Every role of a transition needs a format.")
        if any(len(marker) < 2 or "\\" in marker for marker in self._markers):
            raise ValueError("A marker needs two or more characters and no backslash.")
        openings = [
            self.begin,
            self.other_role[0],
            *(fmt.opening for fmt in self.formats.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError(
                "Opening markers must differ, or turns could not be read back."
            )
        if any(
            marker != other and marker.startswith(other)
            for marker in self._markers
            for other in self._markers
        ):
            raise ValueError(
                "No marker may begin with another, or turns could not be read back."
            )

    @property
    def states(self) -> list[str]:
        """All states of the machine, including ``REJECTED``."""
        return [*self.transitions, REJECTED]

    def step(self, state: str, role: str) -> str:
        """Return the next state after a turn by ``role``."""
        return self.transitions.get(state, {}).get(role, REJECTED)

    def emit(self, role: Column, text: Column, is_first: Column) -> Column:
        """Return the non-empty segments of one turn, each a struct of ``text`` and its ``loss`` flag."""

        def build_segments(opening: Column, fmt: TurnFormat) -> Column:
            prefix = F.concat(F.when(is_first, self.begin).otherwise(""), opening)
            parts = (
                (prefix, False),
                (self.escape(text), fmt.loss),
                (F.lit(fmt.closing), fmt.closing_loss),
            )
            return F.array(
                *(
                    F.struct(part.alias("text"), F.lit(loss).alias("loss"))
                    for part, loss in parts
                )
            )

        before_role, after_role, closing = self.other_role
        segments = build_segments(
            F.concat(F.lit(before_role), self.escape(role), F.lit(after_role)),
            TurnFormat("", closing),
        )
        for name, fmt in self.formats.items():
            segments = F.when(
                role == name, build_segments(F.lit(fmt.opening), fmt)
            ).otherwise(segments)
        return F.filter(segments, lambda segment: segment["text"] != "")

    def escape(self, text: Column) -> Column:
        """Escape control strings in ``text``, including a trailing partial one that the next marker would complete."""
        return F.regexp_replace(text, self._needs_backslash, r"$0\\")

    def read(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, chunked at arbitrary offsets, and yield the role and text of each turn.

        Turns are delimited only by markers. A missing or misplaced marker raises a ``ValueError``.
        """
        tokens, (before_role, after_role, other_closing) = (
            self._pieces(chunks),
            self.other_role,
        )
        role_by_opening = {fmt.opening: role for role, fmt in self.formats.items()}

        def read_until(expected: str) -> str:
            text, marker = next(tokens, ("", None))
            if marker != expected:
                raise ValueError(f"Found {marker!r} where {expected!r} belongs.")
            return unescape(text)

        if read_until(self.begin):
            raise ValueError("There is text before the conversation.")
        for unexpected_text, opening in tokens:
            if (
                unexpected_text
                or opening not in role_by_opening
                and opening != before_role
            ):
                raise ValueError(
                    "Something other than an opening marker follows a turn."
                )
            if opening == before_role:
                yield read_until(after_role), read_until(other_closing)
            else:
                yield role_by_opening[opening], read_until(
                    self.formats[role_by_opening[opening]].closing
                )

    def _pieces(self, chunks: Iterable[str]) -> Iterator[tuple[str, str | None]]:
        """Yield ``(preceding text, marker)`` pairs, then any trailing text with ``None`` as its marker."""
        buffer = ""
        for chunk in chunks:
            *parts, buffer = self._any_marker.split(buffer + chunk)
            yield from zip(parts[::2], parts[1::2])
        if buffer:
            yield buffer, None

    @cached_property
    def _markers(self) -> list[str]:
        turn_markers = (
            marker
            for fmt in self.formats.values()
            for marker in (fmt.opening, fmt.closing)
        )
        return sorted({self.begin, *self.other_role, *turn_markers})

    @cached_property
    def _any_marker(self) -> re.Pattern[str]:
        return re.compile(f"({'|'.join(map(re.escape, self._markers))})")

    @cached_property
    def _needs_backslash(self) -> str:
        def iter_lookaheads(marker: str) -> Iterator[str]:
            yield re.escape(marker[1:])
            for offset in range(1, len(marker)):
                if any(
                    other.startswith(marker[offset:])
                    or marker.startswith(other, offset)
                    for other in self._markers
                ):
                    yield re.escape(marker[1:offset]) + r"\z"

        patterns = (
            f"{re.escape(first_char)}(?={'|'.join(suffix for marker in markers for suffix in iter_lookaheads(marker))})"
            for first_char, markers in groupby(self._markers, lambda marker: marker[0])
        )
        return "|".join([r"\\", *patterns])


def unescape(text: str) -> str:
    """Reverse :meth:`ChatTemplate.escape`."""
    return _ESCAPE_SEQUENCE.sub(r"\1", text)


# An optional system turn, then alternating user and assistant turns. The assistant may call tools and respond to results.
INSTRUCT_TEMPLATE = ChatTemplate(
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=frozenset({"asked", "answered"}),
    formats={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", loss=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
    },
)
