"""Parse the regex dialect used by rules into an abstract syntax tree (AST).

The dialect is the syntax common to Java and Python, with Python semantics: ``\\d`` and ``\\s`` are Unicode-aware, LF is
the only line terminator, and a word character is a Unicode letter, digit or underscore. The flags ``i``, ``m``, ``s``
and ``x`` can be set at the start of the pattern or scoped to a group.

Syntax specific to one language is accepted when it is unambiguous: both forms of named groups, ``\\Q...\\E``,
``\\x{...}``, ``\\p{...}``, ``\\z`` and ``{,n}``. Syntax they interpret differently, such as nested character classes,
is rejected, because a misinterpreted rule would silently leave text unmasked.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NoReturn

import regex

Ranges = tuple[tuple[int, int], ...]


class InvalidPattern(ValueError):
    """Raised when a pattern is not valid in the dialect. The message gives the reason and position."""


@dataclass(frozen=True)
class CharacterClass:
    """A set of code point ``ranges`` and shorthand ``classes`` (d, D, s, S, w, W), optionally negated."""

    ranges: Ranges = ()
    classes: str = ""
    negated: bool = False


@dataclass(frozen=True)
class Anchor:
    """A zero-width assertion: start of text (A), end of text (Z), word boundary (b) or non-boundary (B)."""

    letter: str


@dataclass(frozen=True)
class Concatenation:
    items: tuple[Node, ...]


@dataclass(frozen=True)
class Alternation:
    options: tuple[Node, ...]


@dataclass(frozen=True)
class Group:
    """A capturing, lookaround, atomic or non-capturing group around ``body``."""

    opening: str
    body: Node


@dataclass(frozen=True)
class Repeat:
    """A quantified node. ``mode`` is empty (greedy), ``?`` (lazy) or ``+`` (possessive). ``most`` may be infinite."""

    body: Node
    fewest: int
    most: float
    mode: str


@dataclass(frozen=True)
class Backreference:
    number: int
    ignore_case: bool


Node = (
    CharacterClass
    | Anchor
    | Concatenation
    | Alternation
    | Group
    | Repeat
    | Backreference
)

LOOK_BEHINDS = ("(?<=", "(?<!")
LOOK_AROUNDS = ("(?=", "(?!", *LOOK_BEHINDS)

_MAX_NESTING = 50
_MAX_REPEAT_COUNT = 2**31 - 2
_CONTROL_ESCAPES = {"a": "\a", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
_LINE_FEED = CharacterClass(((10, 10),))
_NOT_LINE_FEED = CharacterClass(_LINE_FEED.ranges, negated=True)


@lru_cache(1024)
def parse(pattern: str) -> Node:
    """Parse a pattern into an AST. Flags are resolved during parsing, so the result is engine-independent."""
    return _PatternParser(pattern).whole()


def width(node: Node) -> tuple[float, float]:
    """Return the minimum and maximum match length in characters."""
    match node:
        case CharacterClass():
            return 1, 1
        case Concatenation(items):
            widths = [width(item) for item in items]
            return sum(low for low, _ in widths), sum(high for _, high in widths)
        case Alternation(options):
            lows, highs = zip(*map(width, options))
            return min(lows), max(highs)
        case Group(opening, body) if opening not in LOOK_AROUNDS:
            return width(body)
        case Repeat(body, min_count, max_count, _):
            low, high = width(body)
            return low * min_count, high and max_count and high * max_count
        case Backreference():
            return 0, math.inf
    return 0, 0


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> Ranges:
    """Sort code point ranges and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            low = merged[-1][0]
            high = max(high, merged.pop()[1])
        merged.append((low, high))
    return tuple(merged)


class _PatternParser:
    """Recursive descent parser for a single pattern."""

    def __init__(self, pattern: str):
        self._pattern = pattern
        self._position = 0
        self._nesting = 0
        self._flags: set[str] = set()
        self._n_groups = 0
        self._closed_groups: dict[str, int] = {}

    def whole(self) -> Node:
        while flags := self._take(r"\(\?([imsxu]+)\)"):
            self._flags |= set(flags[1])
        node = self._choice()
        if self._position < len(self._pattern):
            self._refuse("a closing bracket without an opening one")
        return node

    def _choice(self) -> Node:
        options = [self._series()]
        while self._take(r"\|"):
            options.append(self._series())
        return Alternation(tuple(options)) if len(options) > 1 else options[0]

    def _series(self) -> Node:
        items: list[Node] = []
        is_repeatable = False
        while True:
            if self._take(r"\(\?#[^)]*\)") or (
                "x" in self._flags and self._take(r"[ \t-\r]+|#[^\n]*")
            ):
                continue
            if self._take(r"(?=[|)]|\Z)"):
                return Concatenation(tuple(items)) if len(items) != 1 else items[0]
            if counts := self._counts():
                if not is_repeatable:
                    self._refuse("nothing to repeat")
                items[-1], is_repeatable = (
                    Repeat(items[-1], *counts, self._take(r"[?+]?")[0]),
                    False,
                )
            elif quoted := self._take(r"\\Q(.*?)(?:\\E|\Z)"):
                items += [self._literal(ord(character)) for character in quoted[1]]
                is_repeatable = bool(quoted[1])
            else:
                anchor = self._take(r"[$^]|\\[AZzbB]")
                items.append(self._anchor(anchor[0][-1]) if anchor else self._atom())
                is_repeatable = not anchor

    def _counts(self) -> tuple[int, float] | None:
        if quantifier := self._take(r"[*+?]"):
            return {"*": (0, math.inf), "+": (1, math.inf), "?": (0, 1)}[quantifier[0]]
        if not (braces := self._take(r"\{(?=[0-9,])([0-9]{0,20})(,?)([0-9]{0,20})\}")):
            return None
        min_count = int(braces[1] or 0)
        max_count = (
            int(braces[3]) if braces[3] else math.inf if braces[2] else min_count
        )
        if (
            min_count > min(max_count, _MAX_REPEAT_COUNT)
            or _MAX_REPEAT_COUNT < max_count < math.inf
        ):
            self._refuse("an impossible number of repeats")
        return min_count, max_count

    def _anchor(self, symbol: str) -> Node:
        if symbol == "^":
            return Group("(?<!", _NOT_LINE_FEED) if "m" in self._flags else Anchor("A")
        if symbol == "$":
            last_line_end = Group(
                "(?=", Concatenation((Repeat(_LINE_FEED, 0, 1, ""), Anchor("Z")))
            )
            return Group("(?!", _NOT_LINE_FEED) if "m" in self._flags else last_line_end
        return Anchor("Z" if symbol == "z" else symbol)

    def _atom(self) -> Node:
        if backreference := self._take(r"\\([1-9][0-9]*)|\(\?P=(\w+)\)|\\k<(\w+)>"):
            if (
                group_number := self._closed_groups.get(
                    backreference[backreference.lastindex]
                )
            ) is None:
                self._refuse("a reference to a group that has not ended")
            if group_number > 99:
                self._refuse("a reference beyond the 99th group")
            return Backreference(group_number, "i" in self._flags)
        if self._take(r"\("):
            return self._group()
        if self._take(r"\["):
            return self._class()
        if self._take(r"\."):
            return (
                CharacterClass(((0, sys.maxunicode),))
                if "s" in self._flags
                else _NOT_LINE_FEED
            )
        member = self._member()
        return (
            self._literal(member)
            if isinstance(member, int)
            else self._characters(member.ranges, member.classes)
        )

    def _group(self) -> Group:
        outer_flags, names = self._flags, []
        if lookaround_or_atomic := self._take(r"\?(?:<?[=!]|>)"):
            opening = f"({lookaround_or_atomic[0]}"
        elif flags := self._take(r"\?([imsxu]*)(?:-([imsx]+))?:"):
            opening, self._flags = "(?:", (self._flags | set(flags[1])) - set(
                flags[2] or ""
            )
        elif capture := self._take(r"\?P?<([A-Za-z_]\w*)>|(?!\?)"):
            self._n_groups += 1
            opening, names = "(", [str(self._n_groups), *filter(None, capture.groups())]
        else:
            self._refuse("an unknown kind of group, or flags that are not at the start")
        self._nesting += 1
        if self._nesting > _MAX_NESTING:
            self._refuse(f"more than {_MAX_NESTING} groups inside one another")
        body = self._choice()
        if not self._take(r"\)"):
            self._refuse("a group that is not closed")
        if (
            opening in LOOK_BEHINDS
            and not width(body)[0] == width(body)[1] <= _MAX_REPEAT_COUNT
        ):
            self._refuse("a look-behind whose length is not fixed")
        if self._closed_groups.keys() & names:
            self._refuse("a second group of the same name")
        self._closed_groups |= {name: int(names[0]) for name in names}
        self._flags, self._nesting = outer_flags, self._nesting - 1
        return Group(opening, body)

    def _class(self) -> CharacterClass:
        negated = bool(self._take(r"\^"))
        ranges = []
        classes = ""
        start = self._position
        while self._position == start or not self._take(r"\]"):
            low = high = self._class_member()
            if self._take(r"-(?!\])"):
                high = self._class_member()
                if not (isinstance(low, int) and isinstance(high, int) and low <= high):
                    self._refuse("an impossible range")
            if isinstance(low, int):
                ranges.append((low, high))
            else:
                ranges = [*ranges, *low.ranges]
                classes = classes + low.classes
        return self._characters(ranges, classes, negated)

    def _class_member(self) -> int | CharacterClass:
        if self._take(r"\[|&&"):
            self._refuse(
                "a nested class or an intersection, which Java and Python read differently"
            )
        if "x" in self._flags and self._take(r"[ \t-\r#]"):
            self._refuse(
                "an unescaped space or # in a class, which only Java ignores under the flag x"
            )
        return ord("\b") if self._take(r"\\b") else self._member()

    def _member(self) -> int | CharacterClass:
        """Parse a literal or an escape sequence into a code point or a character class."""
        if literal := self._take(r"[^\\]|\\[^A-Za-z0-9]"):
            return ord(literal[0][-1])
        if control := self._take(r"\\([afnrtv])"):
            return ord(_CONTROL_ESCAPES[control[1]])
        if shorthand := self._take(r"\\([dDsSwW])"):
            return CharacterClass(classes=shorthand[1])
        if octal := self._take(r"\\(0[0-7]{0,2}+)(?![0-7])"):
            return int(octal[1], 8)
        if hex_escape := self._take(
            r"\\(?:x(H{2})|x\{(H{1,6})\}|u(H{4})|U(H{8}))".replace("H", "[0-9A-Fa-f]")
        ):
            if (
                code_point := int(hex_escape[hex_escape.lastindex], 16)
            ) > sys.maxunicode or 0xD800 <= code_point <= 0xDFFF:
                self._refuse("a number that is no character")
            return code_point
        try:
            if name := self._take(r"\\N\{([^}]*)\}"):
                return ord(unicodedata.lookup(name[1]))
            if unicode_property := self._take(r"\\[pP](?:\{[\w= ]+\}|[A-Z])"):
                return CharacterClass(_unicode_property_ranges(unicode_property[0]))
        except (KeyError, TypeError, regex.error):
            self._refuse("an unknown name of a character or a property")
        self._refuse(
            "an unknown escape"
            if self._position < len(self._pattern)
            else "a class that is not closed"
        )

    def _literal(self, code_point: int) -> CharacterClass:
        return self._characters([(code_point, code_point)])

    def _characters(
        self,
        ranges: Iterable[tuple[int, int]],
        classes: str = "",
        negated: bool = False,
    ) -> CharacterClass:
        ranges = merge_ranges(ranges)
        if not (ranges or classes):
            self._refuse("a property that no character has")
        return CharacterClass(
            _add_case_variants(ranges) if ranges and "i" in self._flags else ranges,
            classes,
            negated,
        )

    def _take(self, token_pattern: str) -> re.Match[str] | None:
        if token := re.compile(token_pattern, re.DOTALL).match(
            self._pattern, self._position
        ):
            self._position = token.end()
        return token

    def _refuse(self, reason: str) -> NoReturn:
        raise InvalidPattern(f"{reason}, at position {self._position}")


@lru_cache(1024)
def _add_case_variants(ranges: Ranges) -> Ranges:
    class_body = "".join(rf"\U{low:08x}-\U{high:08x}" for low, high in ranges)
    variants = map(ord, re.findall(f"(?i)[{class_body}]", _cased_characters()))
    return merge_ranges(
        [*ranges, *((code_point, code_point) for code_point in variants)]
    )


@cache
def _cased_characters() -> str:
    """Return all cased characters. Only the first two Unicode planes contain cased scripts."""
    return "".join(
        character
        for character in map(chr, range(0x20000))
        if character.lower() != character.upper()
    )


@lru_cache(64)
def _unicode_property_ranges(escape: str) -> Ranges:
    all_characters = "".join(map(chr, range(sys.maxunicode + 1)))
    return tuple(
        (run.start(), run.end() - 1)
        for run in regex.finditer(f"{escape}+", all_characters)
    )
