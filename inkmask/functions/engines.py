"""Select the regex engine for a rule and render the rule's AST in that engine's syntax.

The user's pattern is never passed to either engine directly. Both receive explicit characters with the flags already
resolved, so differences in case folding, line terminators and syntax do not apply, and the choice of engine affects
only performance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import groupby

from inkmask.functions.binding import sql_string_literal
from inkmask.functions.dialect import (
    LOOK_AROUNDS,
    Anchor,
    Backreference,
    CharacterClass,
    Alternation,
    Group,
    Node,
    Repeat,
    Concatenation,
    merge_ranges,
    parse,
    width,
)
from inkmask.functions.patterns import LETTER_OR_DIGIT

# The JVM regex engine recurses at each step of a match, and a stack overflow kills the executor.
_MAX_JVM_FRAMES = 800
# The JVM checks the ranges of a character class sequentially, whereas Python uses a lookup table.
_MAX_JVM_RANGES = 32
# Up to this many substring searches are still cheaper than a single regex scan.
_MAX_PREFILTER_LITERALS = 8

# The JVM's word characters differ from the dialect's: they include combining marks, connectors, joiners and
# enclosed letters, and exclude numbers such as superscripts and fractions, and recently added letters and digits.
_ENGINE_DEPENDENT_CHARACTERS = (
    r"\p{M}\p{Pc}\p{IsJoin_Control}[\p{So}&&\p{IsAlphabetic}]\p{No}\p{Cn}"
)
_ENGINE_INDEPENDENT_TEXT = (
    rf"\A(?:[\x00-\xb1]++|█++|[^{_ENGINE_DEPENDENT_CHARACTERS}])*+\z"
)

_WORD_CHARACTER = f"[_{LETTER_OR_DIGIT}]"
# Decimal digits added in Unicode 14 through 15.1.
_NEW_UNICODE_DIGITS = r"\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"


@dataclass(frozen=True)
class _RegexSyntax:
    """Engine-specific syntax: a code point formatter, plus overrides for shorthand classes and anchors."""

    code_point: Callable[[int], str]
    escapes: Mapping[str, str]

    def of(self, node: Node) -> str:
        match node:
            case CharacterClass(((low, high),), "", False) if low == high:
                return self.code_point(low)
            case CharacterClass((), classes, False) if len(classes) == 1:
                return self._escape(classes)
            case CharacterClass(ranges, classes, negated):
                members = [
                    *(self._range(low, high) for low, high in ranges),
                    *map(self._escape, classes),
                ]
                return f"[{'^' * negated}{''.join(members)}]"
            case Anchor(letter):
                return self._escape(letter)
            case Concatenation(items):
                return "".join(map(self.of, items))
            case Alternation(options):
                return "|".join(map(self.of, options))
            case Group(opening, body):
                return f"{opening}{self.of(body)})"
            case Repeat(body, min_count, max_count, mode):
                return f"{self.of(body)}{{{min_count},{max_count if max_count < math.inf else ''}}}{mode}"
            case Backreference(group_number, ignore_case):
                return rf"(?{'i' * ignore_case}:\{group_number})"

    def _escape(self, letter: str) -> str:
        return self.escapes.get(letter, f"\\{letter}")

    def _range(self, low: int, high: int) -> str:
        """Render a range, expanding ASCII ranges because the JVM uses a lookup table for single ASCII characters."""
        if low == high or high < 128:
            return "".join(map(self.code_point, range(low, high + 1)))
        return f"{self.code_point(low)}-{self.code_point(high)}"


_PYTHON_SYNTAX = _RegexSyntax(lambda code: rf"\U{code:08x}", {})
_JVM_SYNTAX = _RegexSyntax(
    lambda code: (
        chr(code) if code < 128 and chr(code).isalnum() else rf"\x{{{code:x}}}"
    ),
    {"Z": r"\z", "s": r"[\s\x1c-\x1f]", "S": r"[^\s\x1c-\x1f]"},
)
_JVM_EXPLICIT_SYNTAX = replace(
    _JVM_SYNTAX,
    escapes={
        **_JVM_SYNTAX.escapes,
        "d": rf"[\d{_NEW_UNICODE_DIGITS}]",
        "D": rf"[^\d{_NEW_UNICODE_DIGITS}]",
        "w": _WORD_CHARACTER,
        "W": f"[^{_WORD_CHARACTER}]",
        "b": "(?:(?<={w})(?!{w})|(?<!{w})(?={w}))".format(w=_WORD_CHARACTER),
        "B": "(?:(?<={w})(?={w})|(?<!{w})(?!{w}))".format(w=_WORD_CHARACTER),
    },
)


def is_jvm_compatible(pattern: str) -> bool:
    """Return whether the JVM is guaranteed to find the same matches as Python without overflowing its stack.

    The engines resume differently after an empty match, so patterns that can produce one run in Python.
    """
    tree = parse(pattern)
    return (
        0 < width(tree)[0] < 2**30
        and _estimate_jvm_stack_depth(tree) <= _MAX_JVM_FRAMES
    )


def to_python_pattern(pattern: str) -> re.Pattern[str]:
    """Compile ``pattern`` for Python's regex engine, which supports the full dialect."""
    return re.compile(_PYTHON_SYNTAX.of(parse(pattern)))


def to_jvm_pattern(pattern: str, *, spell_out_words: bool = False) -> str:
    """Translate a pattern to JVM syntax, optionally with explicit word and digit classes.

    The pattern must satisfy :func:`is_jvm_compatible`.
    """
    tree = parse(pattern)
    # A first-character lookahead rejects most positions far more cheaply than a word boundary or an alternation.
    if not _starts_with_character_class(tree) and not any(
        first.negated for first in _first_character_classes(tree)
    ):
        ranges = merge_ranges(
            char_range
            for first in _first_character_classes(tree)
            for char_range in first.ranges
        )
        classes = "".join(
            sorted(
                {
                    letter
                    for first in _first_character_classes(tree)
                    for letter in first.classes
                }
            )
        )
        if len(ranges) <= _MAX_JVM_RANGES:
            tree = Concatenation(
                (Group("(?=", CharacterClass(ranges, classes)), Group("(?:", tree))
            )
    # The JVM advances and looks behind by whole code points only if the pattern contains a supplementary character,
    # so append one in a regex comment.
    return f"(?U){(_JVM_EXPLICIT_SYNTAX if spell_out_words else _JVM_SYNTAX).of(tree)}(?x)#\U00010000"


def get_prefilter_literals(pattern: str) -> list[str]:
    """Return a few literals such that every match contains at least one, or an empty list if none are found.

    Texts that contain none of the literals can skip the regex scan.
    """
    literals = _extract_prefilter_literals(parse(pattern))
    return [] if "" in literals else sorted(literals)


def has_engine_dependent_characters_sql(text: str) -> str:
    """Build a SQL predicate for whether the JVM's word and digit classes could be wrong for the variable ``text``."""
    return f"octet_length({text}) != length({text}) AND {text} NOT RLIKE {sql_string_literal(_ENGINE_INDEPENDENT_TEXT)}"


def pattern_sql(pattern: str, engine_dependent_sql: str) -> str:
    """Build SQL that picks the native or explicit form of ``pattern`` for each row.

    Explicit word classes are several times slower, so they are used only where ``engine_dependent_sql`` is true.
    """
    native = to_jvm_pattern(pattern)
    explicit = to_jvm_pattern(pattern, spell_out_words=True)
    if native == explicit:
        return sql_string_literal(native)
    return f"if({engine_dependent_sql}, {sql_string_literal(explicit)}, {sql_string_literal(native)})"


def _estimate_jvm_stack_depth(node: Node) -> float:
    """Return an upper bound on the JVM stack depth of a match, or infinity if the engines may backtrack differently."""
    match node:
        case CharacterClass(ranges, _, _):
            return 1 if len(ranges) <= _MAX_JVM_RANGES else math.inf
        case Anchor():
            return 6
        case Concatenation(items):
            return sum(map(_estimate_jvm_stack_depth, items))
        case Alternation(options):
            return 2 + max(map(_estimate_jvm_stack_depth, options))
        case Group(_, body):
            return 2 + _estimate_jvm_stack_depth(body)
        case Repeat(CharacterClass(ranges, classes, negated) as body, _, max_count, _):
            # A bounded repeat is iterative, but recurses wherever BMP characters and surrogate pairs alternate.
            is_iterative = max_count == math.inf or not (
                classes or negated or ranges[-1][1] > 0xFFFF
            )
            return _estimate_jvm_stack_depth(body) + (1 if is_iterative else max_count)
        case Repeat(body, _, max_count, mode) if mode != "+" and width(body)[0] > 0:
            return max(max_count, 1) * (2 + _estimate_jvm_stack_depth(body))
    return math.inf


def _extract_prefilter_literals(node: Node) -> set[str]:
    """Return the prefilter literals for ``node``. The empty string, which every match contains, means no constraint."""
    match node:
        case Concatenation(items):
            runs = ({"".join(run)} for _, run in groupby(map(_literal, items), bool))
            return max(
                [{""}, *runs, *map(_extract_prefilter_literals, items)],
                key=lambda literals: min(map(len, literals)),
            )
        case Alternation(options) if len(options) <= _MAX_PREFILTER_LITERALS:
            literals = set().union(*map(_extract_prefilter_literals, options))
            minimal = {
                literal
                for literal in literals
                if not any(other in literal for other in literals - {literal})
            }
            return minimal if len(minimal) <= _MAX_PREFILTER_LITERALS else {""}
        case Group(opening, body) if opening not in LOOK_AROUNDS:
            return _extract_prefilter_literals(body)
        case Repeat(body, min_count, _, _) if min_count > 0:
            return _extract_prefilter_literals(body)
    return {_literal(node)}


def _literal(node: Node) -> str:
    match node:
        case CharacterClass(((low, high),), "", False) if low == high:
            return chr(low)
    return ""


def _starts_with_character_class(node: Node) -> bool:
    match node:
        case Concatenation((first, *_)):
            return _starts_with_character_class(first)
        case Repeat(CharacterClass(), min_count, _, _):
            return min_count > 0
    return isinstance(node, CharacterClass)


def _first_character_classes(node: Node) -> list[CharacterClass]:
    """Return character classes whose union covers the first character of every non-empty match."""
    match node:
        case CharacterClass():
            return [node]
        case Concatenation(items):
            n_optional = next(
                (index for index, item in enumerate(items) if width(item)[0]),
                len(items),
            )
            return _first_character_classes(Alternation(items[: n_optional + 1]))
        case Alternation(options):
            return [
                first
                for option in options
                for first in _first_character_classes(option)
            ]
        case Group(opening, body) if opening not in LOOK_AROUNDS:
            return _first_character_classes(body)
        case Repeat(body, _, _, _):
            return _first_character_classes(body)
    return []
