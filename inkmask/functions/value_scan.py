"""Mask many values in a text using a single multi-pattern scan."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Sequence

import ahocorasick

from inkmask.functions.long_text import Text

MASK = "█"

# Up to this many values, one search per value is faster than building an automaton, and still linear in text length.
DIRECT_SCAN_MAX_VALUES = 48
_MASKED_FLAG = b"\x01"
_MASKED_RUN = re.compile(_MASKED_FLAG + b"+")
_CHARACTERS_PER_PART = 1 << 16


def mask_in_turn(
    text: str, values: Sequence[str], few_values: int = DIRECT_SCAN_MAX_VALUES
) -> str:
    """Mask all occurrences of each value in ``text``, applying the non-empty ``values`` in order."""
    return "".join(mask_in_parts(text, values, few_values))


def mask_in_parts(
    text: Text, values: Sequence[str], few_values: int = DIRECT_SCAN_MAX_VALUES
) -> Iterable[str]:
    """Return the output of :func:`mask_in_turn` in chunks. A non-``str`` text is never materialized as one string.

    Masking only ever adds mask characters. So wherever a value matches the partially masked text, its anchor (its
    longest substring without a mask character) also matches the original, and one Aho-Corasick scan for the anchors
    finds all candidate positions. Each value then checks only its own candidates. Runtime is linear in the text
    length, the size of the values and the number of candidates. One flag byte per character tracks what is masked.
    """
    if isinstance(text, str) and len(values) <= few_values:
        for value in values:
            text = text.replace(value, MASK * len(value))
        return [text]

    anchors = [_anchor(value) for value in values]
    occurrences = _find_occurrences(text, anchors)
    mask_flags = bytearray(len(text))
    for value, anchor in zip(values, anchors):
        if last_offsets := occurrences.get(anchor):
            is_mask_free = value == anchor
            value_flags = _MASKED_FLAG * len(value)
            anchor_last_index = value.index(anchor) + len(anchor) - 1
            prev_end = 0
            for last_offset in last_offsets:
                start = last_offset - anchor_last_index
                end = last_offset - anchor_last_index + len(value)
                if start < prev_end:
                    continue
                if (
                    mask_flags.find(_MASKED_FLAG, start, end) < 0
                    if is_mask_free
                    else _render_masked_slice(text, mask_flags, start, end) == value
                ):
                    mask_flags[start:end], prev_end = value_flags, end
    chunk_starts = range(0, len(text), _CHARACTERS_PER_PART)
    return (
        _render_masked_slice(
            text, mask_flags, chunk_start, chunk_start + _CHARACTERS_PER_PART
        )
        for chunk_start in chunk_starts
    )


def may_occur(text: Text, values: Sequence[str]) -> list[bool]:
    """Return, for each value, whether masking it could change ``text``, allowing for any earlier masking."""
    anchors = [_anchor(value) for value in values]
    occurrences = _find_occurrences(text, anchors)
    return [bool(occurrences.get(anchor)) for anchor in anchors]


def _anchor(value: str) -> str:
    return max(value.split(MASK), key=len) if MASK in value else value


def _render_masked_slice(
    text: Text, mask_flags: bytearray, start: int, end: int
) -> str:
    """Return ``text[start:end]`` with each flagged character replaced by ``MASK``."""
    pieces = []
    for run in _MASKED_RUN.finditer(mask_flags, start, end):
        pieces += text[start : run.start()], MASK * (run.end() - run.start())
        start = run.end()
    return "".join([*pieces, text[start:end]])


def _find_occurrences(text: Text, strings: Iterable[str]) -> dict[str, array[int]]:
    """Map each non-empty string no longer than ``text`` to the last-character offsets of its occurrences."""
    occurrences = {
        string: array("i") for string in strings if 0 < len(string) <= len(text)
    }
    if occurrences:
        automaton = ahocorasick.Automaton()
        for string, last_offsets in occurrences.items():
            automaton.add_word(string, last_offsets)
        automaton.make_automaton()
        # Scan in overlapping chunks, because the automaton copies its input at four bytes per character.
        max_length = max(map(len, occurrences))
        for chunk_start in range(
            0, len(text), chunk_size := max(_CHARACTERS_PER_PART, max_length)
        ):
            scan_start = max(chunk_start - max_length, 0)
            for last_offset, last_offsets in automaton.iter(
                text[scan_start : chunk_start + chunk_size]
            ):
                if scan_start + last_offset >= chunk_start:
                    last_offsets.append(scan_start + last_offset)
    return occurrences
