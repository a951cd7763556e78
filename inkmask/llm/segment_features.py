"""Candidate segment generation and hashed segment-level features.

A token is a run of letters, a run of digits, or any other single non-whitespace character. A candidate spans up to
``MAX_TOKENS`` tokens on one line. It consists of numbers, capitalised words, words attached to a digit or an ``@``
without whitespace, and the punctuation that joins them. Lowercase prose is therefore never a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from inkmask.llm.tokens import (
    Tokens,
    lengths_to_offsets,
    classify_bytes,
    mix64,
    fibonacci_hash,
    is_char_start,
    utf8_bytes,
)

MAX_TOKENS = 16
N_FEATURES = 17
HASH_BITS = 18

_JOINER_CHARS = b".,-_+%@()/:'"
_OPENER_CHARS = b"+("

# Character classes. The first four double as token shapes; a symbol's shape is its character code.
_LOWER, _UPPER, _DIGIT, _SIGN, _SPACE = range(1, 6)
_ALL_CAPITALS = 5
_INITIAL = 6
_UP_TO_255 = 7
_DIGITS = 8
# Gap types: the separator that precedes a token.
_NOTHING, _BLANK, _LINE_START, _TEXT_START = range(4)

_HASH_MULTIPLIERS = mix64(fibonacci_hash(np.arange(1, N_FEATURES + 1))) | np.uint64(1)


class SegmentedTexts:
    """A tokenized batch of non-null texts, used to generate candidate segments."""

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = data, offsets = utf8_bytes(texts)
        char_classes = classify_bytes(data, _classify_character)
        run_classes = np.maximum(char_classes, _UPPER)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (run_classes[1:] != run_classes[:-1]) | (
            run_classes[1:] == _SIGN
        ) & is_char_start(data[1:])
        is_boundary[offsets] = True
        in_token = run_classes != _SPACE
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
        self.tokens = Tokens(lowercased, starts, ends, np.searchsorted(starts, offsets))

        # Pad with two start-of-text sentinel tokens so that every real token has neighbours.
        self._gaps = np.append(
            (starts > np.append(0, ends)[:-1]).astype(np.uint8),
            np.full(2, _TEXT_START, np.uint8),
        )
        self._gaps[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = (
            _LINE_START
        )
        self._gaps[self.tokens.bounds] = _TEXT_START
        self._words = np.append(self.tokens.hashes(), np.zeros(2, np.uint64))
        self._coarse, self._fine = (
            np.append(shapes, np.zeros(2, np.uint8))
            for shapes in self._shapes(char_classes)
        )

    @cached_property
    def positions(self) -> np.ndarray:
        """The position of each token. One position is skipped at every line start, so lines are never adjacent."""
        return np.arange(len(self._gaps)) + np.cumsum(self._gaps >= _LINE_START)

    def places(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end code point offsets of each inclusive token span."""
        continuation_bytes = np.flatnonzero(~is_char_start(self._data))
        text_indices = np.searchsorted(self.tokens.bounds, first_tokens, "right") - 1
        byte_offsets = (
            self._offsets[text_indices],
            self.tokens.starts[first_tokens],
            self.tokens.ends[last_tokens],
        )
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in byte_offsets
        )
        return text_indices, starts - text_starts, ends - text_starts

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the first tokens, last tokens and hash buckets (one row per feature) for each candidate length."""
        coarse, gaps = self._coarse, self._gaps
        chunk_ids = np.cumsum(gaps != _NOTHING)
        is_identifier = np.zeros(chunk_ids[-1] + 1, bool)
        is_identifier[chunk_ids[(coarse == _DIGIT) | (coarse == ord("@"))]] = True
        may_end = (
            _is_shape_in(coarse, _UPPER, _ALL_CAPITALS, _INITIAL, _DIGIT)
            | (coarse == _LOWER) & is_identifier[chunk_ids]
        )
        may_continue = (may_end | _is_shape_in(coarse, *_JOINER_CHARS)) & (
            gaps < _LINE_START
        )
        first_tokens = np.flatnonzero(
            may_end
            | _is_shape_in(coarse, *_OPENER_CHARS) & (np.roll(coarse, -1) == _DIGIT)
        )

        segment_hashes = np.zeros((4, len(first_tokens)), np.uint64)
        for length in range(1, MAX_TOKENS + 1):
            last_tokens = first_tokens + length - 1
            segment_hashes = self._extended(
                segment_hashes, last_tokens, gaps[last_tokens] * (length > 1)
            )
            complete = np.flatnonzero(may_end[last_tokens])
            yield first_tokens[complete], last_tokens[complete], self._slots(
                first_tokens[complete],
                last_tokens[complete],
                segment_hashes[:, complete],
            )
            if not len(extendable := np.flatnonzero(may_continue[last_tokens + 1])):
                return
            first_tokens = first_tokens[extendable]
            segment_hashes = segment_hashes[:, extendable]

    def _shapes(self, char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's coarse and fine shape. The fine shape also distinguishes numbers by length."""
        data = self._data
        starts = self.tokens.starts
        ends = self.tokens.ends
        coarse = np.where(
            char_classes[starts] == _SIGN,
            np.clip(data[starts], 32, 127),
            char_classes[starts],
        )
        all_caps = np.flatnonzero(
            (coarse == _UPPER) & (char_classes[ends - 1] == _UPPER)
        )
        coarse[all_caps] = np.where(
            ends[all_caps] - starts[all_caps] > 1, _ALL_CAPITALS, _INITIAL
        )
        fine = coarse.copy()
        numbers = np.flatnonzero(coarse == _DIGIT)
        lengths = ends[numbers] - starts[numbers]
        is_octet = (lengths == 3) & (
            self._three_bytes(numbers, starts[numbers]) <= int.from_bytes(b"255")
        )
        fine[numbers] = np.where(
            is_octet, _UP_TO_255, _DIGITS + np.minimum(lengths, 20)
        )
        return coarse, fine

    def _extended(
        self, segment_hashes: np.ndarray, tokens: np.ndarray, gaps: np.ndarray
    ) -> np.ndarray:
        """Return the running hashes and shape bitmask of each segment after appending one token."""
        (words, fine, coarse, shape_mask), shapes = segment_hashes, self._coarse[tokens]
        return np.array(
            [
                _combine_hashes(words, self._words[tokens]),
                _combine_hashes(fine, gaps, self._fine[tokens]),
                _combine_hashes(coarse, gaps, shapes),
                shape_mask | np.uint64(2) << shapes % 57 | gaps,
            ]
        )

    def _slots(
        self,
        first_tokens: np.ndarray,
        last_tokens: np.ndarray,
        segment_hashes: np.ndarray,
    ) -> np.ndarray:
        (words, fine, coarse, shape_mask), digits = segment_hashes, self._digit_counts(
            first_tokens, last_tokens
        )
        gaps = self._gaps
        prev_tokens = first_tokens - 1
        next_tokens = last_tokens + 1
        has_prev = gaps[first_tokens] != _TEXT_START
        has_next = gaps[next_tokens] != _TEXT_START
        prev_word = self._words[prev_tokens] * has_prev
        next_word = self._words[next_tokens] * has_next
        second_prev_word = self._words[prev_tokens - 1] * (
            has_prev & (gaps[prev_tokens] != _TEXT_START)
        )
        left_context = _combine_hashes(
            gaps[first_tokens],
            self._coarse[prev_tokens] * has_prev,
            gaps[prev_tokens] * has_prev,
        )
        right_context = _combine_hashes(
            gaps[next_tokens],
            self._coarse[next_tokens] * has_next,
            gaps[next_tokens + 1] * has_next,
        )
        features = [
            (last_tokens - prev_tokens).astype(np.uint64),
            words,
            fine,
            coarse,
            digits,
            _combine_hashes(shape_mask, digits),
            _combine_hashes(shape_mask, left_context),
            _combine_hashes(shape_mask, right_context),
            _combine_hashes(coarse, left_context, 0, 0, right_context),
            self._words[first_tokens],
            self._words[last_tokens],
            self._three_bytes(first_tokens, self.tokens.starts[first_tokens]),
            self._three_bytes(last_tokens, self.tokens.ends[last_tokens] - 3),
            _combine_hashes(shape_mask, gaps[first_tokens], prev_word),
            _combine_hashes(shape_mask, gaps[next_tokens], next_word),
            _combine_hashes(second_prev_word, prev_word, 1),
            _combine_hashes(
                shape_mask,
                self._words[
                    self._line_starts[
                        np.searchsorted(self._line_starts, first_tokens, "right") - 1
                    ]
                ],
            ),
        ]
        return (
            np.array(features) * _HASH_MULTIPLIERS[:, None] >> 64 - HASH_BITS
        ).astype(np.int32)

    def _digit_counts(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> np.ndarray:
        """Return twice each segment's digit count (capped at 24), plus one if it has 13+ digits that pass Luhn."""
        digit_offsets, luhn_sums = self._digit_sums
        starts = digit_offsets[first_tokens]
        ends = digit_offsets[last_tokens + 1]
        counts = 2 * np.minimum(ends - starts, 24)
        long_numbers = np.flatnonzero(ends - starts >= 13)
        counts[long_numbers] += (
            luhn_sums[ends[long_numbers] % 2, ends[long_numbers]]
            - luhn_sums[ends[long_numbers] % 2, starts[long_numbers]]
        ) % 10 == 0
        return counts.astype(np.uint64)

    @cached_property
    def _digit_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of digits before each token, and Luhn prefix sums with the even or odd positions doubled."""
        digit_positions = np.flatnonzero(self._data - ord("0") < 10)
        digits = self._data[digit_positions].astype(int) - ord("0")
        doubled = (
            digits << (np.arange(len(digits)) % 2 == parity) for parity in (0, 1)
        )
        luhn_sums = np.array(
            [lengths_to_offsets(values // 10 + values % 10) for values in doubled]
        )
        return (
            np.append(
                np.searchsorted(digit_positions, self.tokens.starts),
                len(digit_positions),
            ),
            luhn_sums,
        )

    @cached_property
    def _line_starts(self) -> np.ndarray:
        return np.flatnonzero(self._gaps >= _LINE_START)

    def _three_bytes(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pack the three bytes starting at each offset into an integer, clamping positions to the token's bounds."""
        low = self.tokens.starts[tokens]
        high = self.tokens.ends[tokens] - 1
        first, second, third = (
            self.tokens.data[np.clip(offsets + step, low, high)] for step in range(3)
        )
        return first.astype(np.uint64) << 16 | second.astype(np.uint64) << 8 | third


def _classify_character(character: str) -> int:
    """Return the character class. Caseless scripts count as uppercase, since any of their words may be a name."""
    if character.isalpha():
        return _LOWER if character.islower() else _UPPER
    return _DIGIT if character.isdecimal() else _SPACE if character.isspace() else _SIGN


def _is_shape_in(shapes: np.ndarray, *allowed: int) -> np.ndarray:
    return np.frombuffer(
        shapes.tobytes().translate(bytes(shape in allowed for shape in range(256))),
        bool,
    )


def _combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    combined = first.astype(np.uint64)
    for other in others:
        combined = fibonacci_hash(combined) + other
    return combined
