"""Spaced seeds: hashes of a text's words under fixed masks, where a zero is a wildcard that allows a substitution."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from inkmask.llm.tokens import (
    Tokens,
    classify_bytes,
    hash_windows,
    is_char_start,
    utf8_bytes,
)

SEED_SCHEMA = (
    "mask INT, n_words BIGINT, position BIGINT, seed BIGINT, context ARRAY<BIGINT>"
)

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_BETWEEN_WORDS, _IN_WORD, _WHOLE_WORD = range(3)
# A short item is split into interleaved parts. Each mask hashes this many, and skips one more part per substitution.
_PARTS_READ = 3


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced seed masks used to detect overlaps.

    A document overlaps an item if ``window`` consecutive aligned words match with at most ``substitutions``
    mismatches. For a shorter item, down to one word, the window is the whole item. It allows the same proportion of
    substitutions, rounded down, and uses its own masks. ``masks`` that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101011", "11001111")

    def __post_init__(self) -> None:
        if not self.masks or not all(
            regex.fullmatch("1([01]*1)?", mask) for mask in self.masks
        ):
            raise ValueError(
                "A mask is made of ones and zeros, and begins and ends with a one."
            )
        if self.reach + self.window > 63 or any(
            len(mask) > self.window for mask in self.masks
        ):
            raise ValueError(
                "The masks must fit into the window, and the words around a hit into 63 bits."
            )
        shifted_masks = [
            {shift + position for position in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(
            range(self.window), min(self.substitutions, self.window)
        ):
            if not any(
                positions.isdisjoint(substituted) for positions in shifted_masks
            ):
                raise ValueError(
                    f"No mask finds a window whose words {substituted} are substituted."
                )

    @property
    def reach(self) -> int:
        """The maximum distance, in words, from the start of a window to a seed hit inside it."""
        return max(self.window - min(map(len, self.masks)), self.substitutions)

    @cached_property
    def all_masks(self) -> list[str]:
        """The distinct masks for all item lengths. A mask's index in this list is its ID."""
        return list(
            dict.fromkeys(
                mask
                for n_words in range(self.window, 0, -1)
                for mask in self.masks_for(n_words)
            )
        )

    def tolerated(self, n_words: int) -> int:
        """Return the maximum number of substitutions allowed in an overlap with an item of ``n_words`` words."""
        return min(n_words, self.window) * self.substitutions // self.window

    def masks_for(self, n_words: int) -> Sequence[str]:
        """Return masks such that at least one matches any overlap with an item of ``n_words`` words.

        Short items that allow the same number of substitutions share the masks of the shortest such length.
        """
        if n_words >= self.window:
            return self.masks
        if not (max_substitutions := self.tolerated(n_words)):
            return ["1" * n_words]
        min_length = min(
            length
            for length in range(n_words + 1)
            if self.tolerated(length) == max_substitutions
        )
        n_parts = min(max_substitutions + _PARTS_READ, min_length)
        return [
            "".join(
                "0" if position % n_parts in skipped_parts else "1"
                for position in range(min_length)
            ).strip("0")
            for skipped_parts in combinations(range(n_parts), max_substitutions)
        ]

    def find(
        self,
        batch: pa.RecordBatch,
        mask_ids: Sequence[int],
        pad_hash: int,
        select: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the seeds of the ``text`` column for each mask, as the batch's other columns plus ``SEED_SCHEMA``.

        Args:
            pad_hash: the padding value used in a seed's ``context`` for positions outside its text.
            select: takes an array of seeds and returns the indices of those to keep.
        """
        words = split_alphanumeric_words(batch["text"])
        passthrough = batch.drop_columns("text")
        hashes, text_starts = words.hashes_apart(self.window, pad_hash)
        context_offsets = np.arange(-self.reach, self.window)
        for mask_id in mask_ids:
            mask = self.all_masks[mask_id]
            seeds = hash_windows(
                hashes, _set_bit_positions(mask), len(hashes) - self.window
            ) + np.uint64(mask_id)
            indices = select(seeds)
            text_ids = np.maximum(np.searchsorted(text_starts, indices, "right") - 1, 0)
            positions = indices - text_starts[text_ids]
            n_words = words.counts()[text_ids]
            in_bounds = (positions >= 0) & (positions + len(mask) <= n_words)
            indices, text_ids = indices[in_bounds], text_ids[in_bounds]
            contexts = hashes[indices[:, None] + context_offsets].ravel().view(np.int64)
            yield pa.record_batch(
                {
                    **{
                        name: passthrough[name].take(text_ids)
                        for name in passthrough.schema.names
                    },
                    "mask": np.full(len(indices), mask_id, np.int32),
                    "n_words": n_words[in_bounds],
                    "position": positions[in_bounds],
                    "seed": seeds[indices].view(np.int64),
                    "context": pa.ListArray.from_arrays(
                        np.arange(len(indices) + 1) * len(context_offsets), contexts
                    ),
                }
            )


def split_alphanumeric_words(texts: pa.Array) -> Tokens:
    """Split texts into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    classes = classify_bytes(data, _classify_character)
    unspaced_positions = np.flatnonzero(classes == _WHOLE_WORD)
    candidate_boundaries = np.append(unspaced_positions, unspaced_positions + 1)
    boundaries = candidate_boundaries[
        is_char_start(data.take(candidate_boundaries, mode="clip"))
    ]
    words = Tokens.from_runs(
        data, np.append(offsets, boundaries), classes != _BETWEEN_WORDS
    )
    return replace(words, bounds=words.bounds[: len(offsets)])


def _classify_character(character: str) -> int:
    if not character.isalnum():
        return _BETWEEN_WORDS
    return _WHOLE_WORD if _UNSPACED_SCRIPT_PATTERN.match(character) else _IN_WORD


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]
