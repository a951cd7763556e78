"""Flat NumPy representation of an Arrow batch of texts, for the few steps that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from inkmask.functions.buffers import int_array, string_array
from inkmask.functions.long_text import LongText, Text, unpack_texts

SPAN_TYPE = pa.struct(
    [
        ("start_char", pa.int32()),
        ("end_char", pa.int32()),
        ("label", pa.string()),
        ("surface", pa.string()),
    ]
)

# Intermediate arrays are many times larger than the text, so a batch is processed in slices of this size.
_SLICE_CHARACTERS = 1 << 18


class TextBatch:
    """Concatenated texts, each terminated by a newline, with their word offsets.

    A word is a maximal run of letters and digits. Null texts are treated as empty.
    """

    def __init__(self, texts: Sequence[str | None]):
        texts = [text or "" for text in texts]
        self.size = len(texts)
        self.joined = "\n".join(texts) + "\n"
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._codes))
        boundaries = np.flatnonzero(
            np.diff(self.map_characters(str.isalnum, bool), prepend=False)
        )
        self.word_starts = boundaries[::2]
        self.word_ends = boundaries[1::2]
        self.first_words = np.searchsorted(self.word_starts, self.text_starts)
        self.word_texts = np.repeat(np.arange(self.size), np.diff(self.first_words))

    def map_characters(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, which is called once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup[self._codes]

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        """Return the substrings of the joined text at the given offsets."""
        joined = self.joined
        return [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def gaps_and_words(self) -> tuple[pa.Array, pa.Array]:
        """Return the separator preceding each word, and the words, without allocating Python strings."""
        encoded = np.frombuffer(self.joined.encode(), np.uint8)
        character_starts = np.flatnonzero(encoded >> 6 != 0b10)
        offsets = character_starts[
            np.append(0, np.column_stack([self.word_starts, self.word_ends]))
        ]
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(encoded)
        )
        gap_indices = np.arange(0, len(segments), 2)
        return segments.take(gap_indices), segments.take(gap_indices + 1)

    def spans(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        labels: Sequence[str] | pa.Array,
        **extra_fields: np.ndarray,
    ) -> pa.Array:
        """Build one span list per text, sorted by start, from offsets into the joined text and any ``extra_fields``."""
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        list_offsets = np.searchsorted(starts, self.text_starts)
        text_offsets = np.repeat(self.text_starts[:-1], np.diff(list_offsets))
        labels = (
            string_array(labels)
            if isinstance(labels, list)
            else pa.array(labels, pa.string())
        )
        fields = [
            int_array(starts - text_offsets),
            int_array(ends - text_offsets),
            labels.take(int_array(order)),
            string_array(self.cut(starts, ends)),
            *(pa.array(values[order]) for values in extra_fields.values()),
        ]
        spans = pa.StructArray.from_arrays(fields, [*SPAN_TYPE.names, *extra_fields])
        return pa.ListArray.from_arrays(int_array(list_offsets), spans)


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Split ``texts`` into batches of bounded size and yield (row slice, batch) pairs."""
    return _iter_slices(texts.to_numpy(zero_copy_only=False))


def map_text_batches(
    texts: pa.Array, func: Callable[[TextBatch], pa.Array]
) -> pa.Array:
    """Apply ``func``, which returns one value per text, to each batch of ``texts`` and concatenate the results."""
    return pa.concat_arrays([func(batch) for _, batch in iter_text_batches(texts)])


def find_in_windows(
    texts: pa.Array, find_spans: Callable[[TextBatch], pa.Array], reach: int
) -> pa.Array:
    """Like :func:`map_text_batches`, for spans that depend only on the text within ``reach`` of their start.

    A text longer than a slice is decoded and searched one window at a time, so only its spans grow with its length.
    """
    results = []
    for is_long, group in groupby(
        unpack_texts(texts, _SLICE_CHARACTERS), lambda text: isinstance(text, LongText)
    ):
        if is_long:
            results += (
                _find_spans_in_long_text(text, find_spans, reach) for text in group
            )
        else:
            results += (find_spans(batch) for _, batch in _iter_slices(list(group)))
    return pa.concat_arrays(results or [find_spans(TextBatch([]))])


def iter_text_windows(text: Text, reach: int) -> Iterator[tuple[str, int, range]]:
    """Yield (window, window offset, chunk range) per chunk of ``text``, with ``reach`` context characters each side."""
    step = max(_SLICE_CHARACTERS, reach)
    for chunk_start in range(0, len(text), step):
        window_start = max(chunk_start - reach, 0)
        yield text[window_start : chunk_start + step + reach], window_start, range(
            chunk_start, chunk_start + step
        )


def _find_spans_in_long_text(
    text: Text, find_spans: Callable[[TextBatch], pa.Array], reach: int
) -> pa.Array:
    results = []
    for window, window_start, chunk in iter_text_windows(text, reach):
        spans = find_spans(TextBatch([window])).flatten()
        starts, ends, *other_fields = spans.flatten()
        starts, ends = (
            np.array(offsets.to_pylist(), int) + window_start
            for offsets in (starts, ends)
        )
        shifted = pa.StructArray.from_arrays(
            [int_array(starts), int_array(ends), *other_fields], spans.type.names
        )
        results.append(
            shifted.take(
                int_array(
                    np.flatnonzero((chunk.start <= starts) & (starts < chunk.stop))
                )
            )
        )
    return pa.ListArray.from_arrays(
        int_array([0, sum(map(len, results))]), pa.concat_arrays(results)
    )


def _iter_slices(strings: Sequence[str | None]) -> Iterator[tuple[slice, TextBatch]]:
    slice_ids = np.cumsum([len(text or "") for text in strings]) // _SLICE_CHARACTERS
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(strings)]
    ):
        yield slice(start, end), TextBatch(strings[start:end])
