"""Vectorized tokenization of Arrow texts, using flat NumPy arrays over their UTF-8 bytes.

No Python object is allocated per token, which lets a task process tens of megabytes per second.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Intermediate arrays are many times larger than the text, so texts are processed in slices of about this size.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class Tokens:
    """Tokens stored as byte ranges of ``data``. Text ``i`` has the token indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_runs(
        cls, data: np.ndarray, offsets: np.ndarray, in_token: np.ndarray
    ) -> Tokens:
        """Build tokens from the maximal runs of bytes marked ``in_token`` within each text."""
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = in_token[1:] & in_token[:-1]
        continues[offsets] = False
        starts = np.flatnonzero(in_token & ~continues[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_token & ~continues[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def from_cuts(
        cls, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> Tokens:
        """Build tokens that cover the texts. ``is_boundary`` marks token boundaries, including text boundaries."""
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )

    @classmethod
    def whole(cls, texts: pa.Array) -> Tokens:
        """Treat each text as a single token."""
        data, offsets = utf8_bytes(texts)
        return cls(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def take(self, indices: np.ndarray) -> Tokens:
        """Return the tokens at ``indices`` as a single text."""
        return Tokens(
            self.data,
            self.starts[indices],
            self.ends[indices],
            np.array([0, len(indices)]),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        if len(long_ids := np.flatnonzero(lengths > 8)):
            n_extra = (lengths[long_ids] - 1) // 8
            offsets = 8 * ranges(np.ones_like(n_extra), n_extra)
            chunk_sizes = np.minimum(lengths[long_ids].repeat(n_extra) - offsets, 8)
            chunks = (
                u64_view[self.starts[long_ids].repeat(n_extra) + offsets]
                & _LOW_BYTE_MASKS[chunk_sizes]
            )
            hashes[long_ids] += np.add.reduceat(
                mix64(chunks + fibonacci_hash(offsets)),
                lengths_to_offsets(n_extra)[:-1],
            )
        return mix64(hashes + fibonacci_hash(lengths + 1))

    @cached_property
    def distinct(self) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """The dictionary encoding of the tokens: the distinct tokens, their hashes, and each token's code."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        representative_indices = np.empty(len(encoded.dictionary), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        return self.take(representative_indices), encoded.dictionary.to_numpy(), codes

    def strings(self) -> pa.Array:
        """Return the bytes of each token as an Arrow binary array."""
        lengths = self.ends - self.starts
        return to_binary_array(
            self.data[ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )

    def hashes_apart(
        self, gap: int, pad_hash: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token hashes with ``gap`` padding values around every text, and each text's start index."""
        hashes = np.insert(self.hashes(), self.bounds.repeat(gap), pad_hash)
        return hashes, self.bounds[:-1] + gap * np.arange(1, len(self.bounds))


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    data, offsets = utf8_bytes(texts)
    lowercased = data.tobytes().lower()
    in_token = np.frombuffer(lowercased.translate(_NON_WHITESPACE_TABLE), bool)
    return Tokens.from_runs(np.frombuffer(lowercased, np.uint8), offsets, in_token)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte with the class of its character. ``classify`` is called once per distinct character."""
    ascii_table = bytes(classify(chr(byte)) for byte in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        [classify(chr(code_point)) for code_point in unique_code_points], np.uint8
    )[inverse]
    classes[non_ascii] = char_classes[np.cumsum(is_char_start(data[non_ascii])) - 1]
    return classes


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return whether each byte is the first byte of a UTF-8 character."""
    return data & 0xC0 != 0x80


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``target_bytes`` of text each. A text is never split."""
    _, offsets = utf8_bytes(texts)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller ones by applying :func:`iter_text_slices` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array of the raw bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, from 0 to their sum."""
    return np.append(0, np.cumsum(lengths))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def hash_windows(hashes: np.ndarray, offsets: Iterable[int], count: int) -> np.ndarray:
    """For each of the first ``count`` positions, combine the ``hashes`` at the relative ``offsets`` into one hash."""
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + count]
    return combined


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Spread small integers evenly over 64 bits using Fibonacci hashing."""
    return values.astype(np.uint64) * _GOLDEN_RATIO


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
