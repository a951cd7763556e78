"""Chunked processing of long texts in Arrow arrays.

A batch always contains at least one complete text. Converting it to a Python string would take up to four additional
bytes per character, as would every copy made during processing.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from codecs import utf_8_decode
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkmask.functions.buffers import string_array_from_utf8, offset_dtype

_BYTES_PER_BLOCK = 1 << 10


class LongText:
    """A UTF-8 buffer view supporting ``len`` and slicing by character. A slice decodes only the blocks it overlaps."""

    def __init__(self, utf8: pa.Buffer):
        self._utf8 = memoryview(utf8)
        self._byte_bounds = array("q", [0])
        self._bounds = array("q", [0])
        while (start_byte := self._byte_bounds[-1]) < len(utf8):
            end_byte = start_byte + _BYTES_PER_BLOCK
            block, n_bytes = utf_8_decode(
                self._utf8[start_byte:end_byte], "strict", end_byte >= len(utf8)
            )
            self._byte_bounds.append(start_byte + n_bytes)
            self._bounds.append(self._bounds[-1] + len(block))

    def __len__(self) -> int:
        return self._bounds[-1]

    def __getitem__(self, key: slice) -> str:
        start, end, _ = key.indices(len(self))
        low = bisect_right(self._bounds, start) - 1
        high = bisect_left(self._bounds, end)
        decoded = str(
            self._utf8[self._byte_bounds[low] : self._byte_bounds[high]], "utf-8"
        )
        offset = self._bounds[low]
        return decoded[start - offset : end - offset]


Text = str | LongText


def unpack_texts(texts: pa.Array, long_bytes: int) -> list[Text | None]:
    """Convert an Arrow array to Python strings, using zero-copy views for texts larger than ``long_bytes``."""
    if texts.nbytes <= long_bytes:
        return texts.to_pylist()
    _, offsets_buffer, utf8 = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype(texts.type), texts.offset + len(texts) + 1
    )[texts.offset :].tolist()
    unpacked = []
    for row_index, n_bytes in enumerate(pc.binary_length(texts).to_pylist()):
        if (n_bytes or 0) > long_bytes:
            unpacked += texts[len(unpacked) : row_index].to_pylist()
            unpacked.append(LongText(utf8[offsets[row_index] : offsets[row_index + 1]]))
    return unpacked + texts[len(unpacked) :].to_pylist()


def pack_texts(texts: Iterable[Iterable[str]], like: pa.Array) -> pa.Array:
    """Concatenate the chunks of each text into an Arrow array with the same type and nulls as ``like``."""
    if like.null_count == len(like):
        return like
    utf8, offsets = bytearray(), [0]
    for chunks in texts:
        for chunk in chunks:
            utf8 += chunk.encode()
        offsets.append(len(utf8))
    return string_array_from_utf8(like.type, utf8, offsets, like.is_valid().to_pylist())
