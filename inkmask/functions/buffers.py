"""Build Arrow arrays directly from buffers.

``pa.array`` and ``to_numpy`` import pandas, which adds about 25 MB per Python worker, and a redaction job runs five
workers per core. Redaction steps therefore write with these helpers and read with ``to_pylist``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def int_array(values: Sequence[int] | np.ndarray) -> pa.Array:
    """Build an int32 Arrow array from ``values``."""
    return pa.Array.from_buffers(
        pa.int32(), len(values), [None, pa.py_buffer(np.array(values, np.int32))]
    )


def string_array(strings: Sequence[str | None]) -> pa.Array:
    """Build an Arrow string array from ``strings``, mapping None to null."""
    encoded = [(string or "").encode() for string in strings]
    offsets = np.cumsum([0, *map(len, encoded)])
    is_valid = [string is not None for string in strings]
    return string_array_from_utf8(
        pa.string(), b"".join(encoded), offsets.tolist(), is_valid
    )


def string_array_from_utf8(
    string_type: pa.DataType,
    utf8: bytes | bytearray,
    offsets: list[int],
    is_valid: list[bool],
) -> pa.Array:
    """Build an Arrow string array delimited by consecutive ``offsets`` into ``utf8``, without copying the data."""
    validity = np.packbits(np.array(is_valid, bool), bitorder="little")
    buffers = [
        pa.py_buffer(data)
        for data in (validity, np.array(offsets, offset_dtype(string_type)), utf8)
    ]
    return pa.Array.from_buffers(string_type, len(is_valid), buffers)


def offset_dtype(string_type: pa.DataType) -> type:
    """Return the NumPy dtype of the offsets buffer for an Arrow string type."""
    return np.int64 if pa.types.is_large_string(string_type) else np.int32
