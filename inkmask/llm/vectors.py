"""Sum fixed-size vectors, such as gradients or weights, across any number of tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VECTOR_SCHEMA = "vector BINARY"
_MAX_BYTES_PER_REDUCER = 24 << 20


def to_vector_row(values: np.ndarray) -> pa.RecordBatch:
    """Serialize a vector as a single-row batch with ``VECTOR_SCHEMA``."""
    return pa.record_batch({"vector": [values.astype(np.float64).tobytes()]})


def sum_vectors(vectors_df: DataFrame, n_vectors: int, dim: int) -> np.ndarray:
    """Return the element-wise sum of at most ``n_vectors`` vectors of length ``dim``.

    Uses tree aggregation so that no process receives more than about 24 MB or two vectors, whichever is larger.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (
                np.frombuffer(value.as_buffer())
                for batch in batches
                for value in batch["vector"]
            ),
            np.zeros(dim),
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_vector_row(sum_batches(batches))

    fan_in = max(_MAX_BYTES_PER_REDUCER // (8 * dim), 2)
    while n_vectors > fan_in:
        n_vectors = math.ceil(n_vectors / fan_in)
        vectors_df = vectors_df.repartition(n_vectors).mapInArrow(
            sum_partition, VECTOR_SCHEMA
        )
    return sum_batches(vectors_df.toArrow().to_batches())
