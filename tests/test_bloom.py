import tracemalloc

import numpy as np
import pyarrow as pa

from inkmask.operators import bloom


def test_shard_filters_probe_batches_without_full_copy():
    record_dtype = np.dtype([("row", np.int64), ("hash", np.int64)])
    records = np.rec.fromarrays([np.arange(1 << 20)] * 2, record_dtype)
    probe_batches = pa.chunked_array(
        [[batch.tobytes() for batch in np.split(records, 256)]]
    )
    filter_words = np.where(np.arange(1024) == 7, -1, 0)
    tracemalloc.start()
    try:
        matches = bloom._filter_probe_batches(probe_batches, record_dtype, filter_words)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches["row"].tolist() == list(range(7, 1 << 20, 1024))
    assert peak_bytes < records.nbytes / 3
