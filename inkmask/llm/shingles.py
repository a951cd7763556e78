"""Compute sets of 64-bit word n-gram hashes (shingles), and count the n-grams unique to each document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.llm.corpus import group_by_partition_id
from inkmask.llm.tokens import (
    to_binary_array,
    lengths_to_offsets,
    hash_windows,
    ranges,
    slice_batches,
    split_words,
    utf8_bytes,
)

# Target number of n-grams per fragment (hash-range partition).
NGRAMS_PER_FRAGMENT = 2_000_000
_SHUFFLE_SLICE_BYTES = 4 << 20
_PACKED_SCHEMA = "part INT, owners BINARY, values BINARY"


def compute_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated word n-gram hashes of each text, and the offsets that delimit the texts.

    A text with fewer than ``ngram_size`` words has one n-gram covering all of them, and a text without words has none.
    """
    words = split_words(texts)
    hashes, text_starts = words.hashes_apart(ngram_size - 1)
    counts = np.maximum(words.counts() - ngram_size + 1, words.counts() > 0)
    ngrams = hash_windows(hashes, range(ngram_size), len(hashes) - ngram_size + 1)[
        ranges(text_starts, counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        ngrams[start:end].sort()
    is_first = np.ones(len(ngrams) + 1, bool)
    is_first[1:-1] = ngrams[1:] != ngrams[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return ngrams[distinct_indices], np.searchsorted(distinct_indices, offsets)


def count_unshared_ngrams(
    docs: DataFrame, ngram_size: int, n_fragments: int
) -> DataFrame:
    """Return ``doc_id`` and ``n_unshared``, a lower bound on the number of n-grams found in no other document.

    The hash range is partitioned into fragments, which are counted independently and then summed per document.
    Hashes are truncated to 32 bits and packed for the shuffle; collisions can only lower the count. Each batch slice
    emits an n-gram at most twice, so a passage shared by many documents does not become a hot key. Null keys are
    treated as ID 0, and duplicate IDs are excluded from the result.
    """
    keyed_df = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text")

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SHUFFLE_SLICE_BYTES):
            ngrams, offsets = compute_shingle_sets(batch["text"], ngram_size)
            doc_ids, ngrams = _keep_first_two_postings(
                batch["doc_id"].to_numpy().repeat(np.diff(offsets)), ngrams
            )
            yield _pack_postings(
                (ngrams >> 32) * np.uint64(n_fragments) >> 32, doc_ids, ngrams
            )

    def count_in_fragment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_ids = np.empty(0, np.int64)
        ngrams = np.empty(0, np.uint32)
        for batch in batches:
            doc_ids, ngrams = map(np.append, (doc_ids, ngrams), _unpack_postings(batch))
            if len(ngrams) > 2 * NGRAMS_PER_FRAGMENT:
                doc_ids, ngrams = _keep_first_two_postings(doc_ids, ngrams)
        sort_keys = np.sort(
            ngrams.astype(np.uint64) << 32 | np.arange(len(ngrams), dtype=np.uint64)
        )
        is_boundary = np.concatenate(
            [[True], sort_keys[1:] >> 32 != sort_keys[:-1] >> 32, [True]]
        )
        doc_ids, counts = np.unique(
            doc_ids[sort_keys[is_boundary[1:] & is_boundary[:-1]].astype(np.uint32)],
            return_counts=True,
        )
        yield _pack_postings(doc_ids % n_fragments, doc_ids, counts)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.table(list(_unpack_postings(batch)), ["doc_id", "n"])
            sums = counts.group_by("doc_id", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from pa.table(
                {"doc_id": sums["doc_id"], "n": sums["n_sum"].cast(pa.int64())}
            ).to_batches()

    postings_df = keyed_df.mapInArrow(emit_postings, _PACKED_SCHEMA)
    fragment_counts_df = group_by_partition_id(
        postings_df, "part", n_fragments
    ).applyInArrow(count_in_fragment, _PACKED_SCHEMA)
    partial_sums_df = group_by_partition_id(
        fragment_counts_df, "part", n_fragments
    ).applyInArrow(sum_counts, "doc_id BIGINT, n BIGINT")
    duplicate_ids_df = keyed_df.groupBy("doc_id").count().where("count > 1")
    return (
        partial_sums_df.groupBy("doc_id")
        .agg(F.sum("n").alias("n_unshared"))
        .join(duplicate_ids_df, "doc_id", "left_anti")
    )


def _keep_first_two_postings(
    doc_ids: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two postings per n-gram, which is enough to show that it is shared. Input order is preserved."""
    order = np.argsort(ngrams)
    sorted_ngrams = ngrams[order]
    keep_mask = np.ones(len(ngrams), bool)
    keep_mask[order[2:][sorted_ngrams[2:] == sorted_ngrams[:-2]]] = False
    return doc_ids[keep_mask], ngrams[keep_mask]


def _pack_postings(
    partition_ids: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per partition, holding its document IDs and the low 32 bits of their values."""
    sort_keys = np.sort(
        partition_ids.astype(np.int64) << 32 | np.arange(len(partition_ids))
    )
    partition_ids = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    offsets = np.append(
        np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(partition_ids)
    )
    doc_ids = to_binary_array(doc_ids[order], offsets)
    values = to_binary_array(values[order].astype(np.uint32), offsets)
    return pa.record_batch(
        {
            "part": partition_ids[offsets[:-1]].astype(np.int32),
            "owners": doc_ids,
            "values": values,
        }
    )


def _unpack_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return utf8_bytes(batch["owners"])[0].view(np.int64), utf8_bytes(batch["values"])[
        0
    ].view(np.uint32)
