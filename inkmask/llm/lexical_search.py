"""BM25 search over a corpus, using integer scores so that rankings are identical across machines.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given N documents with terms
and L terms in total, a term with document frequency df has the IDF weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
If it occurs tf times in a document of n terms, its impact is
``10**9 * tf // (1000 * tf + 8 * (25 + 75 * n * N // L))``, which is BM25 with k1 = 0.8 and b = 0.75. A document's score
is the sum of weight times impact over the query terms, including duplicates.

The index is partitioned by document into segments of bounded size, so a frequent term never becomes a hot key and
postings are not shuffled during indexing or search. Only each task's top hits per query are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.llm.corpus import select_id_and_text
from inkmask.llm.range_maximum import MAX_DOCUMENTS, QueryBatch, Segment
from inkmask.llm.tokens import (
    Tokens,
    lengths_to_offsets,
    ranges,
    slice_batches,
    utf8_bytes,
)
from inkmask.operators.skew import top_k_per_group
from inkmask.sources import hadoop
from inkmask.sources.outputs import replace_output
from inkmask.sources.scratch import materialize

QUERY_BLOCK_BYTES = 256 << 10
_BYTES_PER_QUERY = 128
_TERMS_PER_SEGMENT = 1_500_000

_IS_TERM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_SEGMENT_SCHEMA = """
    n_documents BIGINT, n_terms BIGINT, doc_ids ARRAY<BIGINT>, lengths BINARY,
    terms BINARY, list_lengths BINARY, documents BINARY, frequencies BINARY"""


def split_terms(texts: pa.Array) -> Tokens:
    """Tokenize texts into search terms, lowercasing A-Z."""
    data, offsets = utf8_bytes(texts)
    lowered = data.tobytes().lower()
    return Tokens.from_runs(
        np.frombuffer(lowered, np.uint8),
        offsets,
        np.frombuffer(lowered.translate(_IS_TERM_BYTE), bool),
    )


class SearchIndex:
    """An inverted index over all terms in a corpus, stored as a table with one row per segment.

    Segments store term frequencies rather than scores, so two indexes can be merged by unioning their ``segments``.
    """

    def __init__(self, segments: DataFrame):
        self.segments = segments

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        key: str = "doc_id",
        text: str = "text",
        documents_per_segment: int = MAX_DOCUMENTS,
    ) -> SearchIndex:
        """Build an index at ``path``, overwriting any existing one, or in scratch space if no path is given.

        Each row is indexed as a document, including duplicates. Texts are never truncated. Null texts and texts with
        no terms are skipped. Other columns are ignored, and empty input gives an empty index.
        """
        if not 0 < documents_per_segment <= MAX_DOCUMENTS:
            raise ValueError(f"A segment holds 1 to {MAX_DOCUMENTS} documents.")

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_inverted_segment(*group)
                for group in _batch_into_segments(batches, documents_per_segment)
            )

        segments = select_id_and_text(docs, key, text).mapInArrow(
            build_segments, _SEGMENT_SCHEMA
        )
        return cls(replace_output(segments, path) if path else materialize(segments))

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> SearchIndex:
        """Load the indexes at ``paths`` as a single combined index."""
        return cls(
            spark.read.schema(_SEGMENT_SCHEMA).parquet(*map(hadoop.literal, paths))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        key: str = "item_id",
        text: str = "text",
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` documents with a positive score for each query, exactly matching an exhaustive search.

        Ties are broken by ascending ID, nulls last. A query with no terms returns no rows. Query rows are deduplicated,
        and different texts with the same key, which may be null, are ranked separately. Other columns are ignored.
        Queries are broadcast in blocks of about ``block_bytes``, so there is no limit on their number.

        Returns:
            ``key``, ``rank`` (1-based), ``doc_id`` and ``score``.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        distinct_queries = materialize(
            select_id_and_text(queries, key, text).distinct()
        )
        [[n_bytes]] = distinct_queries.agg(
            F.sum(F.octet_length("text") + _BYTES_PER_QUERY)
        ).collect()
        n_blocks = math.ceil((n_bytes or 1) / block_bytes)
        [corpus_stats] = (
            self.segments.agg(F.sum("n_documents"), F.sum("n_terms"))
            .fillna(0)
            .collect()
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
        hits = [
            self._search_block(
                distinct_queries.where(block_id == i).toArrow(), k, *corpus_stats
            )
            for i in range(n_blocks)
        ]
        return reduce(DataFrame.union, hits).toDF(key, "rank", "doc_id", "score")

    def _search_block(
        self, block: pa.Table, k: int, n_documents: int, n_terms: int
    ) -> DataFrame:
        tokens = split_terms(block["text"].combine_chunks())
        _, hashes, codes = tokens.distinct
        pairs, query_tf = np.unique(tokens.owners() << 32 | codes, return_counts=True)
        nonempty_rows, n_distinct = np.unique(pairs >> 32, return_counts=True)
        idf_ratios = (
            (2 * n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in self._document_counts(hashes).tolist()
        )
        idf = np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], int
        )
        term_ids = pairs & 0xFFFFFFFF
        queries = lengths_to_offsets(n_distinct), term_ids, idf[term_ids] * query_tf
        keys = block["doc_id"].combine_chunks().take(nonempty_rows)
        broadcast_queries = self.segments.sparkSession.sparkContext.broadcast(
            (queries, keys, hashes)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_arrays, query_keys, term_hashes = broadcast_queries.value
            # Carry the top-k scores across a task's segments so that earlier hits prune later segments.
            scores = np.zeros((len(query_keys), k), np.int64)
            for row in _iter_rows(batches):
                scores, documents = _load_segment(
                    row, term_hashes, n_documents, n_terms
                ).search(QueryBatch(*query_arrays), scores)
                hits = np.nonzero(documents >= 0)
                doc_ids = row["doc_ids"].values.take(documents[hits])
                columns = {
                    "query": hits[0],
                    "key": query_keys.take(hits[0]),
                    "doc_id": doc_ids,
                    "score": scores[hits],
                }
                yield pa.record_batch(columns)

        candidates_df = self.segments.mapInArrow(
            search_partition, "query BIGINT, key BIGINT, doc_id BIGINT, score BIGINT"
        )
        ranked_df = top_k_per_group(
            candidates_df,
            "query",
            [F.desc("score"), F.asc_nulls_last("doc_id")],
            k,
            "rank",
        )
        try:
            return materialize(ranked_df.select("key", "rank", "doc_id", "score"))
        finally:
            broadcast_queries.unpersist()

    def _document_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return each term's document frequency, reading only the segments' term dictionaries, not their postings."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = sum(
                (_locate_posting_lists(row, hashes)[1] for row in _iter_rows(batches)),
                np.zeros(len(hashes), np.int64),
            )
            yield pa.record_batch(
                {"term": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = self.segments.select("terms", "list_lengths").mapInArrow(
            count_partition, "term BIGINT, n BIGINT"
        )
        totals = partial_counts.groupBy("term").sum("n").toArrow()
        counts = np.zeros(len(hashes), np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts


def _batch_into_segments(
    batches: Iterable[pa.RecordBatch], max_docs: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (IDs, lengths, term hashes) for bounded-size groups of documents, skipping documents with no terms."""
    ids, lengths, hashes = [], [], []
    for batch in (
        chunk[i : i + max_docs]
        for chunk in slice_batches(batches)
        for i in range(0, len(chunk), max_docs)
    ):
        tokens = split_terms(batch["text"])
        if not len(nonempty_rows := np.flatnonzero(tokens.counts())):
            continue
        if (
            sum(map(len, ids)) + len(nonempty_rows) > max_docs
            or sum(map(len, hashes)) > _TERMS_PER_SEGMENT
        ):
            yield pa.concat_arrays(ids), np.concatenate(lengths), np.concatenate(hashes)
            ids, lengths, hashes = [], [], []
        ids.append(batch["doc_id"].take(nonempty_rows))
        lengths.append(tokens.counts()[nonempty_rows])
        hashes.append(tokens.hashes())
    if ids:
        yield pa.concat_arrays(ids), np.concatenate(lengths), np.concatenate(hashes)


def _build_inverted_segment(
    ids: pa.Array, lengths: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    """Build one ``_SEGMENT_SCHEMA`` row. Segment-local document numbers are assigned in ID order."""
    order = pc.sort_indices(ids).to_numpy()
    encoded = pa.array(hashes).dictionary_encode()
    term_doc_pairs = encoded.indices.to_numpy().astype(
        np.int64
    ) * MAX_DOCUMENTS + np.argsort(order).repeat(lengths)
    postings, frequencies = np.unique(term_doc_pairs, return_counts=True)
    row = {
        "n_documents": len(ids),
        "n_terms": len(hashes),
        "doc_ids": pa.scalar(ids.take(order).to_pylist(), pa.list_(pa.int64())),
        "lengths": lengths[order].tobytes(),
        "terms": encoded.dictionary.to_numpy().tobytes(),
        "list_lengths": np.bincount(postings // MAX_DOCUMENTS)
        .astype(np.uint16)
        .tobytes(),
        "documents": (postings % MAX_DOCUMENTS).astype(np.uint16).tobytes(),
        "frequencies": frequencies.astype(
            np.min_scalar_type(frequencies.max())
        ).tobytes(),
    }
    return pa.record_batch({name: [value] for name, value in row.items()})


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    return (
        {name: batch[name][row] for name in batch.schema.names}
        for batch in batches
        for row in range(len(batch))
    )


def _locate_posting_lists(
    row: dict[str, pa.Scalar], hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and length (0 if absent) of each term's posting list in a segment. Terms must be distinct."""
    all_lengths = np.frombuffer(row["list_lengths"].as_buffer(), np.uint16).astype(
        np.int64
    )
    term_ids = pd.Index(hashes).get_indexer(
        np.frombuffer(row["terms"].as_buffer(), np.uint64)
    )
    matched = np.flatnonzero(term_ids >= 0)
    starts, lengths = np.zeros((2, len(hashes)), np.int64)
    starts[term_ids[matched]], lengths[term_ids[matched]] = (
        lengths_to_offsets(all_lengths)[matched],
        all_lengths[matched],
    )
    return starts, lengths


def _load_segment(
    row: dict[str, pa.Scalar], hashes: np.ndarray, n_documents: int, n_terms: int
) -> Segment:
    """Load a segment's posting lists for the given terms and compute their BM25 impacts from the corpus statistics."""
    starts, lengths = _locate_posting_lists(row, hashes)
    postings = ranges(starts, lengths)
    documents = np.frombuffer(row["documents"].as_buffer(), np.uint16)
    frequencies = row["frequencies"].as_buffer()
    frequencies = np.frombuffer(frequencies, f"u{len(frequencies) // len(documents)}")[
        postings
    ].astype(np.int64)
    documents = documents[postings].astype(np.int64)
    doc_lengths = np.frombuffer(row["lengths"].as_buffer(), np.int64).tolist()
    norms = np.array(
        [25 + 75 * doc_length * n_documents // n_terms for doc_length in doc_lengths]
    )
    return Segment(
        len(doc_lengths),
        lengths,
        documents,
        10**9 * frequencies // (1000 * frequencies + 8 * norms[documents]),
    )
