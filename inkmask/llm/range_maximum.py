"""Exact top-k search over one index segment, using range maximum queries on its posting lists.

The sum of the query terms' maximum impacts in an interval is an upper bound on the score of any document in it.
Sparse tables return each maximum and its document in constant time. The branch-and-bound search pops the intervals
with the highest bounds, scores the highest-impact document (the pivot) in each, and pushes both subintervals with new
bounds. It stops when no bound can beat the k-th score. All queries in a batch are vectorized with NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from inkmask.llm.tokens import lengths_to_offsets, ranges

# An impact below 2**20 and a document index are packed into 32 bits.
_DOCUMENT_BITS = 12
MAX_DOCUMENTS = 1 << _DOCUMENT_BITS
# Permute document indices so that tied impacts, e.g. from duplicates, yield a pivot away from the interval's edges.
_PERMUTATION_MULTIPLIER = 2531
_PERMUTATION_INVERSE = pow(_PERMUTATION_MULTIPLIER, -1, MAX_DOCUMENTS)

_INTERVALS_PER_STEP = 32
_LOOKUPS_PER_BATCH = 1 << 15
_INTERVAL_DTYPE = np.dtype(
    [("query", "i4"), ("low", "i4"), ("high", "i4"), ("pivot", "i4"), ("bound", "i8")]
)


class QueryBatch(NamedTuple):
    """Queries in CSR layout. Query ``i`` has one or more distinct terms, ``terms[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class SparseTable:
    """Range maximum queries over up to ``max_length`` unsigned values, in two lookups. An empty range returns 0."""

    def __init__(self, values: np.ndarray, max_length: int):
        levels = np.array([length.bit_length() for length in range(max_length + 1)])
        # Row r holds the maxima of windows of 2**(r - 1) values. Row 0 is all zeros, for empty ranges.
        table = np.zeros((max(levels[-1], 1) + 1, len(values) + 1), values.dtype)
        table[1, :-1] = values
        for row in range(2, len(table)):
            half = 1 << row - 2
            np.maximum(
                table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
            )
        self._table = table.ravel()
        self._from_low = levels * table.shape[1]
        self._from_high = self._from_low - (1 << levels >> 1)

    def maxima(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        lengths = highs - lows
        return np.maximum(
            self._table[self._from_low[lengths] + lows],
            self._table[self._from_high[lengths] + highs],
        )


class Segment:
    """Concatenated posting lists for terms 0, 1, ..., given as ``lengths``, ascending ``documents`` and ``impacts``.

    A range never spans two posting lists, so their sparse tables share one array.
    """

    def __init__(
        self,
        n_documents: int,
        lengths: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ):
        self.n_scored = 0
        self._n_documents = n_documents
        self._words_per_term = n_documents // 64 + 1
        packed = (
            impacts << _DOCUMENT_BITS
            | documents * _PERMUTATION_MULTIPLIER % MAX_DOCUMENTS
        )
        self._table = SparseTable(packed.astype(np.uint32), int(lengths.max(initial=0)))
        # A term-document bitmap with cumulative popcounts maps a document to its posting offset without a search.
        self._bits = np.zeros(len(lengths) * self._words_per_term, np.uint64)
        word_indices = np.arange(len(lengths)).repeat(
            lengths
        ) * self._words_per_term + (documents >> 6)
        np.add.at(
            self._bits, word_indices, np.uint64(1) << (documents & 63).astype(np.uint64)
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._bits).astype(np.int64))

    def search(
        self, queries: QueryBatch, initial_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each query's top documents into its row of ``initial_scores``, which is descending and may contain 0.

        Returns the updated scores and their document indices, with -1 for entries not from this segment. Ties go to the
        earlier document. A document that only ties an initial score is still returned, since its id may be smaller.
        """
        scores = initial_scores
        documents = np.where(initial_scores > 0, MAX_DOCUMENTS, -1)
        full_range = np.zeros(len(initial_scores), _INTERVAL_DTYPE)
        full_range["query"], full_range["high"] = (
            np.arange(len(initial_scores)),
            self._n_documents,
        )
        [frontier] = self._bounded(
            queries, full_range["query"], full_range["low"], full_range["high"]
        )
        while True:
            kth_score = scores[frontier["query"], -1]
            kth_document = documents[frontier["query"], -1]
            frontier = frontier[
                frontier["bound"] + (frontier["low"] < kth_document) > kth_score
            ]
            if not len(frontier):
                return scores, np.where(documents < MAX_DOCUMENTS, documents, -1)
            frontier = frontier.take(
                np.lexsort((-frontier["bound"], frontier["query"]))
            )
            ranks = ranges(
                np.zeros(len(initial_scores), int),
                np.bincount(frontier["query"], minlength=len(initial_scores)),
            )
            is_selected = ranks < _INTERVALS_PER_STEP
            left, pivots, right = self._split(queries, frontier[is_selected])
            frontier = np.concatenate([frontier[~is_selected], left, right])
            scores, documents = _merge_top_k(
                scores, documents, pivots, ranks[is_selected]
            )
            self.n_scored += len(pivots)

    def _split(self, queries: QueryBatch, intervals: np.ndarray) -> list[np.ndarray]:
        """Split each interval into left, pivot and right parts. The pivot's bound is its exact score."""
        batch_ids = (
            np.cumsum(np.diff(queries.bounds)[intervals["query"]]) // _LOOKUPS_PER_BATCH
        )
        splits = [
            self._bounded(
                queries,
                batch["query"],
                batch["low"],
                batch["pivot"],
                batch["pivot"] + 1,
                batch["high"],
            )
            for batch in np.split(intervals, np.flatnonzero(np.diff(batch_ids)) + 1)
        ]
        return [np.concatenate(parts) for parts in zip(*splits)]

    def _bounded(
        self, queries: QueryBatch, query_indices: np.ndarray, *boundaries: np.ndarray
    ) -> list[np.ndarray]:
        """Return the given queries' intervals between consecutive boundaries, each with its upper bound and pivot."""
        n_terms = np.diff(queries.bounds)[query_indices]
        term_indices = ranges(queries.bounds[query_indices], n_terms)
        query_starts = lengths_to_offsets(n_terms)[:-1]
        bitmap_offsets = queries.terms[term_indices] * self._words_per_term
        weights = queries.weights[term_indices]

        def get_posting_offsets(boundary: np.ndarray) -> np.ndarray:
            word_indices = bitmap_offsets + (boundary >> 6).repeat(n_terms)
            low_mask = (np.uint64(1) << (boundary & 63).astype(np.uint64)) - np.uint64(
                1
            )
            return self._before[word_indices] + np.bitwise_count(
                self._bits[word_indices] & low_mask.repeat(n_terms)
            )

        result = []
        offsets = list(map(get_posting_offsets, boundaries))
        for low, high, low_offsets, high_offsets in zip(
            boundaries, boundaries[1:], offsets, offsets[1:]
        ):
            packed = self._table.maxima(low_offsets, high_offsets)
            term_bounds = weights * (packed >> _DOCUMENT_BITS)
            max_packed = np.maximum.reduceat(
                term_bounds // MAX_DOCUMENTS * MAX_DOCUMENTS
                | packed & MAX_DOCUMENTS - 1,
                query_starts,
            )
            pivots = np.clip(
                max_packed % MAX_DOCUMENTS * _PERMUTATION_INVERSE % MAX_DOCUMENTS,
                low,
                high - 1,
            )
            fields = [
                query_indices,
                low,
                high,
                pivots,
                np.add.reduceat(term_bounds, query_starts),
            ]
            result.append(
                np.asarray(np.rec.fromarrays(fields, _INTERVAL_DTYPE), _INTERVAL_DTYPE)
            )
        return result


def _merge_top_k(
    scores: np.ndarray, documents: np.ndarray, candidates: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge scored ``candidates``, numbered per query by ``ranks``, into the top-k scores and documents."""
    k = scores.shape[1]
    padding = ((0, 0), (0, _INTERVALS_PER_STEP))
    scores = np.pad(scores, padding, constant_values=-1)
    documents = np.pad(documents, padding)
    (
        scores[candidates["query"], k + ranks],
        documents[candidates["query"], k + ranks],
    ) = (candidates["bound"], candidates["low"])
    top_k = np.lexsort((documents, -scores))[:, :k]
    return np.take_along_axis(scores, top_k, 1), np.take_along_axis(documents, top_k, 1)
