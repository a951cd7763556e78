"""Match the terms of a small lexicon using a broadcast index, avoiding a shuffle.

This module defines word boundaries and lowercasing for both terms and texts. The join for large
lexicons uses the same functions, so the size of a lexicon never affects the matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.binding import ColumnLike
from inkmask.functions.spans import SPANS_SCHEMA
from inkmask.operators.batches import TextBatch, find_in_windows

# With N slots per term, the filter's false positive rate is about 1/N.
_FILTER_SLOTS_PER_TERM = 64
# A lowercased dotted capital I ends with this combining mark, which is not a letter and so splits the word.
_DOT_ABOVE = "\u0307"


def is_matchable_term(term: str) -> bool:
    """Return whether a term starts and ends with a letter or digit. Other terms never match."""
    return term[:1].isalnum() and term[-1].isalnum()


def make_term_finder(
    spark: SparkSession, entries: Iterable[tuple[str, str]], *, ignore_case: bool
) -> Callable[[ColumnLike], Column]:
    """Build a UDF that returns a span for every occurrence of the (term, label) ``entries``.

    Each word n-gram's checksum is computed from two prefix sums. Only the few n-grams whose
    checksum passes the term filter are extracted and looked up.
    """
    labels_by_term: dict[str, tuple[str, ...]] = {}
    interned_labels: dict[tuple[str, ...], tuple[str, ...]] = {}
    for term, label in entries:
        normalized = term.lower() if ignore_case else term
        if label not in (existing_labels := labels_by_term.get(normalized, ())):
            labels = (*existing_labels, label)
            labels_by_term[normalized] = interned_labels.setdefault(labels, labels)

    slots, word_counts = build_term_filter(list(labels_by_term))
    slot_mask = len(slots) - 1
    # Lowercasing never shortens a string, so no match is longer than its normalized term.
    max_term_length = max(map(len, labels_by_term), default=0)
    index = spark.sparkContext.broadcast((slots, labels_by_term))

    def find_spans(batch: TextBatch) -> pa.Array:
        term_filter, label_lookup = index.value
        starts, ends = find_candidate_spans(
            batch,
            word_counts,
            lambda sums: np.flatnonzero(term_filter[sums & slot_mask]),
        )
        ngrams = batch.cut(starts, ends)
        span_labels = [
            label_lookup.get(s, ())
            for s in (map(str.lower, ngrams) if ignore_case else ngrams)
        ]
        n_labels = np.fromiter(map(len, span_labels), int)
        return batch.spans(
            starts.repeat(n_labels),
            ends.repeat(n_labels),
            [x for hit in span_labels for x in hit],
        )

    @F.arrow_udf(SPANS_SCHEMA)
    def find_terms(texts: pa.Array) -> pa.Array:
        return find_in_windows(texts, find_spans, max_term_length)

    return find_terms


def build_term_filter(terms: Sequence[str]) -> tuple[np.ndarray, list[int]]:
    """Return a boolean array set at the low bits of each term's checksum, and the terms' possible word counts."""
    checksums, min_words, max_words = compute_term_signatures(terms)
    slots = np.zeros(1 << (len(terms) * _FILTER_SLOTS_PER_TERM).bit_length(), bool)
    slots[checksums & (len(slots) - 1)] = True
    return slots, expand_count_ranges(set(zip(min_words.tolist(), max_words.tolist())))


def compute_term_signatures(
    terms: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's checksum and the minimum and maximum word count of a case-insensitive match."""
    batch = TextBatch(terms)
    return np.diff(_prefix_checksums(batch)[batch.text_starts]), *word_count_bounds(
        terms, batch
    )


def word_count_bounds(
    terms: Sequence[str], batch: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum word count of a case-insensitive match for each of the batch's ``terms``."""
    n_words = np.diff(batch.first_words)
    return (
        np.maximum(
            n_words - np.array([term.count(_DOT_ABOVE) for term in terms], int), 1
        ),
        n_words,
    )


def expand_count_ranges(bounds: Iterable[tuple[int, int]]) -> list[int]:
    """Expand inclusive (min, max) ranges into a sorted list of distinct counts."""
    return sorted(
        {
            count
            for min_count, max_count in bounds
            for count in range(min_count, max_count + 1)
        }
    )


def find_candidate_spans(
    batch: TextBatch,
    word_counts: list[int],
    select_candidates: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the candidate n-grams for each length in ``word_counts``.

    ``select_candidates`` takes the checksum of the n-gram starting at each word and returns the word indices to keep.
    """
    checksums = _prefix_checksums(batch)
    start_sums = checksums[batch.word_starts]
    end_sums = checksums[batch.word_ends]
    starts = [np.empty(0, int)]
    ends = [np.empty(0, int)]
    for n_words in word_counts:
        ngram_end_sums = end_sums[n_words - 1 :]
        first = select_candidates(ngram_end_sums - start_sums[: len(ngram_end_sums)])
        first = first[batch.word_texts[first] == batch.word_texts[first + n_words - 1]]
        starts.append(batch.word_starts[first])
        ends.append(batch.word_ends[first + n_words - 1])
    return np.concatenate(starts), np.concatenate(ends)


def character_weight(character: str) -> int:
    """Return a positive, case-insensitive pseudorandom weight for a letter or digit, and 0 for other characters."""
    if not character.isalnum():
        return 0
    return 1 + int.from_bytes(
        blake2b(character.casefold()[0].encode(), digest_size=4).digest(), "little"
    )


def _prefix_checksums(batch: TextBatch) -> np.ndarray:
    """Return, for each offset, the sum of the case-insensitive weights of the letters and digits before it."""
    checksums = np.zeros(len(batch.joined) + 1, np.int64)
    np.cumsum(batch.map_characters(character_weight, np.int64), out=checksums[1:])
    return checksums
