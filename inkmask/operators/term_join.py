"""Match documents against a term table of any size without shuffling their text.

1. The documents are materialized with their existing partitioning, each with a unique row id.
2. Every word n-gram is hashed, and Bloom filters drop nearly all n-grams that are not terms.
3. The remaining candidates, each a hash and a position, are joined with the terms. For case-sensitive matching the
   hash includes the exact spelling, so that a candidate does not join with every variant of the same name.
4. The matching terms are sent to the candidates' documents and verified against the text.

Scoped terms, such as the names in a mailbox, match more positions in each text as the scope gains documents.
For these, hashes are deduplicated per block of documents, and each block finds the positions after the join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.functions.spans import SPANS_SCHEMA
from inkmask.operators.batches import SPAN_TYPE, TextBatch, iter_text_batches
from inkmask.operators.bloom import (
    PROBE_BATCH_SCHEMA,
    SHARD_BYTES,
    BloomFilter,
    ShardedBloomFilter,
    filter_capacity,
)
from inkmask.operators.pinned import ROW_ID, BucketedRows, block_start_row_id
from inkmask.operators.rows import with_column_evaluated_once
from inkmask.operators.skew import split_join
from inkmask.operators.term_lookup import (
    is_matchable_term,
    character_weight,
    expand_count_ranges,
    find_candidate_spans,
    build_term_filter,
    word_count_bounds,
)
from inkmask.sources.scratch import materialize, releasing

_CANDIDATE_DTYPE = np.dtype(
    [
        (ROW_ID, np.int64),
        ("start_char", np.int32),
        ("end_char", np.int32),
        ("hash", np.int64),
    ]
)
_CANDIDATE_SCHEMA = f"{ROW_ID} BIGINT, start_char INT, end_char INT, hash BIGINT"

# A lexicon has far fewer distinct prefixes and suffixes of this length than it has terms.
_AFFIX_LENGTH = 7
_HASH_BASE = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class TermIndex:
    """The deduplicated, matchable rows of a term table, materialized with their hashes.

    A term only applies to documents with the same values in the ``scope`` columns.
    """

    table: DataFrame
    scope: Sequence[str] = ()

    @classmethod
    def build(
        cls, terms: DataFrame, scope: Sequence[str] = (), kept: Sequence[str] = ()
    ) -> TermIndex:
        """Index ``term``, ``label`` and the ``scope`` columns, retaining the ``kept`` columns for :meth:`where`."""
        field_names = ("hash", "head", "tail", "fewest", "most", "can_occur")

        @F.arrow_udf(
            "STRUCT<hash BIGINT, head BIGINT, tail BIGINT, fewest BIGINT, most BIGINT, can_occur BOOLEAN>"
        )
        def describe_terms(raw_terms: pa.Array, salts: pa.Array) -> pa.Array:
            lowered = [term.lower() for term in raw_terms.to_pylist()]
            batch = TextBatch(lowered)
            spans = _RollingHasher(batch).stretches(
                batch.first_words[:-1], batch.first_words[1:], salts.to_numpy()
            )
            is_matchable = [is_matchable_term(term) for term in raw_terms.to_pylist()]
            fields = [
                spans.hashes(),
                spans.heads(),
                spans.tails(),
                *word_count_bounds(lowered, batch),
                is_matchable,
            ]
            return pa.StructArray.from_arrays(fields, field_names)

        distinct_terms = (
            terms.select("term", "label", *scope, *kept)
            .dropna(subset=["term", "label"])
            .distinct()
        )
        hashed_terms = with_column_evaluated_once(
            distinct_terms, "_term", describe_terms("term", _salt(scope))
        )
        return cls(materialize(hashed_terms.where("_term.can_occur")), tuple(scope))

    def where(self, condition: Column) -> TermIndex:
        """Return a filtered index without materializing it again."""
        return replace(self, table=self.table.where(condition))


class TermJoin:
    """A recognizer that finds all occurrences of an index's terms, including overlapping ones.

    The Bloom filter grows with the terms in shards of ``shard_bytes``, and at most that much is broadcast. If one
    shard is enough, it is probed map-side. Otherwise the broadcast filter holds only term prefixes and suffixes,
    and the hashes that pass it are sent to the shards. The filters never affect the result.
    """

    def __init__(
        self,
        index: TermIndex,
        *,
        ignore_case: bool = False,
        shard_bytes: int = SHARD_BYTES,
    ):
        self._index = index
        self._ignore_case = ignore_case
        self._key = (
            F.col("_term.hash")
            if ignore_case
            else F.col("_term.hash").bitwiseXOR(_exact_checksum_column("term"))
        )
        terms = index.table.select("_term.*", self._key.alias("key"))
        n_terms, bounds = terms.agg(
            F.count("*"), F.collect_set(F.struct("fewest", "most"))
        ).first()
        self._word_counts = expand_count_ranges(bounds)
        if n_terms <= filter_capacity(shard_bytes):
            self._screen = BloomFilter(
                terms.select(F.explode(F.array("hash", "key"))), n_terms, shard_bytes
            )
            self.sharded_filter = None
        else:
            self._screen = BloomFilter(
                terms.select(F.explode(F.array("head", "tail"))),
                2 * n_terms,
                shard_bytes,
            )
            self.sharded_filter = ShardedBloomFilter(
                terms.select("key"), n_terms, shard_bytes
            )

    def annotate(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with each row's matching spans. ``docs`` is computed once and never shuffled."""
        normalize = str.lower if self._ignore_case else str
        if self._index.scope:
            return self._annotate_by_block(docs, text_col, output_col, normalize)
        bucketed = BucketedRows(docs)
        with releasing() as keep:
            candidates = keep(
                materialize(self.candidates(bucketed.table, ROW_ID, text_col))
            )
        terms = self._index.table.select(self._key.alias("hash"), "term", "label")
        # The join key can be skewed, because one name may appear in a large share of the documents.
        matches = split_join(candidates, terms.hint("merge"), "hash", spread_by=ROW_ID)
        annotated = bucketed.with_findings(
            matches, F.struct("start_char", "end_char", "label", "term"), "_matches"
        )
        return annotated.withColumn(
            output_col, _make_match_verifier(normalize)(text_col, "_matches")
        ).drop("_matches")

    def candidates(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Return the word n-grams that pass the filters, each with its integer ``id_col`` value, offsets and hash."""
        probe = self._screen.probe
        word_counts = self._word_counts
        sharded_filter = self.sharded_filter
        hash_fns = (
            (_CandidateSpans.heads, _CandidateSpans.tails)
            if sharded_filter
            else (_CandidateSpans.hashes,)
        )
        to_batch = sharded_filter.pack if sharded_filter else _to_record_batch
        ignore_case = self._ignore_case
        is_sharded = sharded_filter is not None

        def iter_candidates(
            batch: TextBatch, row_ids: np.ndarray, salts: np.ndarray
        ) -> Iterator[np.ndarray]:
            hasher = _RollingHasher(batch)
            text_idx = batch.word_texts
            for n_words in word_counts:
                first = np.flatnonzero(
                    text_idx[: max(len(text_idx) - n_words + 1, 0)]
                    == text_idx[n_words - 1 :]
                )
                for hash_fn in hash_fns:
                    first = first[
                        probe(
                            hash_fn(
                                hasher.stretches(
                                    first, first + n_words, salts[text_idx[first]]
                                )
                            )
                        )
                    ]
                hashes = hasher.stretches(
                    first, first + n_words, salts[text_idx[first]]
                ).hashes()
                if not ignore_case:
                    ngrams = batch.cut(
                        batch.word_starts[first], batch.word_ends[first + n_words - 1]
                    )
                    hashes = hashes ^ _compute_exact_checksums(ngrams)
                    passed = slice(None) if is_sharded else probe(hashes)
                    first, hashes = first[passed], hashes[passed]
                offsets = batch.text_starts[text_idx[first]]
                starts = batch.word_starts[first] - offsets
                ends = batch.word_ends[first + n_words - 1] - offsets
                yield np.rec.fromarrays(
                    [row_ids[text_idx[first]], starts, ends, hashes], _CANDIDATE_DTYPE
                )

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in batches:
                row_ids = record_batch["row"].to_numpy()
                salts = record_batch["salt"].to_numpy()
                candidate_arrays = [np.empty(0, _CANDIDATE_DTYPE)]
                for rows, batch in iter_text_batches(record_batch["text"]):
                    candidate_arrays += iter_candidates(
                        batch, row_ids[rows], salts[rows]
                    )
                yield to_batch(np.concatenate(candidate_arrays))

        texts = docs.select(
            F.col(id_col).alias("row"),
            F.col(text_col).alias("text"),
            _salt(self._index.scope).alias("salt"),
        )
        if sharded_filter:
            return sharded_filter.sift(
                texts.mapInArrow(find_candidates, PROBE_BATCH_SCHEMA),
                _CANDIDATE_DTYPE,
                _CANDIDATE_SCHEMA,
            )
        return texts.mapInArrow(find_candidates, _CANDIDATE_SCHEMA)

    def _annotate_by_block(
        self,
        docs: DataFrame,
        text_col: str,
        output_col: str,
        normalize: Callable[[str], str],
    ) -> DataFrame:
        bucketed = BucketedRows(docs.sortWithinPartitions(_salt(self._index.scope)))
        block_hashes = (
            self.candidates(bucketed.table, ROW_ID, text_col)
            .select(block_start_row_id().alias(ROW_ID), "hash")
            .distinct()
        )
        scope = F.to_json(F.struct(*self._index.scope)).alias("scope")
        terms = self._index.table.select(
            self._key.alias("hash"), F.struct(scope, "term", "label").alias("entry")
        )
        matches = block_hashes.join(terms.hint("merge"), "hash")
        scoped_text = F.struct(scope, F.col(text_col).alias("text"))
        return bucketed.with_shared_findings(
            matches,
            F.col("entry"),
            scoped_text,
            _make_scoped_finder(normalize),
            output_col,
            SPANS_SCHEMA,
        )


class _RollingHasher:
    """Polynomial rolling hashes over the alphanumeric characters of a batch.

    A hash depends on character order but ignores case and separators. An n-gram therefore has the same hash as
    every term it matches, even after lowercasing, where a dotted capital I splits its word.
    """

    def __init__(self, batch: TextBatch):
        weights = batch.map_characters(character_weight, np.uint64)
        weights = weights[weights != 0]
        powers = np.cumprod(np.full(len(weights), _HASH_BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(weights * powers))
        self._inverse_powers = np.cumprod(
            np.full(len(weights) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._word_bounds = np.append(0, np.cumsum(batch.word_ends - batch.word_starts))

    def stretches(
        self, first_words: np.ndarray, end_words: np.ndarray, salts: np.ndarray
    ) -> _CandidateSpans:
        return _CandidateSpans(
            self, self._word_bounds[first_words], self._word_bounds[end_words], salts
        )

    def hashes(
        self, starts: np.ndarray, ends: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        values = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ] + salts.view(np.uint64)
        values = (values ^ values >> 32) * np.uint64(_HASH_BASE)
        return (values ^ values >> 32).view(np.int64)


@dataclass(frozen=True)
class _CandidateSpans:
    letters: _RollingHasher
    lows: np.ndarray
    highs: np.ndarray
    salts: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.letters.hashes(self.lows, self.highs, self.salts)

    def heads(self) -> np.ndarray:
        return self.letters.hashes(
            self.lows, np.minimum(self.lows + _AFFIX_LENGTH, self.highs), self.salts
        )

    def tails(self) -> np.ndarray:
        return self.letters.hashes(
            np.maximum(self.highs - _AFFIX_LENGTH, self.lows), self.highs, ~self.salts
        )


def _make_match_verifier(
    normalize: Callable[[str], str],
) -> Callable[[str, Column], Column]:
    """Build a UDF that returns spans for the (start, end, label, term) candidates whose term matches the text."""

    @F.arrow_udf(SPANS_SCHEMA)
    def compare_terms(texts: pa.Array, matches: pa.Array) -> pa.Array:
        all_matches = zip(
            *(
                field.to_numpy(zero_copy_only=False).tolist()
                for field in matches.flatten().flatten()
            )
        )
        rows = []
        for text, n_matches in zip(
            texts.to_pylist(), matches.value_lengths().to_pylist()
        ):
            doc_matches = (next(all_matches) for _ in range(n_matches))
            spans = (
                (a, b, label, text[a:b])
                for a, b, label, term in doc_matches
                if normalize(text[a:b]) == normalize(term)
            )
            rows.append(list(dict.fromkeys(spans)))
        return pa.array(rows, pa.list_(SPAN_TYPE))

    return compare_terms


def _make_scoped_finder(
    normalize: Callable[[str], str],
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a function that finds, in each (scope, text), the spans of the (scope, term, label) entries in scope."""

    def find_spans(docs: pa.Array, entries: pa.Array) -> pa.Array:
        label_sets = defaultdict(set)
        for scope, term, label in zip(
            *(field.to_numpy(zero_copy_only=False) for field in entries.flatten())
        ):
            label_sets[scope, normalize(term)].add(label)
        labels_by_key = {key: sorted(labels) for key, labels in label_sets.items()}
        slots, word_counts = build_term_filter([term for _, term in labels_by_key])
        scopes = docs.field("scope").to_numpy(zero_copy_only=False)
        slot_mask = len(slots) - 1
        spans = []
        for rows, batch in iter_text_batches(docs.field("text")):
            starts, ends = find_candidate_spans(
                batch, word_counts, lambda sums: np.flatnonzero(slots[sums & slot_mask])
            )
            span_scopes = scopes[rows][
                np.searchsorted(batch.text_starts, starts, "right") - 1
            ]
            span_labels = [
                labels_by_key.get(key, ())
                for key in zip(span_scopes, map(normalize, batch.cut(starts, ends)))
            ]
            n_labels = np.fromiter(map(len, span_labels), int)
            spans.append(
                batch.spans(
                    starts.repeat(n_labels),
                    ends.repeat(n_labels),
                    [x for labels in span_labels for x in labels],
                )
            )
        return pa.concat_arrays(spans)

    return find_spans


def _exact_checksum_column(term_col: str) -> Column:
    """Return the CRC32 of the exact string, repeated in both halves of 64 bits because the Bloom filter uses both."""
    checksum = F.crc32(F.col(term_col).cast("binary"))
    return F.shiftleft(checksum, 32).bitwiseOR(checksum)


def _compute_exact_checksums(strings: Sequence[str]) -> np.ndarray:
    """Compute the same checksum as :func:`_exact_checksum_column` for each string."""
    checksums = np.fromiter(map(crc32, map(str.encode, strings)), np.int64)
    return checksums << 32 | checksums


def _to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: records[name] for name in records.dtype.names})


def _salt(scope: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *scope)
