"""Build a corpus vocabulary and sum per-term values over each document."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.llm.tokens import Tokens, slice_batches
from inkmask.sources.scratch import materialize

Splitter = Callable[[pa.Array], Tokens]

MAX_BROADCAST_TERMS = 500_000
_COUNTING_SLICE_BYTES = 4 << 20


def count_terms(docs: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return one row (``term`` as bytes, ``occurrences``) per distinct token in the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNTING_SLICE_BYTES):
            terms, _, codes = tokenize(batch["text"]).distinct
            yield pa.record_batch(
                {"term": terms.strings(), "occurrences": np.bincount(codes)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "term BINARY, occurrences BIGINT"
    )
    return partial_counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def term_hash(term_col: str) -> Column:
    """Return a ``hash`` column with each term's token hash. Terms can be any length, so only hashes are collected."""

    @F.arrow_udf("BIGINT")
    def hash_terms(terms: pa.Array) -> pa.Array:
        return pa.array(Tokens.whole(terms).hashes().view(np.int64))

    return hash_terms(term_col).alias("hash")


class TermSumAggregator:
    """Joins each document's term frequencies with the ``values`` of a vocabulary, and sums them per document.

    The most frequent terms account for most rows and would be hot keys in a shuffle join, so up to
    ``max_broadcast_terms`` of them are broadcast and joined map-side. Only the frequencies of the remaining
    terms are shuffled, so the vocabulary can be any size. The limit does not affect the sums.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        values: Sequence[str],
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ):
        self._values = list(values)
        is_frequent = F.col("occurrences") >= _compute_frequency_threshold(
            vocabulary, max_broadcast_terms
        )
        self._rare = vocabulary.where(~is_frequent).select("term", *values)
        frequent_terms = (
            vocabulary.where(is_frequent).select(term_hash("term"), *values).toArrow()
        )
        lookup = np.array(
            [frequent_terms[name].to_numpy() for name in values], np.float64
        )
        index = pd.Index(frequent_terms["hash"].to_numpy().view(np.uint64))
        self._frequent = vocabulary.sparkSession.sparkContext.broadcast((index, lookup))

    def begin(
        self,
        df: DataFrame,
        tokenize: Splitter,
        encode: Callable[[Tokens], pa.Array] | None = None,
    ) -> DataFrame:
        """Scan the texts once and materialize partial sums in a scratch table with one row per document.

        The table has every column of ``df`` except ``text``, a unique ``row`` ID, the token count ``n_terms``, the
        intermediate columns for :meth:`finish`, and a binary ``encoded`` column if an ``encode`` function is given.
        """
        broadcast_terms = self._frequent
        value_cols = self._values

        def join_frequent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                tokens = tokenize(batch["text"])
                sums, rare = _join_frequent_terms(tokens, *broadcast_terms.value)
                cols = {
                    name: batch[name] for name in batch.schema.names if name != "text"
                }
                cols |= {
                    "n_terms": tokens.counts(),
                    "sums": pa.StructArray.from_arrays(sums, value_cols),
                    "rare": rare,
                }
                yield pa.record_batch(
                    cols | ({"encoded": encode(tokens)} if encode else {})
                )

        fields = [
            df.drop("text").schema.toDDL(),
            "n_terms BIGINT",
            f"sums STRUCT<{', '.join(f'{name} DOUBLE' for name in value_cols)}>",
            "rare ARRAY<STRUCT<term BINARY, frequency BIGINT>>",
            *(["encoded BINARY"] if encode else []),
        ]
        partial_df = df.mapInArrow(join_frequent, ", ".join(fields))
        return materialize(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )

    def finish(self, partial_df: DataFrame) -> DataFrame:
        """Return each ``row`` with every value summed over its tokens. Out-of-vocabulary tokens are ignored."""
        # Spark underestimates how many rows a document explodes into. The merge hint keeps it from broadcasting them.
        joined_df = (
            partial_df.select("row", F.inline("rare"))
            .hint("merge")
            .join(self._rare, "term")
        )
        products_df = joined_df.select(
            "row", *(F.col("frequency") * F.col(name) for name in self._values)
        )
        combined_df = partial_df.select("row", "sums.*").union(products_df)
        return combined_df.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in self._values)
        )


def _compute_frequency_threshold(vocabulary: DataFrame, max_terms: int) -> int:
    """Return an occurrence threshold met by at most ``max_terms`` terms, using a histogram of a few hundred bins."""
    histogram = vocabulary.groupBy(F.floor(8 * F.log2("occurrences"))).agg(
        F.max("occurrences"), F.count("*")
    )
    for _, max_occurrences, n_terms in sorted(histogram.collect(), reverse=True):
        if (max_terms := max_terms - n_terms) < 0:
            return max_occurrences + 1
    return 0


def _join_frequent_terms(
    tokens: Tokens, index: pd.Index, lookup: np.ndarray
) -> tuple[list[np.ndarray], pa.Array]:
    """For each text, return the value sums over terms in ``index`` and the remaining terms with their frequencies."""
    terms, hashes, codes = tokens.distinct
    n_texts = len(tokens.bounds) - 1
    packed_keys, frequencies = np.unique(
        tokens.owners() << 32 | codes, return_counts=True
    )
    text_ids, codes = packed_keys >> 32, packed_keys & 0xFFFFFFFF
    lookup_indices = index.get_indexer(hashes)
    values = np.zeros((len(lookup), len(lookup_indices)))
    values[:, lookup_indices >= 0] = lookup[:, lookup_indices[lookup_indices >= 0]]
    sums = [
        np.bincount(text_ids, frequencies * value[codes], n_texts).astype(np.float64)
        for value in values
    ]
    rare = np.flatnonzero(lookup_indices[codes] < 0)
    structs = pa.StructArray.from_arrays(
        [terms.take(codes[rare]).strings(), frequencies[rare]], ["term", "frequency"]
    )
    return sums, pa.ListArray.from_arrays(
        np.searchsorted(text_ids[rare], np.arange(n_texts + 1)), structs
    )
