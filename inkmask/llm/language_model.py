"""Document scoring with a GRU language model trained on the corpus.

The model uses a class-factored softmax: the network predicts a class and then a symbol within that class. Each
frequent word has its own symbol. Any other word maps to the symbol of its suffix bucket, whose probability is split
among the words in the bucket in proportion to their counts. This keeps the network small while the vocabulary, which
is joined in as a table, covers the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.llm.corpus import group_by_partition_id, select_id_and_text
from inkmask.llm.gru import GruNetwork
from inkmask.llm.term_sums import (
    MAX_BROADCAST_TERMS,
    TermSumAggregator,
    count_terms,
    term_hash,
)
from inkmask.llm.tokens import Tokens, to_binary_array, split_words, utf8_bytes
from inkmask.llm.vectors import VECTOR_SCHEMA, sum_vectors, to_vector_row
from inkmask.sources.scratch import materialize, release

# A word's suffix bucket is its trailing bytes read as an integer, modulo a prime.
_ENDING_BYTES, _ENDINGS = 3, 4093
# Weights are quantized to multiples of this step for averaging, so sums are exact and independent of order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-44


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Attributes:
        smoothing: pseudocount added to every token count, including unknown tokens.
        rounds: minimum number of training rounds. Training documents are read once, in shards of about
            ``shard_tokens`` tokens. Each round trains several shards in parallel from the same weights and averages
            the results. Above the minimum, both the number of rounds and the shards per round grow with the square
            root of the corpus size.
    """

    width: int = 16
    frequent_words: int = 10_000
    classes: int = 64
    smoothing: float = 0.1
    rounds: int = 4
    shard_tokens: int = 1_000_000
    learning_rate: float = 0.04
    max_broadcast_terms: int = MAX_BROADCAST_TERMS

    def __post_init__(self) -> None:
        if self.frequent_words + _ENDINGS >= 1 << 16:
            raise ValueError("The symbols must fit into 16 bits.")

    def schedule(self, n_tokens: int) -> tuple[int, int]:
        """Return the number of rounds and shards per round for ``n_tokens`` training tokens."""
        n_rounds = max(self.rounds, math.isqrt(n_tokens // self.shard_tokens))
        return n_rounds, max(math.ceil(n_tokens / (n_rounds * self.shard_tokens)), 1)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: ModelSettings = ModelSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on all rows of ``docs`` for which ``held_out`` is not true, and score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence token is appended, so a null or
    empty text has one token. Texts are never truncated. Rows with null or duplicate keys are scored independently.
    Duplicate rows all contribute to the token counts but are deduplicated for network training. Without training
    rows, the network stays untrained. Other columns are ignored, empty input gives empty output, and the model does
    not depend on how the input is partitioned.

    Returns:
        ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's
        log10 probability under smoothed unigram counts (``base_score``) and under the model (``score``).
    """
    texts = select_id_and_text(
        docs, key, text, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    term_counts = materialize(
        count_terms(texts.where("NOT held_out"), _tokenize_with_eos)
    )
    vocabulary = _SymbolVocabulary(term_counts, settings)

    lift = F.log10(1 + F.col("occurrences") / settings.smoothing)
    term_values = term_counts.withColumns({"known": F.lit(1), "lift": lift})
    aggregator = TermSumAggregator(
        term_values, ["known", "lift"], settings.max_broadcast_terms
    )
    encoded_df = aggregator.begin(texts, _tokenize_with_eos, vocabulary.encode)
    network = _train(encoded_df.where("NOT held_out"), vocabulary, settings)
    log_masses = np.log(vocabulary.masses)

    @F.arrow_udf("DOUBLE")
    def log_prob_per_count(encoded: pa.Array) -> pa.Array:
        symbols, bounds = _unpack_symbols(encoded)
        log_mass_sums = np.add.reduceat(log_masses[symbols], bounds[:-1])
        return pa.array(
            (network.log_likelihoods(symbols, bounds) - log_mass_sums) / math.log(10)
        )

    scored_df = encoded_df.select(
        "row",
        "doc_id",
        "held_out",
        "n_terms",
        log_prob_per_count("encoded").alias("per_count"),
    )
    log_counts = F.col("lift") + F.col("n_terms") * math.log10(settings.smoothing)
    smoothed_total = vocabulary.n_tokens + settings.smoothing * (
        vocabulary.n_distinct + 1
    )
    return scored_df.join(aggregator.finish(encoded_df), "row").select(
        F.col("doc_id").alias(key),
        "held_out",
        F.col("n_terms").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_terms") * math.log10(smoothed_total)).alias(
            "base_score"
        ),
        (log_counts + F.col("per_count")).alias("score"),
    )


class _SymbolVocabulary:
    """Maps tokens to symbol IDs, assigned in descending order of ``masses`` (each symbol's smoothed token count)."""

    def __init__(self, term_counts: DataFrame, settings: ModelSettings):
        suffix_hex = F.hex(F.substring("term", -_ENDING_BYTES, _ENDING_BYTES))
        suffix_bucket = (
            F.conv(F.concat(F.lit("0"), suffix_hex), 16, 10).cast("int") % _ENDINGS
        ).alias("ending")
        frequent_df = term_counts.orderBy(F.desc("occurrences"), "term").limit(
            settings.frequent_words
        )
        words = (
            frequent_df.select(term_hash("term"), "occurrences", suffix_bucket)
            .toArrow()
            .sort_by("hash")
        )
        bucket_totals = (
            term_counts.groupBy(suffix_bucket)
            .agg(F.sum("occurrences"), F.count("*"))
            .toArrow()
        )
        buckets, n_tokens, n_distinct = (
            column.to_numpy() for column in bucket_totals.columns
        )
        self.n_tokens = int(n_tokens.sum())
        self.n_distinct = int(n_distinct.sum())

        word_masses = words["occurrences"].to_numpy() + settings.smoothing
        # Reserve mass for one unknown word in every suffix bucket.
        bucket_masses = np.full(_ENDINGS, settings.smoothing)
        bucket_masses[buckets] += n_tokens + settings.smoothing * n_distinct
        bucket_masses -= np.bincount(words["ending"].to_numpy(), word_masses, _ENDINGS)
        masses = np.append(word_masses, bucket_masses)
        order = np.argsort(-masses, kind="stable")
        self.masses = masses[order]
        self._symbols = np.argsort(order).astype(np.uint16)
        self._words = pd.Index(words["hash"].to_numpy().view(np.uint64))

    def encode(self, tokens: Tokens) -> pa.Array:
        """Encode each text as a binary value of packed 16-bit symbol IDs."""
        terms, hashes, codes = tokens.distinct
        indices = self._words.get_indexer(hashes)
        indices = np.where(
            indices >= 0, indices, len(self._words) + _suffix_buckets(terms)
        )
        return to_binary_array(self._symbols[indices][codes], tokens.bounds)


def _unpack_symbols(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(encoded)
    return data.view(np.uint16), offsets // 2


def _suffix_buckets(tokens: Tokens) -> np.ndarray:
    """Hash each token's trailing bytes into one of ``_ENDINGS`` buckets."""
    suffixes = np.zeros(len(tokens.ends), np.int64)
    for offset in range(1, _ENDING_BYTES + 1):
        in_bounds = tokens.ends - offset >= tokens.starts
        suffixes[in_bounds] += tokens.data[tokens.ends[in_bounds] - offset].astype(
            np.int64
        ) << 8 * (offset - 1)
    return suffixes % _ENDINGS


def _tokenize_with_eos(texts: pa.Array) -> Tokens:
    """Split each text into words and append an empty end-of-sequence token, which cannot collide with any word."""
    words = split_words(texts)
    starts, ends = (
        np.insert(offsets, words.bounds[1:], 0)
        for offsets in (words.starts, words.ends)
    )
    return Tokens(words.data, starts, ends, words.bounds + np.arange(len(words.bounds)))


def _train(
    docs: DataFrame, vocabulary: _SymbolVocabulary, settings: ModelSettings
) -> GruNetwork:
    """Train the network for one epoch, decaying the learning rate linearly to 0."""
    network = GruNetwork.from_frequencies(
        vocabulary.masses, settings.classes, settings.width
    )
    n_rounds, n_shards = settings.schedule(vocabulary.n_tokens)
    shards = _build_shards(docs, n_rounds * n_shards).withColumn(
        "round", F.col("shard") % n_rounds
    )
    shards = materialize(shards, partition_by="round")
    for round_id, lr_range in enumerate(
        pairwise(np.linspace(settings.learning_rate, 0, n_rounds + 1).tolist())
    ):
        network = _train_round(
            network,
            shards.where(F.col("round") == round_id),
            n_shards,
            vocabulary.n_tokens,
            lr_range,
        )
    release(shards)
    return network


def _build_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Deduplicate documents and pack them into one row per shard, with shard and order determined by document hash."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        symbols, bounds = _unpack_symbols(
            shard.sort_by("place")["encoded"].combine_chunks()
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "symbols": [symbols.tobytes()],
                "bounds": [bounds.tobytes()],
            }
        )

    hashed_df = docs.select(
        F.xxhash64("doc_id", "encoded").alias("place"), "encoded"
    ).distinct()
    sharded_df = hashed_df.withColumn(
        "shard", F.pmod("place", F.lit(n_shards)).cast("int")
    )
    return group_by_partition_id(sharded_df, "shard", n_shards).applyInArrow(
        pack_shard, "shard INT, symbols BINARY, bounds BINARY"
    )


def _train_round(
    network: GruNetwork,
    shards: DataFrame,
    n_shards: int,
    n_tokens: int,
    lr_range: tuple[float, float],
) -> GruNetwork:
    """Train a copy of ``network`` on each shard and average the results, weighted by token count."""

    def train_and_scale(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        scale = math.ceil(len(symbols) / n_tokens / _WEIGHT_QUANTIZATION_STEP)
        return np.rint(
            np.append(
                network.trained(symbols, bounds, lr_range).weights.astype(np.float64), 1
            )
            * scale
        )

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["symbols"].to_pylist(), batch["bounds"].to_pylist())
            yield to_vector_row(
                sum(
                    train_and_scale(
                        np.frombuffer(s, np.uint16), np.frombuffer(b, np.int64)
                    )
                    for s, b in rows
                )
            )

    total = sum_vectors(
        shards.mapInArrow(train_shards, VECTOR_SCHEMA),
        n_shards,
        len(network.weights) + 1,
    )
    return (
        replace(network, weights=(total[:-1] / total[-1]).astype(np.float32))
        if total[-1]
        else network
    )
