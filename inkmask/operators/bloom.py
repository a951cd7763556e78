"""Bloom filters over 64-bit hashes, used to prune non-matching records before a row-level shuffle join.

Each hash sets four bits in a single 64-bit word. There are no false negatives, and the false positive rate is
about 0.5% as long as a filter stays within its :func:`filter_capacity`.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.operators.skew import lookup_join
from inkmask.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
SHARD_BYTES = 16 << 20
PROBE_BATCH_SCHEMA = "shard BIGINT, records BINARY"

_HASHES_PER_WORD = 4
# The low 40 bits of a hash select the word; four 6-bit groups of the high bits select the bits to set.
_WORD_MASK = (1 << 40) - 1
_BIT_SHIFTS = (40, 46, 52, 58)
# Each shard replica handles probe batches totalling about this many times the shard size.
_LOAD_PER_COPY = 4
_BYTES_PER_PROBE = 1 << 20


def filter_capacity(n_bytes: int) -> int:
    """Return the number of hashes that a filter of ``n_bytes`` is sized for."""
    return _word_count_for_bytes(n_bytes) * _HASHES_PER_WORD


class BloomFilter:
    """A broadcast Bloom filter built from a single-column DataFrame of hashes and probed with NumPy.

    Allocates at least one word per row, capped at ``max_bytes``. Exceeding the capacity only increases the
    false positive rate.
    """

    def __init__(
        self,
        hashes: DataFrame,
        count: int | None = None,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        count = hashes.count() if count is None else count
        n_words = min(1 << count.bit_length(), _word_count_for_bytes(max_bytes))
        words = _to_dense_words(
            _aggregate_filter_words(hashes, n_words).toArrow(), n_words
        )
        self._words = hashes.sparkSession.sparkContext.broadcast(words)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        return _probe(self._words.value, hashes.view(np.int64))


class ShardedBloomFilter:
    """A Bloom filter that scales to any ``count`` of hashes, materialized as a table of ``shard_bytes``-sized shards.

    No process ever holds more than one shard. Tasks pack their records into one probe batch per shard, and the
    batches are cogrouped with the shards. This shuffles a few bytes per record and avoids per-record work in the JVM.
    """

    def __init__(self, hashes: DataFrame, count: int, shard_bytes: int = SHARD_BYTES):
        self.n_shards = max(math.ceil(count / filter_capacity(shard_bytes)), 1)
        self.pack = _ProbeBatchPacker(
            self.n_shards, shard_words := _word_count_for_bytes(shard_bytes)
        )
        self._shard_bytes = shard_bytes

        def build_shard(sparse: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "shard": sparse["shard"][:1],
                    "words": [_to_dense_words(sparse, shard_words).tobytes()],
                }
            )

        parallelism = hashes.sparkSession.sparkContext.defaultParallelism
        self.shards = materialize(
            _aggregate_filter_words(hashes, self.n_shards * shard_words)
            .withColumn("shard", F.expr(f"word DIV {shard_words}"))
            .repartition(
                max(self.n_shards * shard_bytes // SHARD_BYTES, parallelism), "shard"
            )
            .groupBy("shard")
            .applyInArrow(build_shard, "shard BIGINT, words BINARY")
        )

    def sift(self, batches: DataFrame, dtype: np.dtype, schema: str) -> DataFrame:
        """Return the records in ``batches`` whose ``hash`` may be in the filter, as rows of ``schema``.

        A hot hash sends a large share of all records to one shard. To handle this skew, each shard is replicated
        in proportion to its measured load, and its probe batches are salted across the replicas.
        """

        def probe_shard(group: pa.Table, shard: pa.Table) -> pa.Table:
            matches = _filter_probe_batches(
                group["records"],
                dtype,
                np.frombuffer(shard["words"][0].as_buffer(), np.int64),
            )
            return pa.table({name: matches[name] for name in dtype.names})

        batches = materialize(
            batches.withColumn("number", F.monotonically_increasing_id())
        )
        n_replicas = F.ceil(
            F.sum(F.octet_length("records")) / (_LOAD_PER_COPY * self._shard_bytes)
        )
        replica_counts = materialize(
            batches.groupBy("shard").agg(n_replicas.alias("n_copies"))
        )
        salted = lookup_join(
            batches, replica_counts, "shard", spread_by="number"
        ).selectExpr("shard", "pmod(xxhash64(number), n_copies) AS copy", "records")
        replicas = self.shards.hint("merge").join(replica_counts, "shard")
        replicas = replicas.selectExpr(
            "shard", "explode(sequence(0, n_copies - 1)) AS copy", "words"
        )
        return (
            salted.groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
            .applyInArrow(probe_shard, schema)
        )


class _ProbeBatchPacker:
    """Packs NumPy records with a ``hash`` field into ``PROBE_BATCH_SCHEMA`` rows, one per target shard."""

    def __init__(self, n_shards: int, shard_words: int):
        self._n_shards = n_shards
        self._shard_words = shard_words

    def __call__(self, records: np.ndarray) -> pa.RecordBatch:
        shard_ids = (records["hash"] & _WORD_MASK) // self._shard_words % self._n_shards
        order = np.argsort(shard_ids)
        unique_ids, start_indices = np.unique(shard_ids[order], return_index=True)
        batches = [
            group.tobytes() for group in np.split(records[order], start_indices)[1:]
        ]
        return pa.record_batch(
            {"shard": unique_ids, "records": pa.array(batches, pa.binary())}
        )


def _word_count_for_bytes(n_bytes: int) -> int:
    """Return the word count, rounded down to a power of two so that words can be indexed with a bitmask."""
    return 1 << max(n_bytes.bit_length() - 4, 0)


def _aggregate_filter_words(hashes: DataFrame, n_words: int) -> DataFrame:
    hash_col = F.col(hashes.columns[0])
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bits = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    return hashes.groupBy(
        (hash_col.bitwiseAND(_WORD_MASK) % n_words).alias("word")
    ).agg(F.bit_or(bits).alias("bits"))


def _to_dense_words(sparse: pa.Table, n_words: int) -> np.ndarray:
    words = np.zeros(n_words, np.int64)
    words[sparse["word"].to_numpy() % n_words] = sparse["bits"].to_numpy()
    return words


def _filter_probe_batches(
    batches: pa.ChunkedArray, dtype: np.dtype, words: np.ndarray
) -> np.ndarray:
    """Return the records that may be in a shard.

    Probing needs several times the input size in memory, so only a few batches are processed at a time.
    """
    step = max(len(batches) * _BYTES_PER_PROBE // max(batches.nbytes, 1), 1)
    matches = [np.empty(0, dtype)]
    for start in range(0, len(batches), step):
        records = np.frombuffer(b"".join(batches.slice(start, step).to_pylist()), dtype)
        matches.append(records[_probe(words, records["hash"])])
    return np.concatenate(matches)


def _probe(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    probed_words = words[hashes & (len(words) - 1)]
    indices = np.flatnonzero(probed_words >> (hashes >> _BIT_SHIFTS[0] & 63) & 1)
    for shift in _BIT_SHIFTS[1:]:
        indices = indices[
            probed_words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices
