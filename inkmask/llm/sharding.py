"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim their most
preferred free slot in round-robin order. Slot counts differ by at most one, and adding or removing a shard reassigns
few other slots. The table has a fixed size, so it is broadcast and assignment needs no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def build_maglev_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. Shard order and duplicates are ignored; about 100 slots per shard are enough."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}.")
    if not 0 < len(shards) <= size:
        raise ValueError(
            "There must be at least one shard, and at least one slot for each."
        )
    shard_by_slot: dict[int, int] = {}
    round_robin = cycle([(shard, _slot_permutation(shard, size)) for shard in shards])
    for shard, preferences in islice(round_robin, size):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    *,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and the ``shard`` that owns that slot.

    Assignment depends only on the key: rows with equal keys share a shard, as do all rows with a null key. Duplicate
    rows are preserved, existing ``slot`` and ``shard`` columns are replaced, and empty input produces empty output.
    """
    shard_by_slot = F.from_json(
        F.lit(json.dumps(build_maglev_table(shards, table_size))), "ARRAY<INT>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    slotted_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    ).drop("shard")
    return slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as a new Parquet table partitioned by shard.

    A shard skewed by a hot key is written by multiple tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The size is prime, so any stride visits each slot once."""
    digest = int.from_bytes(blake2b(str(shard).encode(), digest_size=16).digest())
    quotient, offset = divmod(digest, size)
    stride = quotient % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))
