"""Group similar n-gram sets into blocks, and near-duplicates into cliques, ahead of a Jaccard similarity join.

A group of sets is summarized by its *core*, the n-grams found in a majority of them, and its *demand*, the largest
contribution of any member to the core overlap required for a match, based on its size and its missing core n-grams.
The overlap of two sets is at least the overlap of their cores minus the core n-grams each is missing. Two summaries
can therefore prove that every pair across their groups matches. A *clique* is a group whose summary proves this for
its own members, so candidate generation treats it as a single record regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from inkmask.operators.skew import ROWS_PER_PARTITION, lookup_join
from inkmask.sources.scratch import materialize, releasing

# A global rank stores this many low bits from the n-gram's hash, with its frequency class in the bits above.
HASH_BITS = 57
ROWS_PER_BATCH = 64
PREFIX_COLUMNS = ("rank", "size", "reach", "spare", "n_sets")
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.string(),
        "clique": pa.string(),
        "sets": pa.list_(
            pa.struct({"name": pa.string(), "size": pa.int64(), "weight": pa.int64()})
        ),
        "ranks": pa.list_(pa.list_(pa.int64())),
        "prefix": pa.struct({name: pa.list_(pa.int64()) for name in PREFIX_COLUMNS}),
        "summary": pa.struct(
            {"core": pa.list_(pa.int64()), "demand": pa.int64(), "weight": pa.int64()}
        ),
    }
)


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. ``percent`` is the inclusive Jaccard threshold; the rest only affect partitioning.

    Attributes:
        cell_blocks: blocks that share a prefix n-gram are joined on a grid, with about this many per cell side.
        rows_per_part: approximate number of rows per partition when joining a skewed n-gram, key or group.
    """

    percent: int = 80
    fragments: int = 8
    block_sets: int = 256
    block_grams: int = 1 << 16
    cell_blocks: int = 512
    rows_per_part: int = ROWS_PER_PARTITION

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")

    def links[T: (Column, np.ndarray)](self, overlap: T, total_size: T) -> T:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and combined size."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def demand[T: (Column, np.ndarray)](self, size: T, n_missing: T) -> T:
        """Return a set's contribution to the required core overlap when it lacks ``n_missing`` core n-grams."""
        return (100 + self.percent) * n_missing + self.percent * size

    def meets(self, shared_core: Column, total_demand: Column) -> Column:
        """Return whether two summaries prove that all their pairs match, given the intersection of their cores."""
        return (100 + self.percent) * F.size(shared_core).cast("long") >= total_demand


class _SetRecord(NamedTuple):
    name: str
    size: int
    weight: int
    anchor: int
    clique: str | None
    ranks: np.ndarray


def pack_sets_into_blocks(
    sets_df: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: the blocks, named after their first set, and each ``clique`` and its ``summary``.

    Any packing gives exact results; this one reduces comparisons. The blocking key (``anchor``) is a set's first
    n-gram in the same frequency class as its median n-gram, which nearly all sets in a near-duplicate group share.
    When an anchor has more sets than fit in one block, those close to its core form a clique with its own blocks.
    """
    median_class = F.shiftright(
        F.get("ranks", F.shiftright(F.size("ranks"), 1)), HASH_BITS
    )
    anchor = F.filter(
        "ranks", lambda rank: F.shiftright(rank, HASH_BITS) == median_class
    )[0]
    anchored_df = sets_df.select(
        "name", "size", "weight", "ranks", F.explode(F.array(anchor)).alias("anchor")
    )
    demand = settings.demand(
        F.col("size"), F.size(F.array_except("core", "ranks")).cast("long")
    )
    is_clique_member = F.isnotnull("core") & settings.meets(
        F.col("core"), 2 * F.col("demand")
    )
    with releasing() as keep:
        cores_df = materialize(_compute_anchor_cores(anchored_df, settings))
        assigned_df = lookup_join(
            anchored_df, cores_df, "anchor", spread_by="name", how="left"
        ).withColumn("demand", demand)
        assigned_df = materialize(
            assigned_df.withColumn(
                "clique", F.when(is_clique_member, F.expr("'#' || anchor"))
            ).drop("core")
        )
        cliques_df = (
            assigned_df.where("clique IS NOT NULL")
            .groupBy("anchor", "clique")
            .agg(F.max("demand").alias("demand"), F.sum("weight").alias("weight"))
            .join(cores_df, "anchor")
            .select("clique", F.struct("core", "demand", "weight").alias("summary"))
        )
        return keep(materialize(_build_blocks(assigned_df, settings))), keep(
            materialize(cliques_df)
        )


def _compute_anchor_cores(anchored_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the ``core`` of each anchor that overflows one block. It is at most twice the anchor's mean set size."""
    oversized_anchors_df = (
        anchored_df.groupBy("anchor")
        .agg(F.count("*").alias("n_sets"), F.sum("size").alias("n_grams"))
        .where(
            f"n_sets > {settings.block_sets} OR n_sets > 1 AND n_grams > {settings.block_grams}"
        )
    )
    return (
        lookup_join(
            anchored_df, materialize(oversized_anchors_df), "anchor", spread_by="name"
        )
        .select("anchor", "n_sets", F.explode("ranks").alias("rank"))
        .groupBy("anchor", "n_sets", "rank")
        .count()
        .where("2 * count > n_sets")
        .groupBy("anchor")
        .agg(F.collect_list("rank").alias("core"))
    )


def _build_blocks(assigned_df: DataFrame, settings: JoinSettings) -> DataFrame:
    def read_records(batch: pa.RecordBatch) -> Iterator[_SetRecord]:
        *scalar_columns, ranks = batch.columns
        return map(
            _SetRecord,
            *(column.to_pylist() for column in scalar_columns),
            (value.values.to_numpy() for value in ranks),
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_block_members(
            (record for batch in batches for record in read_records(batch)), settings
        )
        for block_batch in batched(blocks, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [_build_block_row(block, settings) for block in block_batch],
                _BLOCK_SCHEMA,
            )

    sort_keys = ["anchor", "clique", F.col("ranks")[0], "name"]
    sorted_df = (
        assigned_df.select(*_SetRecord._fields)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_BLOCK_SCHEMA))


def _iter_block_members(
    records: Iterable[_SetRecord], settings: JoinSettings
) -> Iterator[list[_SetRecord]]:
    """Group consecutive sets with the same anchor and clique into blocks, up to the block size limits."""
    block, n_grams = [], 0
    for record in records:
        is_full = (
            len(block) == settings.block_sets
            or n_grams + record.size > settings.block_grams
        )
        if block and (
            is_full
            or (record.anchor, record.clique) != (block[0].anchor, block[0].clique)
        ):
            yield block
            block, n_grams = [], 0
        block.append(record)
        n_grams += record.size
    if block:
        yield block


def _build_block_row(members: list[_SetRecord], settings: JoinSettings) -> dict:
    """Build one row matching ``_BLOCK_SCHEMA``."""
    ranks = [member.ranks for member in members]
    ngrams, inverse, counts = np.unique(
        np.concatenate(ranks), return_inverse=True, return_counts=True
    )
    in_core = 2 * counts > len(members)
    n_missing = in_core.sum() - np.add.reduceat(
        in_core[inverse], np.cumsum([0, *map(len, ranks[:-1])]), dtype=np.int64
    )
    demands = settings.demand(np.array([member.size for member in members]), n_missing)
    return {
        "block": members[0].name,
        "clique": members[0].clique,
        "sets": [member[:3] for member in members],
        "ranks": ranks,
        "prefix": _build_prefix_index(members, settings.percent),
        "summary": (
            ngrams[in_core],
            demands.max(),
            sum(member.weight for member in members),
        ),
    }


def _build_prefix_index(
    members: list[_SetRecord], threshold_percent: int
) -> tuple[np.ndarray, ...]:
    """Compute ``PREFIX_COLUMNS`` for each n-gram that could be the first one a member shares with a matching set.

    Both sets must have enough n-grams left from that position to meet the required overlap. Each prefix n-gram thus
    has a ``reach``: the size of the largest set that could match from there. Across the members with the n-gram in
    their prefix, the index stores the minimum size, the maximum reach, and the maximum reach minus size (``spare``).
    """
    prefix_lengths = [
        max(len(member.ranks) - (member.size * threshold_percent - 1) // 100, 0)
        for member in members
    ]
    ranks = np.concatenate(
        [member.ranks[:length] for member, length in zip(members, prefix_lengths)]
    )
    remaining = np.concatenate(
        [
            len(member.ranks) - np.arange(length)
            for member, length in zip(members, prefix_lengths)
        ]
    )
    order = np.argsort(ranks)
    sizes = np.repeat([member.size for member in members], prefix_lengths)[order]
    max_match_sizes = (
        remaining[order] * (100 + threshold_percent) // threshold_percent - sizes
    )
    ngrams, group_starts, n_sets = np.unique(
        ranks[order], return_index=True, return_counts=True
    )
    reach, spare = np.maximum.reduceat(
        [max_match_sizes, max_match_sizes - sizes], group_starts, axis=1
    )
    return ngrams, np.minimum.reduceat(sizes, group_starts), reach, spare, n_sets
