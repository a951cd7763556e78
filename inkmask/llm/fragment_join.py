"""An exact Jaccard self-join of sets by vertical partitioning (Rong et al., "FS-Join", ICDE 2017).

Pivots partition the global n-gram order into fragments, which splits each set into segments. Overlaps are counted
per fragment, and the partial counts are summed per pair. Two sets are linked if they meet the similarity threshold.

Set pairs are never materialized as rows. Similar sets are packed into blocks of bounded size, a prefix filter finds
the candidate block pairs (tiles), and the partial counts of each tile are stored as one small matrix. A large group
of similar sets is therefore distributed over many tiles, each of which emits at most one row per set. Counting is
skipped where block summaries prove that all pairs are linked. A group of near-identical sets forms one clique and is
processed in linear time; see :mod:`inkmask.llm.set_blocks`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from inkmask.llm.set_blocks import (
    PREFIX_COLUMNS,
    ROWS_PER_BATCH,
    JoinSettings,
    pack_sets_into_blocks,
)
from inkmask.operators.skew import lookup_join
from inkmask.sources.scratch import materialize, releasing

_MATRIX_COLUMNS = 4096
_TILE_COLUMNS = ["left", "right", "left_sets", "right_sets"]
_LINKS_SCHEMA = pa.schema(
    {"name": pa.string(), "partner": pa.string(), "n_links": pa.int64()}
)


def link_similar_sets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return edges (``name``, ``partner``, ``n_links``) with the same connected components as the similarity graph.

    Each row of ``sets`` has a unique ``name``, a ``weight``, a ``size``, and the sorted ``ranks`` of the n-grams it may
    share with other sets; its remaining n-grams are treated as sorting first. For each name, ``n_links`` sums to the
    total weight of all other sets linked to it. Sets may be connected indirectly through their clique's name, which
    starts with ``#``.
    """
    with releasing() as retain:
        blocks, cliques = pack_sets_into_blocks(sets, settings)
        summaries = blocks.select("block", "summary").union(cliques)
        candidates = materialize(meetings(blocks, settings).distinct())
        clique_pairs = materialize(
            _with_all_link_flag(
                candidates.where("rank IS NOT NULL"), summaries, settings
            )
        )
        unresolved = candidates.join(
            clique_pairs.where("all_link"), ["left", "right"], "left_anti"
        )
        tiles = materialize(
            _with_all_link_flag(
                _expand_cliques_to_blocks(unresolved, blocks), summaries, settings
            )
        )
        segments = materialize(_split_into_segments(blocks, settings))
        verified_links = _verify_candidate_links(
            tiles.where("NOT all_link").select("left", "right"), segments, settings
        )
        guaranteed_links = _build_guaranteed_links(
            clique_pairs.union(tiles).where("all_link"), blocks, cliques
        )
        return retain(materialize(verified_links.union(guaranteed_links)))


def meetings(blocks: DataFrame, settings: JoinSettings) -> DataFrame:
    """Run the prefix join and return candidate pairs (``left``, ``right``) of cliques or standalone blocks.

    For two linked sets, the ``reach`` of their first shared n-gram in each set must cover the other set's size. In
    the smaller set it therefore also covers that set's own size. For pairs involving a clique, the n-gram's ``rank``
    identifies which of the clique's blocks are candidates.
    """
    aggregations = {"size": F.min, "reach": F.max, "spare": F.max, "n_sets": F.sum}
    entries = materialize(
        _build_prefix_index(blocks)
        .groupBy(
            "rank",
            F.coalesce("clique", "block").alias("owner"),
            F.isnotnull("clique").alias("is_clique"),
        )
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
    )
    grid_sizes = entries.groupBy("rank").agg(
        F.ceil(F.count("*") / settings.cell_blocks).alias("n_cells")
    )
    grid_entries = lookup_join(
        entries,
        materialize(grid_sizes.where("n_cells > 1")),
        "rank",
        spread_by="owner",
        how="left",
    )
    n_cells = F.coalesce("n_cells", F.lit(1))
    cell_keys = ["rank", "across", "down"]
    hashed_cell = F.pmod(F.xxhash64("owner"), n_cells)
    all_cells = F.explode(F.sequence(F.lit(0), n_cells - 1))
    left_df = (
        grid_entries.where("spare >= 0")
        .select("rank", hashed_cell, all_cells, F.struct("*"))
        .toDF(*cell_keys, "ours")
    )
    right_df = grid_entries.select("rank", all_cells, hashed_cell, F.struct("*")).toDF(
        *cell_keys, "theirs"
    )
    # Cells have small inputs but large join outputs. An explicit partition count stops Spark from coalescing them.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left_df.repartition(n_partitions, *cell_keys)
        .hint("merge")
        .join(right_df.repartition(n_partitions, *cell_keys), cell_keys)
        .where("theirs.size <= ours.reach AND ours.size <= theirs.reach")
        .where("ours.owner != theirs.owner OR ours.n_sets > 1 AND NOT ours.is_clique")
        .selectExpr(
            "least(ours.owner, theirs.owner) AS left",
            "greatest(ours.owner, theirs.owner) AS right",
            "if(ours.is_clique OR theirs.is_clique, rank, NULL) AS rank",
        )
    )


def _build_prefix_index(blocks: DataFrame) -> DataFrame:
    entries = F.arrays_zip(
        *(F.col("prefix")[name].alias(name) for name in PREFIX_COLUMNS)
    )
    return blocks.select("block", "clique", F.inline(entries))


def _expand_cliques_to_blocks(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace each clique with its member blocks whose prefix contains the pair's ``rank``."""
    members = _build_prefix_index(blocks.where("clique IS NOT NULL"))
    members = materialize(
        members.selectExpr("struct(clique AS owner, rank) AS entry", "block")
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        keyed_pairs = pairs.withColumn(
            "entry", F.struct(F.col(side).alias("owner"), "rank")
        )
        pairs = lookup_join(
            keyed_pairs, members, "entry", spread_by=other_side, how="left"
        )
        pairs = pairs.select(F.coalesce("block", side).alias(side), other_side, "rank")
    return pairs.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )


def _with_all_link_flag(
    pairs: DataFrame, summaries: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Deduplicate pairs and add both weights and ``all_link``, true if every left set must link to every right set."""
    meets_threshold = settings.meets(
        F.array_intersect("ours.core", "theirs.core"),
        F.expr("ours.demand + theirs.demand"),
    )
    return (
        pairs.select("left", "right")
        .distinct()
        .join(summaries.toDF("left", "ours"), "left")
        .join(summaries.toDF("right", "theirs"), "right")
        .select(
            "left",
            "right",
            "ours.weight",
            "theirs.weight",
            (F.col("left") != F.col("right")) & meets_threshold,
        )
        .toDF("left", "right", "left_weight", "right_weight", "all_link")
    )


def _build_guaranteed_links(
    pairs: DataFrame, blocks: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Build edges for cliques and fully linked pairs: one from each set to its owner, and one per pair."""
    linked_weights = (
        pairs.selectExpr(
            "stack(2, left, right_weight, right, left_weight) AS (owner, weight)"
        )
        .union(cliques.select("clique", "summary.weight"))
        .groupBy("owner")
        .agg(F.sum("weight").alias("gain"))
    )
    block_owners = blocks.select(
        "block",
        "sets",
        F.explode(F.array_compact(F.array("block", "clique"))).alias("owner"),
    )
    linked_sets = lookup_join(
        block_owners, materialize(linked_weights), "owner", spread_by="block"
    ).select("*", F.inline("sets"))
    set_edges = linked_sets.selectExpr(
        "name", "owner", "gain - if(owner = block, 0, weight)"
    )
    return set_edges.union(pairs.select("left", "right", F.lit(0)))


def _split_into_segments(blocks: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per block and non-empty fragment, with the block's sets and each set's segment.

    Pivots are approximate quantiles, so every fragment holds about the same number of n-grams.
    """
    quantiles = [i / settings.fragments for i in range(1, settings.fragments)]
    pivots = blocks.select(F.explode(F.flatten("ranks")).alias("rank")).approxQuantile(
        "rank", quantiles, 0.01
    )

    def filter_rank_range(low: int, high: int) -> Column:
        return F.transform(
            "ranks",
            lambda ranks: F.filter(ranks, lambda rank: (rank > low) & (rank <= high)),
        )

    fragments = F.array(
        *(
            filter_rank_range(low, high)
            for low, high in pairwise([-1, *map(int, pivots), (1 << 63) - 1])
        )
    )
    segments = blocks.select(
        "block", "sets", F.posexplode_outer(fragments).alias("fragment", "segments")
    )
    return segments.where(F.exists("segments", lambda segment: F.size(segment) > 0))


def _verify_candidate_links(
    tiles: DataFrame, segments: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Count each tile's overlaps per fragment, then sum them per set pair and apply the similarity threshold."""
    left = segments.toDF("left", "left_sets", "fragment", "left_segments")
    right = segments.toDF("right", "right_sets", "fragment", "right_segments")
    paired = tiles.join(left, "left").join(right, ["right", "fragment"])
    partial_overlaps = paired.mapInArrow(
        _count_partial_overlaps,
        f"{paired.select(_TILE_COLUMNS).schema.toDDL()}, overlaps BINARY",
    )
    tile_overlaps = partial_overlaps.groupBy("left", "right").agg(
        F.first("left_sets").alias("left_sets"),
        F.first("right_sets").alias("right_sets"),
        F.collect_list("overlaps").alias("overlaps"),
    )

    def emit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            (tile for batch in batches for tile in batch.to_struct_array()),
            ROWS_PER_BATCH,
        ):
            rows = [
                row
                for tile in chunk
                for row in _aggregate_tile_links(tile.as_py(), settings)
            ]
            yield pa.RecordBatch.from_pylist(rows, _LINKS_SCHEMA)

    return tile_overlaps.mapInArrow(emit_links, from_arrow_schema(_LINKS_SCHEMA))


def _count_partial_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            tiles = batch[start : start + ROWS_PER_BATCH]
            pairs = zip(tiles["left_segments"], tiles["right_segments"])
            overlaps = pa.array(
                [
                    _count_overlaps(left.values, right.values).tobytes()
                    for left, right in pairs
                ],
                pa.binary(),
            )
            yield tiles.select(_TILE_COLUMNS).append_column("overlaps", overlaps)


def _count_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Count the n-grams shared by each pair of left and right segments by multiplying their incidence matrices."""
    shared_ranks = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(shared_ranks), _MATRIX_COLUMNS):
        columns = shared_ranks[start : start + _MATRIX_COLUMNS]
        overlaps += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int32)
    return overlaps


def _incidence_matrix(segments: pa.Array, columns: np.ndarray) -> np.ndarray:
    ranks = segments.flatten().to_numpy()
    row_indices = np.arange(len(segments)).repeat(np.diff(segments.offsets.to_numpy()))
    col_indices = np.searchsorted(columns, ranks)
    found = columns.take(col_indices, mode="clip") == ranks
    matrix = np.zeros((len(segments), len(columns)), np.float32)
    matrix[row_indices[found], col_indices[found]] = 1
    return matrix


def _aggregate_tile_links(tile: dict, settings: JoinSettings) -> Iterator[dict]:
    """Sum a tile's partial overlaps, and yield each linked set's weighted degree and component representative."""
    left = tile["left_sets"]
    right = tile["right_sets"]
    sets = left if tile["left"] == tile["right"] else left + right
    sizes, weights = (
        np.array([member[field] for member in sets]) for field in ("size", "weight")
    )
    overlaps = sum(
        np.frombuffer(partial, np.int32).astype(np.int64)
        for partial in tile["overlaps"]
    )

    rows = slice(len(left))
    columns = slice(-len(right), None)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[rows, columns] = settings.links(
        overlaps.reshape(len(left), -1), sizes[rows, None] + sizes[columns]
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    labels = np.arange(len(sets))
    n_links = adjacency @ weights
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    for i in np.flatnonzero(n_links):
        yield {
            "name": sets[i]["name"],
            "partner": sets[labels[i]]["name"],
            "n_links": n_links[i],
        }
