"""Subtree sums over a forest, computed by centroid decomposition.

The nodes whose subtree holds more than half of a component form a path from its root, and the deepest of them is the
centroid. The sum of the centroid's subtree is added to every node on that path. Removing the centroid then leaves
independent components of at most half the size, so a tree of any depth or width finishes in log2(n) levels.
Large components are split with joins; small ones are batched and processed within a task by the same algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.operators.skew import lookup_join, salted_join
from inkmask.sources.scratch import materialize

NODES_PER_TASK = 100_000


def subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    nodes_per_task: int = NODES_PER_TASK,
) -> DataFrame:
    """Return ``nodes`` with each BIGINT column in ``values`` replaced by its sum over the node's subtree.

    Args:
        nodes: ``node``, ``parent``, ``depth``, ``size`` (of its subtree), ``top`` (its root), and a ``path`` that
            contains the node. ``size`` and ``top`` are dropped from the result; other columns are preserved.
        paths: a materialized table of ``path``, ``node`` and ``parent``, with a row for every node on each path.
            Paths run downward from the roots.
        nodes_per_task: the maximum size of a component processed within one task. Does not affect the result.
    """
    pending = materialize(
        nodes.withColumns({f"_{name}": F.lit(0).cast("long") for name in values})
    )
    small_dfs = []
    while True:
        large_roots = pending.where(
            (F.col("node") == F.col("top")) & (F.col("size") > nodes_per_task)
        )
        large_sizes = materialize(
            large_roots.select("top", F.col("size").alias("n_nodes"))
        )
        if large_sizes.isEmpty():
            return _aggregate_components_locally(
                reduce(DataFrame.unionByName, [*small_dfs, pending]),
                values,
                nodes_per_task,
            )
        with_sizes = lookup_join(
            pending, large_sizes, "top", spread_by="node", how="left"
        )
        small_dfs.append(with_sizes.where(F.isnull("n_nodes")).drop("n_nodes"))
        pending = _split(
            with_sizes.where(F.isnotnull("n_nodes")), paths, values
        ).select(pending.columns)


def forest_totals(
    parents: np.ndarray, sizes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``values`` over each subtree, given the subtree ``sizes``. A root is its own parent."""
    totals = np.zeros_like(values)
    node_ids = np.arange(len(parents))
    while len(node_ids):
        indices = np.arange(len(node_ids))
        roots = _find_roots(parents)
        is_heavy = 2 * sizes > sizes[roots]
        is_centroid = is_heavy.copy()
        is_centroid[parents[is_heavy & (parents != indices)]] = False
        in_centroid_subtree = is_centroid[
            _find_roots(np.where(is_centroid, indices, parents))
        ]
        centroid_sums = np.zeros_like(values)
        np.add.at(
            centroid_sums, roots[in_centroid_subtree], values[in_centroid_subtree]
        )
        totals[node_ids[is_heavy]] += centroid_sums[roots[is_heavy]]

        sizes = (
            sizes
            - is_heavy
            * np.bincount(roots[in_centroid_subtree], minlength=len(indices))[roots]
        )
        parents = np.where(is_centroid[parents], indices, parents)
        keep_mask = ~is_centroid
        parents = (np.cumsum(keep_mask) - 1)[parents[keep_mask]]
        sizes = sizes[keep_mask]
        values = values[keep_mask]
        node_ids = node_ids[keep_mask]
    return totals


def _split(nodes: DataFrame, paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """Split each component (of size ``n_nodes``) at its centroid, accumulating partial sums in ``_<value>``."""
    is_heavy = F.expr("2 * size > n_nodes")
    is_centroid = F.expr("node = centroid.node")
    centroid = F.max(F.struct("depth", "node", "size")).alias("centroid")
    centroids = materialize(nodes.where(is_heavy).groupBy("top").agg(centroid))

    # For each descendant of the centroid, the centroid's child on its path becomes its new component root.
    join_key = F.struct("path", "top").alias("route")
    children = lookup_join(
        paths,
        centroids.selectExpr("centroid.node AS parent", "top"),
        "parent",
        spread_by="path",
    )
    with_centroid = lookup_join(nodes, centroids, "top", spread_by="node").select(
        "*", join_key
    )
    joined = salted_join(
        with_centroid,
        children.select(join_key, F.col("node").alias("child")),
        "route",
        "depth",
        "left",
    )
    with_child = materialize(
        joined.withColumn(
            "child", F.expr("if(depth > centroid.depth, child, NULL)")
        ).drop("route")
    )

    subtrees = with_child.where(is_centroid | F.isnotnull("child")).groupBy("top")
    totals = materialize(
        subtrees.agg(
            F.struct(*(F.sum(name).alias(name) for name in values)).alias("hanging")
        )
    )
    return lookup_join(with_child, totals, "top", spread_by="node").withColumns(
        {
            **{
                f"_{name}": F.col(f"_{name}")
                + is_heavy.cast("long") * F.col("hanging")[name]
                for name in values
            },
            **{name: F.when(is_centroid, 0).otherwise(F.col(name)) for name in values},
            "size": F.when(is_centroid, 1).otherwise(
                F.col("size") - is_heavy.cast("long") * F.col("centroid.size")
            ),
            "top": F.when(is_centroid, F.col("node")).otherwise(
                F.coalesce("child", "top")
            ),
        }
    )


def _aggregate_components_locally(
    nodes: DataFrame, values: Sequence[str], nodes_per_task: int
) -> DataFrame:
    schema = nodes.drop("top", "size", *(f"_{name}" for name in values)).schema

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _batch_by_component(batches, nodes_per_task):
            parents = pc.if_else(
                pc.equal(table["node"], table["top"]), table["node"], table["parent"]
            )
            node_values = np.column_stack([table[name].to_numpy() for name in values])
            totals = forest_totals(
                pc.index_in(parents, table["node"]).to_numpy(),
                table["size"].to_numpy(),
                node_values,
            )
            sums = {
                name: table[f"_{name}"].to_numpy() + total
                for name, total in zip(values, totals.T)
            }
            yield from pa.table(
                {name: sums.get(name, table[name]) for name in schema.names}
            ).to_batches()

    return (
        nodes.repartition("top")
        .sortWithinPartitions("top")
        .mapInArrow(aggregate_partition, schema)
    )


def _batch_by_component(
    batches: Iterable[pa.RecordBatch], nodes_per_task: int
) -> Iterator[pa.Table]:
    """Regroup sorted rows into tables of bounded size without splitting a component across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) > nodes_per_task:
            table = pa.Table.from_batches(buffer)
            last_start = pc.index(table["top"], table["top"][-1]).as_py()
            yield table[:last_start]
            buffer = table[last_start:].to_batches()
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
