"""Connected components of a graph with string node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkmask.operators.skew import ROWS_PER_PARTITION, split_join
from inkmask.sources.scratch import materialize, release


def connected_components(
    edges: DataFrame, rows_per_part: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Return one (node, root) row per node in the two-column ``edges``; the root is the component's smallest node.

    Every node points to smaller nodes in its component. In each iteration a node keeps only its smallest
    parent, links its other parents to that one, and then advances to its grandparent (pointer jumping). This
    halves path lengths and converges when every component is a star around its root. A giant component
    skews the join towards one parent, so that parent's links are split into parts of about ``rows_per_part`` rows.
    """
    links = materialize(_keep_smallest_parents(edges))
    while True:
        pointers = links.where("is_pointer").select(
            "node", F.col("parent").alias("root")
        )
        two_hop = split_join(
            links,
            pointers.toDF("parent", "grandparent"),
            "parent",
            "node",
            "inner",
            rows_per_part,
        )
        if (
            links.where("NOT is_pointer").isEmpty()
            and two_hop.where("parent != grandparent").isEmpty()
        ):
            return pointers
        previous_links = links
        links = materialize(
            _keep_smallest_parents(two_hop.select("node", "grandparent"))
        )
        release(previous_links)


def _keep_smallest_parents(edges: DataFrame) -> DataFrame:
    """Link each node to its smallest parent (flagged ``is_pointer``), and link its other parents to that one.

    Each batch of edges is first reduced to one parent per node, so even a high-degree node shuffles only one
    row per batch.
    """
    by_parent = (
        Window.partitionBy("node")
        .orderBy("parent")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        edges.mapInArrow(_link_within_batches, "node STRING, parent STRING")
        .withColumns(
            {
                "smallest": F.first("parent").over(by_parent),
                "is_pointer": F.row_number().over(by_parent) == 1,
            }
        )
        .where("is_pointer OR parent NOT IN (smallest, node)")
        .selectExpr(
            "if(is_pointer, node, parent) AS node", "smallest AS parent", "is_pointer"
        )
    )


def _link_within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, mapping every node to the smallest node of its local component."""
    for batch in batches:
        parents: dict[str, str] = {}
        for edge in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(_root(parents, node) for node in edge)
            parents[max_root] = min_root
        columns = {
            "node": list(parents),
            "parent": [_root(parents, node) for node in parents],
        }
        yield pa.record_batch(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )


def _root(parents: dict[str, str], node: str) -> str:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parent
    return node
