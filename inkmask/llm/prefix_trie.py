"""Build a trie of shared conversation prefixes to measure the savings from prefix packing or caching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.llm.centroids import NODES_PER_TASK, subtree_totals
from inkmask.llm.corpus import sanitize_text
from inkmask.llm.running import with_row_numbers, with_running_totals
from inkmask.operators.skew import salted_join
from inkmask.sources.scratch import materialize, releasing

_ROOT_HASH = bytes(16)
_NULL_KEY_SENTINEL = 2**63 - 1
_SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")
# Long conversations are joined in blocks of 2**_BLOCK_BITS consecutive turns to limit skew.
_BLOCK_BITS = 14


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    Attributes:
        nodes: ``node`` and ``parent`` (128-bit hashes), ``depth``, ``conv_id`` (the smallest member id),
            ``parent_conv_id``, ``n_convs`` (member count), ``n_children`` and ``turn_hash``, plus the subtree totals
            ``n_leaves`` and ``saved_tokens``. Each node contributes the length of its last turn's text in code points,
            times ``n_convs - 1``, to ``saved_tokens``.
        ends: each ``conv_id`` with its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame
    _turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of each node's last turn. Both are null for the root."""
        texts = self._turns.select(_turn_hash(), "role", "text").distinct()
        return salted_join(self.nodes, texts, "turn_hash", spread_by="node", how="left")

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a digest of the sorted, comma-separated ids that end at each node.

        Ids are sorted and concatenated in blocks, so a node with many ids is hashed incrementally.
        """

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            digests = (
                (node, _concat_digest(ids for _, ids in group))
                for node, group in groupby(rows, itemgetter(0))
            )
            return (
                pa.record_batch(list(zip(*chunk)), ["node", "ends_sha256"])
                for chunk in batched(digests, 10_000)
            )

        blocks = self.ends.where(F.isnotnull("conv_id")).groupBy(
            "node", F.shiftright("conv_id", 10).alias("block")
        )
        id_lists = blocks.agg(
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
        )
        sorted_id_lists = (
            id_lists.repartition("node")
            .sortWithinPartitions("node", "block")
            .drop("block")
        )
        digests = sorted_id_lists.mapInArrow(
            compute_digests, "node BINARY, ends_sha256 STRING"
        )
        return self.nodes.join(digests.hint("merge"), "node", "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    ties_by_text: bool = True,
    nodes_per_task: int = NODES_PER_TASK,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, computing subtree totals by centroid decomposition.

    Turns are sorted by ``order``, nulls first, with ties broken by role and then text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and texts are compared by hash without truncation. Rows with a null
    key form one conversation, which sorts last and is excluded from digests. Other columns are ignored. If there are no
    conversations, the trie has no nodes, not even a root. Long conversations and hot prefixes are split across tasks.

    Args:
        conversations: a DataFrame with the ``key`` of additional conversations, which may have no turns.
        ties_by_text: if false, break ties in ``order`` and role by text hash instead. This is equally deterministic,
            gives the same result when ``order`` has no ties, and avoids shuffling the text.
    """
    conv_id = F.coalesce(F.col(key).cast("long"), F.lit(_NULL_KEY_SENTINEL)).alias(
        "conv_id"
    )
    turns = turns.select(conv_id, order, sanitize_text(role), sanitize_text(text))
    turns = turns.toDF("conv_id", "turn", "role", "text")
    members = turns.select("conv_id")
    if conversations is not None:
        members = members.union(conversations.select(conv_id))

    with releasing() as retain:
        paths = materialize(_paths(turns, members.distinct(), ties_by_text))
        nodes = _build_nodes(paths).withColumns(
            {
                "top": F.lit(_ROOT_HASH),
                "n_leaves": F.expr("bigint(n_children = 0)"),
                "saved_tokens": F.expr("(n_convs - 1) * n_chars"),
            }
        )
        totals = subtree_totals(
            nodes,
            paths.select("path", "node", "parent"),
            _SUBTREE_SUM_COLUMNS,
            nodes_per_task,
        ).select(
            *(
                "node",
                "parent",
                "depth",
                _decode_nullable_key("path", "conv_id"),
                _decode_nullable_key("parent_path", "parent_conv_id"),
            ),
            *("n_convs", "n_children", *_SUBTREE_SUM_COLUMNS, "turn_hash"),
        )
        ends = (
            retain(paths).groupBy("path").agg(F.max_by("node", "depth").alias("node"))
        )
        return PrefixTrie(
            retain(materialize(totals)),
            ends.select(_decode_nullable_key("path", "conv_id"), "node"),
            turns,
        )


def _paths(turns: DataFrame, members: DataFrame, ties_by_text: bool) -> DataFrame:
    """Expand each conversation into a ``path`` with one row per node, including the root.

    A node's hash is the XOR of its prefix's turns, each hashed with its depth. Unlike a hash chain, this can be
    computed in parallel over parts of a conversation, so each turn is shuffled only once, for sorting.
    """
    order = ["turn", "role"]
    turn_cols = [_turn_hash(), F.length("text").alias("n_chars")]
    if ties_by_text:
        numbered = with_row_numbers(turns, "conv_id", order, "text", *turn_cols)
    else:
        numbered = with_row_numbers(
            turns.select("conv_id", *order, *turn_cols),
            "conv_id",
            order,
            "turn_hash",
            "turn_hash",
            "n_chars",
        )
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "position", "turn_hash")
        for half in ("high", "low")
    }
    hashed = with_running_totals(
        numbered, "conv_id", turn_hashes, F.bit_xor, Column.bitwiseXOR
    )
    node = _longs_to_binary(*map(F.col, turn_hashes))
    parent = _longs_to_binary(
        *(F.col(half).bitwiseXOR(turn_hashes[half]) for half in turn_hashes)
    )
    turn_rows = hashed.select(
        "conv_id", "position", node, parent, "turn_hash", "n_chars"
    )
    root_rows = members.select("conv_id", *map(F.lit, (0, _ROOT_HASH, None, None, 0)))
    return turn_rows.union(root_rows).toDF(
        "path", "depth", "node", "parent", "turn_hash", "n_chars"
    )


def _build_nodes(paths: DataFrame) -> DataFrame:
    """Return one row per node, with the ``path`` of its smallest member and its subtree ``size``."""
    by_node = paths.groupBy("node", "parent", "depth", "turn_hash", "n_chars")
    nodes = materialize(
        by_node.agg(F.min("path").alias("path"), F.count("*").alias("n_convs"))
    )

    # The nodes whose smallest member is a given conversation form a chain from some depth to that conversation's end.
    # Each node in the chain counts toward the subtree size of all its ancestors.
    chains = nodes.groupBy("path").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last")
    )
    chains = chains.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.shiftright("last", _BLOCK_BITS)))
    )
    ancestors = paths.withColumn("block", F.shiftright("depth", _BLOCK_BITS)).join(
        chains.hint("merge"), ["path", "block"]
    )
    counts = (
        ancestors.selectExpr(
            "node", "last - greatest(first, depth) + 1 AS size", "0 AS n_children"
        )
        .union(nodes.where("depth > 0").selectExpr("parent", "0", "1"))
        .groupBy("node")
        .agg(F.sum("size").alias("size"), F.sum("n_children").alias("n_children"))
    )
    parents = nodes.selectExpr("node AS parent", "path AS parent_path")
    return salted_join(nodes, parents, "parent", spread_by="node", how="left").join(
        counts.hint("merge"), "node"
    )


def _turn_hash() -> Column:
    return F.unhex(
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    ).alias("turn_hash")


def _longs_to_binary(*columns: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(column), 16, "0") for column in columns)))


def _decode_nullable_key(path: str, name: str) -> Column:
    return F.nullif(path, F.lit(_NULL_KEY_SENTINEL)).alias(name)


def _concat_digest(id_lists: Iterator[str]) -> str:
    digest = sha256(next(id_lists).encode())
    for ids in id_lists:
        digest.update(f",{ids}".encode())
    return digest.hexdigest()
