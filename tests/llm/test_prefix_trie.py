"""Compare the conversation prefix trie with an in-memory reference implementation. All turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkmask.llm import centroids, prefix_trie, running
from inkmask.llm.prefix_trie import build_prefix_trie
from tests.llm.corpora import collect_multiset, get_executed_plan, with_clashing_columns

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def reference_trie_rows(rows, without_turns=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in without_turns})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    turns = {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in conversations.items()
    }
    result = Counter()

    def visit(conv_ids, depth, parent_conv_id, text):
        children = defaultdict(list)
        for conv_id in (conv_id for conv_id in conv_ids if len(turns[conv_id]) > depth):
            children[turns[conv_id][depth]].append(conv_id)
        child_totals = [
            visit(child_conv_ids, depth + 1, conv_ids[0], turn[1])
            for turn, child_conv_ids in children.items()
        ]
        n_leaves = sum(n for n, _ in child_totals) or 1
        saved_tokens = (len(conv_ids) - 1) * len(text) + sum(n for _, n in child_totals)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(turns[conv_id]) == depth and conv_id is not None
        )
        row = (
            conv_ids[0],
            depth,
            parent_conv_id,
            len(conv_ids),
            len(children),
            n_leaves,
            saved_tokens,
            sha256(terminal_ids.encode()).hexdigest(),
        )
        result[row] += 1
        return n_leaves, saved_tokens

    visit(sorted(turns, key=lambda conv_id: (conv_id is None, conv_id)), 0, None, "")
    return result


def table(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    ).coalesce(2)
    return with_clashing_columns(turns_df).selectExpr(
        "*", *(f"0 AS {name}" for name in ("depth", "node", "position"))
    )


def test_edge_case_turns_match_reference_trie(spark):
    rng = random.Random(1)
    long_text = "é😀" * 40_000
    rows = [
        (
            i * 700 - 9_000,
            rng.choice([turn, turn, 10**12 * turn, None]),
            rng.choice(["user", "user", None]),
            text,
        )
        for i in range(120)
        for turn, text in enumerate(
            rng.choices(["hi", "hi", "hi", "😀", "", None], k=rng.randint(1, 4))
        )
    ]
    rows += [
        *rows[:9],
        (None, 0, "user", "hi"),
        (None, 1, "user", "alone"),
        (1, 0, "a:", "b"),
        (2, 0, "a", ":b"),
    ]
    rows += [
        (3, 0, "user", long_text),
        (4, 0, "user", long_text),
        (5, 0, "user", f"{long_text}!"),
    ]
    rows += [
        (6, 0, "user", "a"),
        (6, 1, "user", "b"),
        (7, 0, "user", "b"),
        (7, 1, "user", "a"),
    ]
    trie = build_prefix_trie(
        table(spark, rows), spark.createDataFrame([(8,), (7,), (8,)], "conv_id BIGINT")
    )
    assert collect_multiset(trie.with_end_digests(), *COLUMNS) == reference_trie_rows(
        rows, without_turns=[8]
    )

    nodes = {row.node: row for row in trie.with_turns().collect()}
    [end_node] = [nodes[row.node] for row in trie.ends.where("conv_id = 7").collect()]
    assert [
        node.text
        for node in (
            end_node,
            nodes[end_node.parent],
            nodes[nodes[end_node.parent].parent],
        )
    ] == ["a", "b", None]


def test_centroid_decomposition_halves_deep_and_skewed_trie_at_each_level(
    spark, monkeypatch, many_ranges
):
    rows = [(0, turn, "user", "on") for turn in range(240)]
    rows += [
        (conv_id, turn, "user", "on" if turn < 50 * conv_id else "off")
        for conv_id in (1, 2, 3)
        for turn in range(60 * conv_id)
    ]
    rows += [
        (conv_id, turn, "user", text)
        for conv_id in range(10, 130)
        for turn, text in enumerate(["hello", str(conv_id % 70)])
    ]
    monkeypatch.setattr(prefix_trie, "_BLOCK_BITS", 4)
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        trie = build_prefix_trie(table(spark, rows), nodes_per_task=50)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert collect_multiset(trie.with_end_digests(), *COLUMNS) == reference_trie_rows(
        rows
    )
    assert len(split_calls) == 3


def test_row_numbering_spreads_skewed_key_across_partitions_without_extra_shuffle(
    spark, many_ranges
):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 40, id % 80) AS key", "id AS turn", "'' AS text"
    )
    numbered_df = running.with_row_numbers(df, "key", ["turn"], "text", "turn")
    running_counts = Counter()
    expected = Counter(
        (key, turn, running_counts.update([key]) or running_counts[key])
        for key, turn, _ in df.collect()
    )
    assert collect_multiset(numbered_df, "key", "turn", "position") == expected
    assert (
        len(collect_multiset(numbered_df.where("key = 40"), F.spark_partition_id())) > 2
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(numbered_df)


def test_turns_without_ties_build_same_trie_without_sorting_text(
    spark, monkeypatch, many_ranges
):
    rng = random.Random(2)
    sorted_columns = set()
    original_in_ranges = running.in_ranges
    rows = [
        (conv_id, turn, "user", rng.choice(["hi", "hi", "😀", None]))
        for conv_id in range(90)
        for turn in range(conv_id % 6)
    ]
    rows += rows[:9]

    def in_ranges_spy(turns_df, *args):
        sorted_columns.update(turns_df.columns)
        return original_in_ranges(turns_df, *args)

    monkeypatch.setattr(running, "in_ranges", in_ranges_spy)
    trie = build_prefix_trie(table(spark, rows), ties_by_text=False)
    assert collect_multiset(trie.with_end_digests(), *COLUMNS) == reference_trie_rows(
        rows
    )
    assert sorted_columns == {"conv_id", "turn", "role", "turn_hash", "n_chars"}


def test_empty_input_returns_no_nodes(spark):
    assert build_prefix_trie(table(spark, [])).with_end_digests().isEmpty()


@settings(max_examples=300, database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 1, 1, 2, 5, 99]), st.integers(-9, 9)),
        min_size=1,
        max_size=80,
    )
)
def test_centroid_decomposition_computes_subtree_sums_for_any_forest(node_specs):
    parents = np.array(
        [
            max(node - parent_offset, 0)
            for node, (parent_offset, _) in enumerate(node_specs)
        ]
    )
    node_values = np.array([(1, value) for _, value in node_specs])
    expected = node_values.copy()
    for node in reversed(np.flatnonzero(parents != np.arange(len(parents)))):
        expected[parents[node]] += expected[node]
    assert (
        centroids.forest_totals(parents, expected[:, 0], node_values).tolist()
        == expected.tolist()
    )
