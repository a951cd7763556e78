"""Formatting a table of conversation turns as training text with a loss mask.

No conversation is ever gathered in one place. The turns are sorted into ranges, which may divide a conversation, and
stay there. The template's state machine runs through each block of their roles from every state at once. Chaining
these short summaries gives the state in which each block really begins. All of this uses built-in functions; only
reading the output back runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkmask.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    REJECTED,
    START,
    ChatTemplate,
    unescape,
)
from inkmask.llm.corpus import sanitize_text
from inkmask.llm.running import in_ranges
from inkmask.operators.pinned import ROW_ID, ROW_BITS, BucketedRows
from inkmask.sources.scratch import materialize

_DIGEST_SCHEMA = """digest STRUCT<
    n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT, valid BOOLEAN
>"""
_DIGESTS_PER_BATCH = 10_000


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, giving one row for each. Texts are shuffled once.

    Turns are ordered by ``turn``, nulls last, and ties by role and then text. A repeated row is a further turn.
    Null roles and texts are empty, and the rows with a null ``conv_id`` are one conversation. Texts and conversations
    of any length are formatted whole. So is a conversation whose roles are out of order, but it is not ``valid``.
    Other columns are ignored, and no rows give no rows.

    Args:
        block_turns: the most turns that are summed up in one row. It does not change the result.

    Returns:
        ``conv_id``, ``position`` (from 0), the machine's ``state`` after the turn, ``n_turns`` and ``valid`` (of the
        whole conversation), and ``segments`` of ``text`` and ``loss``. In order they make the training text.
    """
    columns = (
        F.col("conv_id").cast("long"),
        "turn",
        sanitize_text("role"),
        sanitize_text("text"),
    )
    rows = turns.select(*columns).toDF("conv_id", "turn", "role", "text")
    pinned = BucketedRows(
        in_ranges(rows, "conv_id", [F.asc_nulls_last("turn"), "role"], "text").drop(
            "turn"
        )
    )

    states = template.states
    exits = F.lit([states.index(REJECTED)] * len(states))
    for role in template.formats:
        after = [states.index(template.step(state, role)) for state in states]
        exits = F.when(F.col("role") == role, F.lit(after)).otherwise(exits)
    # As a struct, a null id joins too.
    steps = pinned.table.select(
        F.struct("conv_id"), ROW_ID, F.lit(1).cast("long"), exits
    )
    block_bits = min(block_turns.bit_length() - 1, ROW_BITS)
    trace = _scan_transitions(
        steps, states.index(START), [block_bits, ROW_BITS - block_bits, 63 - ROW_BITS]
    )

    traced = pinned.with_findings(
        trace.withColumnRenamed("place", ROW_ID), F.struct("after", "final"), "found"
    )
    after = F.col("found")[0]["after"]
    final = F.col("found")[0]["final"]
    return traced.select(
        "conv_id",
        (after["n_turns"] - 1).alias("position"),
        final["n_turns"].alias("n_turns"),
        F.lit(states)[after["state"]].alias("state"),
        F.lit(states)[final["state"]].isin(*template.accepting).alias("valid"),
        template.emit(F.col("role"), F.col("text"), after["n_turns"] == 1).alias(
            "segments"
        ),
    )


def digest_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Read the output of :func:`format_chats` back, into digests that can be held against its input.

    Each conversation's text is joined and parsed by its markers alone, which fails if a text poses as one.
    ``turns_sha256`` covers role, line feed, text and line feed of each turn found. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. A conversation whose turns lie together is digested where it is.
    A digest is sequential by nature, so any other streams through one task.
    """
    learned = F.filter("segments", lambda segment: segment["loss"])["text"]
    rows = formatted.select(
        *("conv_id", "position", "n_turns", "valid"),
        F.array_join("segments.text", "").alias("text"),
        F.array_join(learned, "").alias("learned"),
    )
    schema = f"conv_id BIGINT, position BIGINT, n_turns BIGINT, valid BOOLEAN, text STRING, learned STRING, {_DIGEST_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def digest_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.select(["conv_id", "text", "learned", "valid"]).to_pydict().values()
            for batch in batches
        )
        conversations = groupby(
            (row for columns in chunks for row in zip(*columns)), itemgetter(0)
        )
        digests = (
            {"conv_id": conv_id, "digest": _compute_digest(own, template)}
            for conv_id, own in conversations
        )
        return (
            pa.RecordBatch.from_pylist(list(some), arrow_schema)
            for some in batched(digests, _DIGESTS_PER_BATCH)
        )

    def digest_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_whole = _is_in_complete_conversation(batch)
            yield from digest_all([batch.filter(is_whole)])
            rest = batch.filter(~is_whole)
            yield pa.record_batch(
                [*rest.columns, pa.nulls(len(rest), arrow_schema.types[-1])],
                arrow_schema,
            )

    begun = materialize(rows.mapInArrow(digest_whole, schema))
    scattered = (
        begun.where("digest IS NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
    )
    digested = begun.where("digest IS NOT NULL").union(
        scattered.mapInArrow(digest_all, schema)
    )
    return digested.select("conv_id", "digest.*")


def _scan_transitions(steps: DataFrame, start: int, levels: Sequence[int]) -> DataFrame:
    """The machine's way through some steps, as the ``state`` and the ``n_turns`` so far at three points.

    Args:
        steps: the conversation, the step's place in it, its number of turns, and for each state the one after it.
        levels: the steps of a conversation whose places differ only in the first so many bits are one step of the
            next level. After the last level, all of them must be one.

    Returns:
        ``conversation``, ``place``, and the points ``before`` and ``after`` the step and at the ``final`` turn.
    """

    def advanced(point: Column, step: Column) -> Column:
        return _state_struct(
            step["exits"][point["state"]], point["n_turns"] + step["n_turns"]
        )

    def extended(way: Column, step: Column) -> Column:
        return F.array_append(way, advanced(F.element_at(way, -1), step))

    steps = steps.toDF("conversation", "place", "n_turns", "exits")
    part = F.struct("place", "n_turns", "exits")
    if not levels:
        before = _state_struct(F.lit(start), F.lit(0).cast("long"))
        points = {
            "before": before,
            "after": advanced(before, part),
            "final": advanced(before, part),
        }
        return steps.withColumns(points).drop("n_turns", "exits")

    together = steps.groupBy(
        "conversation", F.shiftright("place", levels[0]).alias("above")
    )
    blocks = together.agg(F.sort_array(F.collect_list(part)).alias("parts"))
    summaries = blocks.selectExpr(
        "conversation",
        "above",
        "aggregate(parts, 0L, (sum, part) -> sum + part.n_turns)",
        "transform(parts[0].exits, (_, entry) -> aggregate(parts, entry, (state, part) -> part.exits[state]))",
    )
    entries = _scan_transitions(summaries, start, levels[1:]).withColumnRenamed(
        "place", "above"
    )
    way = F.aggregate("parts", F.array("before"), extended)
    walked = blocks.join(entries.hint("merge"), ["conversation", "above"]).withColumn(
        "way", F.explode(F.array(way))
    )
    return walked.selectExpr(
        "conversation",
        "inline(transform(parts, (part, n) -> struct(part.place AS place, way[n] AS before, way[n + 1] AS after)))",
        "final",
    )


def _state_struct(state: Column, n_turns: Column) -> Column:
    return F.struct(state.alias("state"), n_turns.alias("n_turns"))


def _is_in_complete_conversation(batch: pa.RecordBatch) -> np.ndarray:
    """Which rows are part of a run that has all the turns of one conversation, in order."""
    same_id = (
        pc.equal(batch["conv_id"][1:], batch["conv_id"][:-1])
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    runs = np.append(
        0, np.cumsum(~same_id | (np.diff(batch["position"].to_numpy()) != 1))
    )
    return np.bincount(runs)[runs] == batch["n_turns"].to_numpy()


def _compute_digest(
    rows: Iterable[tuple[int, str, str, bool]], template: ChatTemplate
) -> dict[str, int | str | bool]:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}

    def chunks() -> Iterator[str]:
        for _, chunk, escaped, valid in rows:
            loss_hash.update((learned := unescape(escaped)).encode())
            totals["loss_chars"] += len(learned)
            totals["formatted_chars"] += len(chunk)
            totals["valid"] &= valid
            yield chunk

    for role, text in template.read(chunks()):
        turns_hash.update(f"{role}\n{text}\n".encode())
        totals["n_turns"] += 1
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
