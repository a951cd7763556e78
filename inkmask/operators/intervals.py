"""Sweep-line comparisons between two tables of ranges, using running aggregates to avoid a pairwise range join.

Both tables must have non-null ``keys`` columns and satisfy ``start_char < end_char``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 8


def count_overlaps(
    ranges: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``ranges`` with ``n_overlaps``, the number of overlapping ``others`` with the same keys.

    This is the number that start before the range ends, minus the number that end at or before its start.
    """
    events = others.selectExpr(
        *keys, "stack(2, start_char + 1, 1, 0, end_char, 0, 1) AS (at, started, ended)"
    )
    probes = ranges.withColumn("range", F.struct("*")).selectExpr(
        *keys,
        "explode(array(start_char, end_char)) AS at",
        "0 AS started",
        "0 AS ended",
        "range",
    )
    rows = probes.unionByName(events, allowMissingColumns=True)
    totals = _with_running_totals(
        rows,
        keys,
        {name: F.col(name) for name in ("started", "ended")},
        F.sum,
        operator.add,
    )
    n_overlaps = F.max("started") - F.min("ended")
    return (
        totals.groupBy("range")
        .agg(n_overlaps.alias("n_overlaps"))
        .select("range.*", "n_overlaps")
    )


def count_overlaps_by_kind(
    ranges: DataFrame, keys: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Return the distinct ``ranges`` with an ``n_overlaps`` array, computed in a single sweep over the same table.

    Each element counts the overlapping ranges with the same keys that satisfy the corresponding condition.
    """
    # Each running total packs two counters: starts in the high 32 bits and ends in the low 32 bits.
    # Adjacent ranges do not overlap, so ends sort before starts at the same offset.
    events = ranges.select(
        *keys,
        F.struct("*").alias("range"),
        F.array(
            *(F.coalesce(condition, F.lit(False)) for condition in conditions)
        ).alias("is_of_kind"),
        F.expr(
            f"stack(2, 2L * start_char + 1, {1 << 32}L, 2L * end_char, 1L) AS (at, step)"
        ),
    )
    deltas = {
        f"total_{n}": F.col("is_of_kind")[n].cast("long") * F.col("step")
        for n in range(len(conditions))
    }
    totals = _with_running_totals(events, keys, deltas, F.sum, operator.add)
    endpoint_totals = totals.groupBy("range").agg(
        F.sort_array(F.collect_list(F.array(*deltas))).alias("totals")
    )
    n_overlaps = "zip_with(totals[0], totals[1], (at_start, at_end) -> (at_end >> 32) - (at_start & 4294967295))"
    return endpoint_totals.select(
        "range.*", F.explode(F.array(F.expr(n_overlaps))).alias("n_overlaps")
    )


def with_enclosed(
    ranges: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``enclosed`` flag to ``ranges``: whether any of ``others`` with the same keys fully contains the range."""
    events = others.selectExpr(*keys, "start_char AS at", "end_char AS furthest")
    probes = ranges.withColumn("range", F.struct("*")).selectExpr(
        *keys, "start_char AS at", "start_char AS furthest", "range"
    )
    rows = probes.unionByName(events, allowMissingColumns=True)
    totals = _with_running_totals(
        rows, keys, {"furthest": F.col("furthest")}, F.max, F.greatest
    )
    return totals.selectExpr("range.*", "furthest >= range.end_char AS enclosed")


def _with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return each non-null ``range`` with the running ``agg_fn`` of ``values`` up to and including its offset ``at``.

    Rows are partitioned into short blocks of text, which spreads a document with many ranges across tasks.
    A second window over one row per block carries the totals across block boundaries.
    """
    rows = rows.withColumn("block", F.shiftright("at", _BLOCK_BITS)).repartition(
        *keys, "block"
    )
    within_block = Window.partitionBy(*keys, "block").orderBy("at")
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        rows.groupBy(*keys, "block")
        .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "block",
            *(agg_fn(name).over(preceding_blocks).alias(f"_{name}") for name in values),
        )
    )
    return (
        rows.withColumns(
            {name: agg_fn(value).over(within_block) for name, value in values.items()}
        )
        .where(F.col("range").isNotNull())
        .join(prefix_totals.hint("merge"), [*keys, "block"])
        .select(
            "range",
            *(
                F.coalesce(combine(F.col(name), F.col(f"_{name}")), name).alias(name)
                for name in values
            ),
        )
    )
