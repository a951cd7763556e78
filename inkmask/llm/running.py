"""Row numbers and running totals within groups that may be heavily skewed."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkmask.operators.pinned import BUCKET_KEY, ROW_ID, ROW_BITS, BucketedRows
from inkmask.sources.scratch import materialize


def in_ranges(
    rows: DataFrame, group: str, order: Sequence[Column | str], text: str
) -> DataFrame:
    """Range-partition and sort ``rows`` by ``group``, ``order`` and ``text``. A group may span several partitions.

    The partition key uses only a prefix of the text, to keep the range partitioner's sample small.
    """
    return rows.repartitionByRange(
        group, *order, F.left(text, F.lit(64))
    ).sortWithinPartitions(group, *order, text)


def with_row_numbers(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    text: str,
    *kept: Column | str,
) -> DataFrame:
    """Return ``group``, the ``kept`` columns and each row's 1-based group ``position``, in :func:`in_ranges` order.

    Rows are shuffled once and then stored as :class:`BucketedRows`, which adds ``BUCKET_KEY`` and ``ROW_ID`` columns.
    """
    bucketed = BucketedRows(in_ranges(rows, group, order, text).select(group, *kept))
    return with_running_totals(
        bucketed.table, group, {"position": F.lit(1)}, F.sum, operator.add
    )


def with_running_totals(
    rows: DataFrame,
    group: str,
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running ``agg_func`` of each of ``values`` within ``group`` to rows from :func:`with_row_numbers`.

    ``group`` must not be null. Totals are computed within each range partition, without shuffling the rows. Only a
    partition's first and last groups can span a boundary, so the carry-over is at most one row per partition and is
    broadcast.
    """
    rows = rows.withColumns({**values, "_range": F.shiftright(ROW_ID, ROW_BITS)})
    partition_cols = [BUCKET_KEY, "_range"]
    running_window = (
        Window.partitionBy(*partition_cols, group)
        .orderBy(ROW_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_window = (
        Window.partitionBy(group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotal = F.struct(group, *values)
    carry_over = materialize(
        rows.groupBy(*partition_cols, group)
        .agg(*(agg_func(name).alias(name) for name in values))
        .groupBy(*partition_cols)
        .agg(F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias("edges"))
        .select("_range", F.inline("edges"))
        .select(
            group,
            "_range",
            *(agg_func(name).over(carry_window).alias(f"_{name}") for name in values),
        )
        .dropna()
    )
    local_totals = rows.withColumns(
        {name: agg_func(name).over(running_window) for name in values}
    )
    total_cols = {
        name: F.coalesce(combine(F.col(name), F.col(f"_{name}")), name)
        for name in values
    }
    return (
        local_totals.join(F.broadcast(carry_over), [group, "_range"], "left")
        .withColumns(total_cols)
        .drop(*carry_over.columns[1:])
    )
