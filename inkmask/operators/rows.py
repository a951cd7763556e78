"""Helpers for adding expensive columns and exploding arrays, evaluating each expression only once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.functions.binding import ColumnLike


def with_column_evaluated_once(
    df: DataFrame, col_name: str, expr: ColumnLike
) -> DataFrame:
    """Like ``withColumn``, but prevent an expensive expression from being evaluated more than once.

    The optimizer inlines a column's expression into every downstream filter on it. A generator blocks that
    inlining while still allowing predicate pushdown on the other columns.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def explode_structs(
    df: DataFrame, array_col: ColumnLike, *keep_cols: ColumnLike
) -> DataFrame:
    """Explode an array of structs into one row per element, with ``keep_cols`` followed by the struct's fields.

    Uses ``explode_outer`` because ``explode`` makes the optimizer add a non-empty filter that re-evaluates the array.
    """
    exploded_df = df.select(*keep_cols, F.explode_outer(array_col).alias("_element"))
    return exploded_df.where(F.col("_element").isNotNull()).select(
        *exploded_df.columns[:-1], "_element.*"
    )
