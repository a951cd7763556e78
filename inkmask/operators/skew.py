"""Joins and rankings that stay parallel when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 4096
MAX_LOOKUP_BYTES = 32 << 20
ROWS_PER_PARTITION = 50_000
_MAX_HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a ``lookup_df`` that has few rows per key, salting the join key by ``spread_by``.

    Adaptive query execution cannot split a skewed key when the other side is aggregated on that key, so the
    salting is explicit. Each lookup row is replicated only for the salts that occur with its key, so rare keys
    do not fan out.
    """
    salted_df = rows.withColumn("_salt", _salt(spread_by))
    replicated_df = salted_df.select(on, "_salt").distinct().join(lookup_df, on)
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    spread_by: str,
    how: str = "inner",
    max_bytes: int = MAX_LOOKUP_BYTES,
) -> DataFrame:
    """Join ``rows`` with a materialized ``lookup_df``, choosing the join strategy from its measured size.

    A lookup of at most ``max_bytes`` is broadcast, so ``rows`` is not shuffled. A larger one uses :func:`salted_join`.
    """
    [[n_bytes]] = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).collect()
    if (n_bytes or 0) <= max_bytes:
        return rows.join(F.broadcast(lookup_df), on, how)
    return salted_join(rows, lookup_df.hint("merge"), on, spread_by, how)


def split_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    spread_by: str,
    how: str = "inner",
    rows_per_part: int = ROWS_PER_PARTITION,
    counted_in: str | None = None,
) -> DataFrame:
    """Like :func:`salted_join`, for materialized ``rows`` and a ``lookup_df`` that is too large to shuffle twice.

    Rows are counted per key first, and only hot keys are salted, into partitions of about ``rows_per_part`` rows. The
    partition size is increased if needed to keep the broadcast list of hot keys bounded. If the counts show that no key
    exceeds one partition, this falls back to a plain join.

    Args:
        counted_in: a column of ``lookup_df`` with the precomputed number of ``rows`` per key, or an upper bound on it,
            so that ``rows`` is scanned only once. The lookup must be materialized and have one row per key. Keys
            missing from the lookup are not salted.
    """
    if counted_in:
        counts_df = lookup_df.select(on, F.col(counted_in).alias("count"))
        [[n_rows, max_rows_per_key]] = (
            counts_df.agg(F.sum("count"), F.max("count")).fillna(0).collect()
        )
    else:
        counts_df = rows.groupBy(on).count()
        n_rows = max_rows_per_key = rows.count()
    partition_size = max(rows_per_part, n_rows // _MAX_HOT_KEYS)
    if max_rows_per_key <= partition_size:
        return rows.join(lookup_df, on, how)
    hot_keys_df = F.broadcast(
        counts_df.where(F.col("count") > partition_size).select(
            on, F.ceil(F.col("count") / partition_size).alias("_parts")
        )
    )
    n_salts = F.coalesce("_parts", F.lit(1))
    salt = F.when(F.isnull(on), _salt(spread_by)).otherwise(
        F.pmod(F.xxhash64(spread_by), n_salts)
    )
    salted_df = rows.join(hot_keys_df, on, "left").withColumn("_parts", salt)
    replicated_df = lookup_df.join(hot_keys_df, on, "left").withColumn(
        "_parts", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [on, "_parts"], how).drop(
        "_parts"
    )


def top_k_per_group(
    rows: DataFrame, group_col: str, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so each task emits at most ``k`` rows per
    group and a skewed group is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def _salt(col_name: str) -> Column:
    return F.pmod(F.xxhash64(col_name), F.lit(NUM_SALTS))
