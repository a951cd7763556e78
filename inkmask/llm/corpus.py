"""Shared helpers for reading a corpus and applying the operators' filtering decisions to it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from inkmask.operators.bloom import BloomFilter
from inkmask.sources.archive import repartition_if_small
from inkmask.sources.scratch import materialize

_MAX_TASKS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def sanitize_text(text: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(
    docs: DataFrame, key: str, text: str, *extra_cols: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``, to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col(key).cast("long").alias("doc_id"),
        sanitize_text(text).alias("text"),
        *extra_cols,
    )


def row_fingerprint(key: str, text: str) -> Column:
    """Return a string fingerprint that distinguishes rows with null or duplicate keys, provided their texts differ."""
    return F.concat_ws(":", F.col(key), F.xxhash64(text))


def keep_rows(docs: DataFrame, decisions: DataFrame, key: str, text: str) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which holds each row's :func:`row_fingerprint` (``handle``) and ``kept`` flag.

    Rows with the same key and text are deduplicated. Ties are broken by the other columns, not by row order.
    """
    outcomes = decisions.groupBy("handle").agg(
        F.bool_or("kept").alias("stays"), F.count("*").alias("n_rows")
    )
    affected = materialize(outcomes.where("n_rows > 1 OR NOT stays"))
    candidates, unaffected = _split_by_bloom_filter(
        docs, affected.select("handle"), key, text
    )

    fingerprint_col = unique_column_name(docs, "handle")
    rank_col = unique_column_name(docs, "place")
    order_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != text
    ]
    rank = F.row_number().over(
        Window.partitionBy(fingerprint_col).orderBy(
            F.struct(*order_cols).cast("string")
        )
    )
    deduped = (
        candidates.withColumn(fingerprint_col, row_fingerprint(key, text))
        .withColumn(rank_col, rank)
        .where(F.col(rank_col) == 1)
    )
    dropped = affected.where("NOT stays").select(F.col("handle").alias(fingerprint_col))
    return unaffected.union(
        deduped.join(dropped, fingerprint_col, "left_anti").drop(
            fingerprint_col, rank_col
        )
    )


def drop_rows(
    docs: DataFrame, fingerprints: DataFrame, key: str, text: str
) -> DataFrame:
    """Drop the rows whose :func:`row_fingerprint` is in ``fingerprints``, a materialized single-column table."""
    (candidates, unaffected), fingerprint_col = _split_by_bloom_filter(
        docs, fingerprints, key, text
    ), unique_column_name(docs, "handle")
    return unaffected.union(
        candidates.join(
            fingerprints.toDF(fingerprint_col),
            row_fingerprint(key, text) == F.col(fingerprint_col),
            "left_anti",
        )
    )


def _split_by_bloom_filter(
    docs: DataFrame, fingerprints: DataFrame, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for ``fingerprints`` and definite non-matches, which need no shuffle."""
    probe = BloomFilter(fingerprints.select(F.xxhash64(fingerprints.columns[0]))).probe

    @F.arrow_udf("BOOLEAN")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe(hashes.to_numpy())] = True
        return pa.array(mask)

    is_candidate = might_contain(F.xxhash64(row_fingerprint(key, text)))
    return docs.where(is_candidate), docs.where(~is_candidate)


def group_by_partition_id(
    df: DataFrame, partition_id_col: str, n_groups: int
) -> GroupedData:
    """Group ``df`` by a zero-based INT column, giving each group its own partition, up to ``_MAX_TASKS`` partitions.

    Hash partitioning would give some tasks several groups and others none, and the task count would not scale with
    the number of groups.
    """
    return df.repartitionById(min(n_groups, _MAX_TASKS), partition_id_col).groupBy(
        partition_id_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name
