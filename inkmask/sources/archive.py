"""Schemas and readers for the email archive: one Parquet file or directory per table, under one data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from inkmask.session import with_small_batches

_FLAG_COLUMNS_DDL = (
    "mask_names BOOLEAN, mask_dates BOOLEAN, mask_phones BOOLEAN, mask_address BOOLEAN"
)
_RANGE_COLUMNS_DDL = "start_char INT, end_char INT, label STRING"

# Timestamps are UTC and stored as TIMESTAMP_NTZ, so results do not depend on the session time zone.
SCHEMAS = {
    "emails": "mail_id BIGINT, mailbox STRING, path STRING, received_at TIMESTAMP_NTZ, text STRING",
    "mail_files": "path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "mail_feed": (
        "delivery_id BIGINT, mail_id BIGINT, mailbox STRING, "
        "changed_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, text STRING"
    ),
    "model_entities": f"mail_id BIGINT, mailbox STRING, {_RANGE_COLUMNS_DDL}, surface STRING, tagged_at TIMESTAMP_NTZ",
    "token_tags": f"mail_id BIGINT, mailbox STRING, {_RANGE_COLUMNS_DDL}, piece STRING, score DOUBLE",
    "gold_labels": f"mail_id BIGINT, fold STRING, spans ARRAY<STRUCT<{_RANGE_COLUMNS_DDL}>>",
    "model_trials": "trial_id BIGINT, mail_id BIGINT, model STRING, response STRING",
    "legacy_outputs": (
        "release_id BIGINT, mail_id BIGINT, mailbox STRING, "
        "released_at TIMESTAMP_NTZ, text STRING, report STRING"
    ),
    "lexicon": "term STRING, label STRING, tier INT, added_on DATE",
    "directory_terms": "term STRING, label STRING, tier INT",
    "model_files": "path STRING, content BINARY",
    "pattern_rules": "rule_id BIGINT, label STRING, pattern STRING",
    "mailbox_policies": f"mailbox STRING, {_FLAG_COLUMNS_DDL}, extra_labels ARRAY<STRING>",
    "run_requests": f"run_id BIGINT, input_glob STRING, {_FLAG_COLUMNS_DDL}, output_dir STRING, stats_path STRING",
    "documents": "doc_id BIGINT, text STRING",
}

# A single email may account for a large share of these tables, so partitioning by mail_id alone would cause skew.
_REPARTITION_KEYS = dict.fromkeys(
    ("model_entities", "token_tags"), ("mail_id", "start_char")
)

# Sort key for deliveries of the same email: the one with the highest values is the latest version.
VERSION_ORDER = ("changed_at", "delivery_id")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archive table with its declared schema, using small Arrow batches for Python workers."""
    return (
        with_small_batches(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str = "emails"
) -> DataFrame:
    """Read a table for a job with a high per-row cost, using :func:`read_table` and :func:`repartition_if_small`."""
    return repartition_if_small(
        read_table(spark, data_dir, table_name), _REPARTITION_KEYS.get(table_name, ())
    )


def repartition_if_small(
    df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Repartition a file scan that is too small to use every core. Larger scans are returned unchanged.

    Rows are hash-partitioned on ``partition_cols`` (the first column by default), so a downstream join or
    aggregation on those columns avoids a second shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism, *(partition_cols or df.columns[:1]))
    return df
