"""Jobs that compute fast approximate statistics from fixed-size sketches or a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.masking import count_masked
from inkmask.functions.spans import label_array
from inkmask.labels import CATEGORY_LABELS, ENTITY_LABELS
from inkmask.plans.common import build_archive_redactor
from inkmask.sources.archive import read_repartitioned, read_table

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14

# A frequent-items sketch of this size has a count error below 1/4,000 of the row count.
_MAX_TRACKED_VALUES = 10_000
_NUM_MERGE_TASKS = 512

# The rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1_000


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensitive values per label, for each mailbox and overall.

    The input is scanned once; the totals come from merging the per-mailbox sketches.
    """
    sketches = (
        _read_sensitive_values(spark, data_dir)
        .groupBy("label", "mailbox")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("surface", _HLL_BITS).alias("sketch"),
        )
    )
    estimates = sketches.groupingSets(
        [["label", "mailbox"], ["label"]], "label", "mailbox"
    ).agg(
        F.when(F.grouping("mailbox") == 0, "mailbox").otherwise("all").alias("level"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_values"),
    )
    return estimates.select("level", "mailbox", "label", "n_rows", "approx_values")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that make up at least 0.1% of the model's sensitive entities, with approximate counts.

    The threshold is midway between 0.1% and 0.05%. Given the sketch's error bound, every value
    above 0.1% is included and every value below 0.05% is excluded.
    """
    # Merge the per-task sketches in two stages so that no single task has to read them all.
    partial_sketches = (
        _read_sensitive_values(spark, data_dir)
        .select("surface", (F.spark_partition_id() % _NUM_MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                f"approx_top_k_accumulate(surface, {_MAX_TRACKED_VALUES}) AS sketch"
            ),
        )
    )
    # Group by a constant to handle empty input, since combining zero sketches raises an error.
    top_k = (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}) AS sketch"),
        )
        .selectExpr("n_rows", "approx_top_k_estimate(sketch, 2000) AS top")
    )
    return (
        top_k.select("n_rows", F.inline("top"))
        .where("count * 4000 >= n_rows * 3")
        .selectExpr("item AS surface", "count AS approx_n")
    )


def approx_masked_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the masked fraction of released copies, per mailbox."""
    masked_fraction = count_masked("text") / F.length("text")
    return (
        read_table(spark, data_dir, "legacy_outputs")
        .where("text != ''")
        .groupBy("mailbox")
        .agg(
            F.count("*").alias("n_releases"),
            F.percentile_approx(
                masked_fraction, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("q"),
        )
        .selectExpr(
            "mailbox", "n_releases", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def estimate_leak_rate(
    spark: SparkSession, data_dir: str, sample_size: int = 1_000
) -> DataFrame:
    """Estimate the fraction of released copies that still leak each category, as a cheap check before an audit.

    Samples the releases with the lowest ID hashes, which is uniform and deterministic.
    """
    population = read_table(spark, data_dir, "legacy_outputs").where("text IS NOT NULL")
    n_releases = population.count()
    # Pre-filter to a small multiple of the sample size so the final sort doesn't get a full top-N from every task.
    normalized_hash = F.shiftrightunsigned(F.xxhash64("release_id"), 1) / 2.0**63
    candidates = population.where(
        normalized_hash * n_releases <= 2 * sample_size + 1_000
    )
    sampled_ids = (
        candidates.orderBy(normalized_hash, "release_id")
        .limit(sample_size)
        .select("release_id")
    )
    sample = read_repartitioned(spark, data_dir, "legacy_outputs").join(
        sampled_ids, "release_id", "left_semi"
    )

    n_sampled = F.count("*")
    rates = (
        F.struct(
            F.lit(category).alias("category"),
            F.lit(n_releases).cast("bigint").alias("n_releases"),
            n_sampled.alias("n_sampled"),
            F.avg(
                F.arrays_overlap("entities.label", label_array(labels)).cast("int")
            ).alias("leak_rate"),
        )
        for category, labels in CATEGORY_LABELS.items()
    )
    sample_with_entities = build_archive_redactor(spark, data_dir).find_entities(sample)
    return sample_with_entities.agg(F.array(*rates).alias("rates")).select(
        F.inline("rates")
    )


def _read_sensitive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    entities = read_table(spark, data_dir, "model_entities")
    return entities.where(
        F.col("label").isin(*ENTITY_LABELS) & (F.col("surface") != "")
    )
