"""Jobs that compute detection and masking statistics, per email and across the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.masking import count_masked, value_occurrence_stats
from inkmask.functions.reports import (
    label_counts,
    label_offsets,
    output_path,
    format_statistics_block,
)
from inkmask.operators.rows import explode_structs
from inkmask.operators.skew import top_k_per_group
from inkmask.plans.common import (
    OUTPUT_FOLDER,
    build_archive_redactor,
    resolve_output_location,
)
from inkmask.sources import outputs
from inkmask.sources.archive import read_repartitioned
from inkmask.sources.scratch import materialize


def entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and offsets of first-pass entities per email and label."""
    annotated = build_archive_redactor(spark, data_dir).find_entities(
        read_repartitioned(spark, data_dir)
    )
    return explode_structs(annotated, label_offsets("entities"), "mail_id")


def token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens masked by the second pass per email and tag."""
    return explode_structs(
        _redact_counted_passes(spark, data_dir), label_counts("tokens"), "mail_id"
    )


def stats_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each email's statistics block as text, overwriting previous output, and return the blocks."""
    blocks = materialize(_build_statistics_blocks(spark, data_dir))
    outputs.write_stats(blocks, resolve_output_location(spark, output))
    return blocks


def write_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each email's statistics block as text and return one row per written ``line``."""
    return outputs.write_stats(
        _build_statistics_blocks(spark, data_dir),
        resolve_output_location(spark, output),
    ).toDF("line")


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections and affected emails by mailbox and label, with subtotals for each and a grand total."""
    counts = F.concat(label_counts("entities"), label_counts("tokens"))
    # Labels are unique within an email and only one is flagged as first, which avoids a distinct count of emails.
    flagged_counts = F.transform(
        counts, lambda label_count, index: label_count.withField("is_first", index == 0)
    )
    mailbox_label_counts = (
        explode_structs(
            _redact_counted_passes(spark, data_dir), flagged_counts, "mailbox"
        )
        .groupBy("mailbox", "label")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("with_label"),
            F.count_if("is_first").alias("with_any"),
        )
    )
    # cube() emits no grand total for empty input, so add a row of zeros.
    zero_row = spark.sql("SELECT NULL, NULL, 0, 0, 0")
    grouping_levels = F.lit(["mailbox_label", "mailbox", "label", "all"])
    totals = (
        mailbox_label_counts.union(zero_row)
        .cube("mailbox", "label")
        .agg(
            grouping_levels[F.grouping_id()].alias("level"),
            F.sum("n").alias("n"),
            F.when(F.grouping("label") == 0, F.sum("with_label"))
            .otherwise(F.sum("with_any"))
            .alias("n_mails"),
        )
    )
    return totals.where("n > 0 OR level = 'all'").select(
        "level", "mailbox", "label", "n", "n_mails"
    )


def masked_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of characters masked per mailbox and month, and the number masked by each pass."""
    redactor = build_archive_redactor(spark, data_dir)
    mails = read_repartitioned(spark, data_dir).select(
        "mailbox",
        F.date_format(F.to_date("received_at"), "yyyy-MM").alias("month"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        F.col("text").alias("redacted"),
        count_masked("text").alias("blocks_0"),
    )
    passes = (redactor.redact_entities, redactor.redact_tokens, redactor.redact_names)
    for pass_num, run_pass in enumerate(passes, 1):
        mails = run_pass(mails, text="redacted").withColumn(
            f"blocks_{pass_num}", count_masked("redacted")
        )
    return mails.groupBy("mailbox", "month").agg(
        F.count("*").alias("n_mails"),
        F.sum("n_chars").alias("n_chars"),
        *(
            F.expr(
                f"sum(blocks_{pass_num} - blocks_{pass_num - 1}) AS n_pass{pass_num}"
            )
            for pass_num in (1, 2, 3)
        ),
        F.expr("try_divide(sum(blocks_3 - blocks_0), sum(n_chars)) AS masked_share"),
    )


def top_masked_values(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` masked values per label by email count, to help identify high-impact false positives."""
    annotated = build_archive_redactor(spark, data_dir).find_entities(
        read_repartitioned(spark, data_dir)
    )
    value_counts = (
        explode_structs(annotated, "entities", "mail_id")
        .groupBy("label", "surface")
        .agg(F.count_distinct("mail_id").alias("n_mails"), F.count("*").alias("n"))
    )
    top_values = top_k_per_group(
        value_counts,
        "label",
        [F.desc("n_mails"), F.desc("n"), F.asc("surface")],
        k,
        "value_rank",
    )
    return top_values.select("label", "value_rank", "surface", "n_mails", "n")


def collateral_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values with more occurrences than detections, where masking by value also redacts other text."""
    annotated = build_archive_redactor(spark, data_dir).find_entities(
        read_repartitioned(spark, data_dir)
    )
    sum_exprs = (
        F.sum(col_name).alias(col_name)
        for col_name in ("n_detected", "n_occurrences", "n_inside_word")
    )
    return (
        explode_structs(annotated, value_occurrence_stats("text", "entities.surface"))
        .groupBy("surface")
        .agg(F.count("*").alias("n_mails"), *sum_exprs)
        .where("n_occurrences > n_detected")
    )


def _redact_counted_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails with ``entities`` and ``tokens``. The third pass contributes no counts, so it is skipped."""
    redactor = build_archive_redactor(spark, data_dir)
    after_first_pass = redactor.redact_entities(read_repartitioned(spark, data_dir))
    return redactor.find_tokens(after_first_pass, text="redacted")


def _build_statistics_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    out_path = output_path("path", F.lit(OUTPUT_FOLDER))
    return _redact_counted_passes(spark, data_dir).select(
        "mail_id",
        out_path.alias("out_path"),
        format_statistics_block(out_path).alias("report"),
    )
