"""Jobs that audit previously released copies and report what redaction leaves exposed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.headers import parse_header_fields
from inkmask.functions.masking import (
    MASK,
    count_changed,
    count_masked_only_in,
    first_altered_position,
    find_masked_spans,
)
from inkmask.functions.matching import find_surfaces
from inkmask.functions.patterns import DATE
from inkmask.functions.reports import parse_statistics_block
from inkmask.functions.spans import with_surfaces
from inkmask.operators.detection import detect_rules
from inkmask.operators.rows import explode_structs
from inkmask.operators.rules import usable_rules
from inkmask.operators.skew import split_join, top_k_per_group
from inkmask.plans.common import build_archive_redactor
from inkmask.sources.archive import read_repartitioned, read_table


def audit_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names, dates, phone numbers and places left unmasked in released copies."""
    return explode_structs(
        _with_leaks(spark, data_dir), "entities", "release_id", "mail_id"
    )


def review_queue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` released copies per mailbox with the most leaked sensitive values, ranked for review."""
    leak_counts = (
        _with_leaks(spark, data_dir)
        .where(F.size("entities") > 0)
        .select(
            "release_id",
            "mailbox",
            F.size(F.array_distinct("entities.surface"))
            .cast("bigint")
            .alias("n_values"),
            F.size("entities").cast("bigint").alias("n_leaks"),
        )
    )
    severity_order = [F.desc("n_values"), F.desc("n_leaks"), F.asc("release_id")]
    queue = top_k_per_group(leak_counts, "mailbox", severity_order, k, "queue_rank")
    return queue.select("release_id", "mailbox", "queue_rank", "n_values", "n_leaks")


def verify_output_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each released copy differs from its original only by masking, and report the reason if not."""
    originals = _read_originals(spark, data_dir).withColumn("is_known", F.lit(True))
    joined = split_join(
        read_repartitioned(spark, data_dir, "legacy_outputs"),
        originals,
        "mail_id",
        "release_id",
        "left",
    )
    status = (
        F.when(F.isnull("is_known"), "no_source")
        .when(F.isnull("text") | F.isnull("original"), "null_text")
        .when(F.length("text") != F.length("original"), "wrong_length")
        .when(F.isnotnull("first_bad_char"), "altered")
        .when(F.col("text") == F.col("original"), "unmasked")
        .otherwise("ok")
    )
    compared = joined.withColumn(
        "first_bad_char", first_altered_position("original", "text")
    )
    return compared.select(
        "release_id", "mail_id", status.alias("status"), "first_bad_char"
    )


def recover_masked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover previously masked text by aligning each released copy with its original, if their lengths match."""
    releases = read_repartitioned(spark, data_dir, "legacy_outputs")
    joined = split_join(
        releases, _read_originals(spark, data_dir), "mail_id", "release_id"
    )
    aligned = joined.where(F.length("text") == F.length("original"))
    masked_spans = explode_structs(
        aligned, with_surfaces("original", find_masked_spans("text")), "release_id"
    )
    return masked_spans.select(
        "release_id", "start_char", "end_char", F.col("surface").alias("original")
    )


def compare_with_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per released copy, the positions masked by both the legacy and current redaction, and by only one.

    Each email is redacted once, regardless of how many times it was released.
    """
    releases = read_table(spark, data_dir, "legacy_outputs").select(
        "release_id", "mail_id", F.col("text").alias("old")
    )
    mails = read_repartitioned(spark, data_dir).join(
        releases.select("mail_id").distinct(), "mail_id", "left_semi"
    )
    redacted = build_archive_redactor(spark, data_dir).redact(mails)
    counts = (
        split_join(releases, redacted, "mail_id", "release_id")
        .where(F.length("old") == F.length("text"))
        .select(
            "release_id",
            "mail_id",
            count_masked_only_in("old", "text").alias("n_old"),
            count_masked_only_in("old", "redacted").alias("n_old_only"),
            count_changed("text", "redacted").alias("n_new"),
        )
    )
    n_both = F.col("n_old") - F.col("n_old_only")
    return counts.select(
        "release_id",
        "mail_id",
        n_both.alias("n_both"),
        "n_old_only",
        (F.col("n_new") - n_both).alias("n_new_only"),
    )


def header_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each header field in the released copies is masked or exposes a date or email address."""
    value = F.col("value")
    return (
        explode_structs(
            read_repartitioned(spark, data_dir, "legacy_outputs"),
            parse_header_fields("text"),
        )
        .groupBy("field")
        .agg(
            F.count("*").alias("n_fields"),
            F.count_if(value.contains(MASK)).alias("n_masked"),
            F.count_if(F.size(find_surfaces(value, DATE)) > 0).alias("n_with_date"),
            F.count_if(value.contains("@")).alias("n_with_address"),
        )
    )


def uncovered_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-defined pattern matches per label in fully redacted mail. Redaction does not ensure anonymity."""
    rules = usable_rules(read_table(spark, data_dir, "pattern_rules"))
    redacted = build_archive_redactor(spark, data_dir).redact(
        read_repartitioned(spark, data_dir)
    )
    return (
        detect_rules(redacted, "mail_id", rules, "redacted", keep=["mailbox"])
        .groupBy("label")
        .agg(
            F.count("*").alias("n_spans"),
            F.count_distinct("mail_id").alias("n_mails"),
            F.count_distinct("surface").alias("n_values"),
            F.count_distinct("mailbox").alias("n_mailboxes"),
        )
    )


def parse_stats_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statistics blocks of earlier releases into one row per count line."""
    return explode_structs(
        read_repartitioned(spark, data_dir, "legacy_outputs"),
        parse_statistics_block("report"),
        "release_id",
    )


def _with_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    releases = read_repartitioned(spark, data_dir, "legacy_outputs")
    return build_archive_redactor(spark, data_dir).find_entities(releases)


def _read_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emails").select(
        "mail_id", F.col("text").alias("original")
    )
