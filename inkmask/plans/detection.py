"""Jobs that run each detector on the emails and return one row per span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.matching import find_spans
from inkmask.functions.overlaps import resolve_overlaps
from inkmask.labels import ENTITY_LABELS
from inkmask.operators import detection
from inkmask.operators.inference import ModelRecognizer
from inkmask.operators.lexicon import BROADCAST_LIMIT_BYTES
from inkmask.operators.phrase_table import PhraseTable
from inkmask.operators.rows import explode_structs, with_column_evaluated_once
from inkmask.operators.rules import validate_rules, usable_rules
from inkmask.plans import cue_models
from inkmask.plans.common import (
    load_archive_lexicon,
    load_archive_models,
    load_directory_lexicon,
)
from inkmask.sources.archive import read_repartitioned, read_table


def detect_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone numbers in supported formats, with their offsets."""
    return detection.detect_phones(read_repartitioned(spark, data_dir), "mail_id")


def detect_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates in supported numeric or month-name formats, with their offsets."""
    return detection.detect_dates(read_repartitioned(spark, data_dir), "mail_id")


def detect_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-overlapping matches of user-defined patterns. Invalid patterns are logged and skipped."""
    rules = usable_rules(read_table(spark, data_dir, "pattern_rules"))
    matches = detection.detect_rules(
        read_repartitioned(spark, data_dir), "mail_id", rules
    )
    return matches.select(
        "mail_id", "start_char", "end_char", "rule_id", "label", "surface"
    )


def tag_date_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weekdays, relative dates such as "next week", and standalone years."""
    return detection.tag_date_phrases(read_repartitioned(spark, data_dir), "mail_id")


def tag_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag complete person names that match the lexicon."""
    return detection.tag_persons(
        read_repartitioned(spark, data_dir),
        "mail_id",
        load_archive_lexicon(spark, data_dir),
    )


def tag_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag towns, regions and buildings that match the lexicon."""
    return detection.tag_places(
        read_repartitioned(spark, data_dir),
        "mail_id",
        load_archive_lexicon(spark, data_dir),
    )


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a begin or inside tag to each token of a known person or place name, ignoring case."""
    return detection.tag_tokens(
        read_repartitioned(spark, data_dir),
        "mail_id",
        load_archive_lexicon(spark, data_dir),
    )


def tag_directory_terms(
    spark: SparkSession, data_dir: str, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Tag contacts, street addresses and places from the lexicon or the directory, which can be any size."""
    lexicon = load_directory_lexicon(spark, data_dir, broadcast_limit)
    return detection.tag_terms(
        read_repartitioned(spark, data_dir), "mail_id", lexicon, ENTITY_LABELS
    )


def name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequences of capitalised words that might be names."""
    return detection.name_candidates(read_repartitioned(spark, data_dir), "mail_id")


def confirm_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensitive lexicon terms within each name candidate."""
    recognizer = load_archive_lexicon(spark, data_dir).name_recognizer()
    return detection.confirm_candidates(
        name_candidates(spark, data_dir), "mail_id", recognizer
    )


def confirm_candidates_with_model(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Return the sensitive entities that the pretrained model finds in each name candidate, without context.

    Inference runs once per distinct candidate. With ``cache_path``, later runs infer only on new candidates.
    """
    entity_model, _ = load_archive_models(spark, data_dir)
    phrase_table = PhraseTable(
        entity_model.entity_recognizer(), cache_path, entity_model.version
    )
    return detection.confirm_candidates(
        name_candidates(spark, data_dir), "mail_id", phrase_table
    )


def apply_recognizer(
    spark: SparkSession, data_dir: str, model: ModelRecognizer = cue_models.TITLED_NAMES
) -> DataFrame:
    """Run the given entity or token model on each email and return its predictions."""
    return detection.apply_recognizer(
        read_repartitioned(spark, data_dir), "mail_id", model
    )


def apply_recognizer_in_windows(
    spark: SparkSession,
    data_dir: str,
    model: ModelRecognizer = cue_models.SHORT_INPUT_TAGGER,
) -> DataFrame:
    """Tag full emails with a length-limited model, without dropping or duplicating tags at window boundaries."""
    if model.max_words is None:
        raise ValueError("The model must state how many words it accepts.")
    return apply_recognizer(spark, data_dir, model)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run user-defined rules to find those that are invalid, never match or always lose overlap resolution.

    Returns each rule's status and its counts of matches, matching emails and matches kept after overlap resolution.
    """
    rules_table = read_table(spark, data_dir, "pattern_rules")
    validation_results = validate_rules(rules_table)
    valid_rules = [rule for rule, status, _ in validation_results if status == "ok"]
    mails = with_column_evaluated_once(
        read_repartitioned(spark, data_dir),
        "matches",
        find_spans("text", valid_rules, with_rule_id=True),
    )
    mails = with_column_evaluated_once(mails, "kept", resolve_overlaps("matches"))
    counts_per_rule = F.transform(
        F.array_distinct("matches.rule_id"),
        lambda rule_id: F.struct(
            rule_id.alias("rule_id"),
            F.size(
                F.filter("matches", lambda match: match["rule_id"] == rule_id)
            ).alias("n_matches"),
            F.size(F.filter("kept", lambda match: match["rule_id"] == rule_id)).alias(
                "n_kept"
            ),
        ),
    )
    hit_counts = (
        explode_structs(mails, counts_per_rule)
        .groupBy("rule_id")
        .agg(
            F.sum("n_matches").alias("n_matches"),
            F.count("*").alias("n_mails"),
            F.sum("n_kept").alias("n_kept"),
        )
    )
    status_by_rule_id = F.map_from_arrays(
        F.lit([rule.rule_id for rule, _, _ in validation_results]).cast(
            "ARRAY<BIGINT>"
        ),
        F.lit([status for _, status, _ in validation_results]).cast("ARRAY<STRING>"),
    )
    rules_with_status = rules_table.select(
        "rule_id", "label", status_by_rule_id[F.col("rule_id")].alias("status")
    )
    return rules_with_status.join(hit_counts, "rule_id", "left").fillna(0)
