"""Jobs that validate and compare external model predictions and use them for masking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions import masking, matching, overlaps, spans
from inkmask.functions.patterns import FORMAT_RULES
from inkmask.functions.responses import parse_response
from inkmask.labels import ENTITY_LABELS, PERSON, TOKEN_LABELS
from inkmask.operators import stored_spans
from inkmask.operators.detection import apply_recognizer
from inkmask.operators.intervals import count_overlaps, count_overlaps_by_kind
from inkmask.operators.pages import with_pages
from inkmask.operators.policies import with_policy
from inkmask.operators.rows import explode_structs, with_column_evaluated_once
from inkmask.operators.skew import salted_join
from inkmask.operators.stored_spans import RANGE_COLUMNS
from inkmask.operators.tag_merging import merge_tags
from inkmask.plans.common import (
    load_archive_models,
    resolve_output_location,
    overwrite_table,
)
from inkmask.sources.archive import read_repartitioned, read_table
from inkmask.sources.outputs import Output, replace_outputs
from inkmask.sources.scratch import materialize

PREVIEW_CONTEXT = 20


def resolve_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine phone and date matches with entity model spans into disjoint spans; rules take precedence."""
    return explode_structs(
        _resolve_rule_and_model_spans(spark, data_dir), "kept", "mail_id"
    )


def hidden_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensitive model spans left unmasked because an overlapping non-sensitive span takes precedence."""
    non_sensitive_spans = F.filter(
        "kept", lambda span: ~span["label"].isin(*ENTITY_LABELS)
    )
    # Kept spans are disjoint, so any sensitive span that overlaps a kept non-sensitive span was dropped.
    conflicts = overlaps.with_overlapping(
        spans.filter_spans_by_label("ranges", ENTITY_LABELS), non_sensitive_spans
    )
    conflict_rows = explode_structs(
        _resolve_rule_and_model_spans(spark, data_dir), conflicts, "mail_id"
    )
    return conflict_rows.withColumn("winner", F.explode("others")).select(
        "mail_id",
        "span.*",
        F.col("winner.start_char").alias("by_start"),
        F.col("winner.end_char").alias("by_end"),
        F.col("winner.label").alias("by_label"),
    )


def _resolve_rule_and_model_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails with the model's ``ranges`` and the resolved ``kept`` spans, which include their origin."""

    def with_origin(span_array: Column, origin: str) -> Column:
        return F.transform(
            span_array, lambda span: span.withField("origin", F.lit(origin))
        )

    predictions = {"ranges": read_repartitioned(spark, data_dir, "model_entities")}
    mails = stored_spans.with_stored_ranges(
        read_repartitioned(spark, data_dir), predictions, "mail_id"
    )
    rule_spans = with_origin(matching.find_spans("text", FORMAT_RULES), "rule")
    model_spans = with_origin(spans.with_surfaces("text", "ranges"), "model")
    return with_column_evaluated_once(
        mails, "kept", overlaps.resolve_overlaps(rule_spans, model_spans)
    )


def select_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored entities and token tags to the labels selected by their mailbox's policy."""
    entities = read_table(spark, data_dir, "model_entities").withColumn(
        "origin", F.lit("entity")
    )
    tags = read_table(spark, data_dir, "token_tags").withColumn(
        "origin", F.lit("token")
    )
    policies = read_table(spark, data_dir, "mailbox_policies")
    return (
        with_policy(entities.unionByName(tags, allowMissingColumns=True), policies)
        .where(F.array_contains("labels", F.col("label")))
        .select("mail_id", "origin", *RANGE_COLUMNS)
    )


def mask_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each predicted person span in its surrounding context, with only that range masked."""
    persons = read_repartitioned(spark, data_dir, "model_entities").where(
        F.col("label") == PERSON
    )
    ranges = with_pages(
        stored_spans.distinct_ranges(persons, "mail_id"),
        read_repartitioned(spark, data_dir),
        "mail_id",
    )
    start = F.expr("start_char - page_start")
    end = F.expr("least(end_char, text_length) - page_start")
    excerpt_start = F.greatest(start - PREVIEW_CONTEXT, F.lit(0))
    excerpt = F.substring(
        "page", excerpt_start + 1, end + PREVIEW_CONTEXT - excerpt_start
    )
    preview = masking.mask_range(
        excerpt, start - excerpt_start, end - excerpt_start
    ).alias("preview")
    return ranges.where("start_char < text_length").select(
        "mail_id", "start_char", "end_char", preview
    )


def mask_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask exactly the ranges that the token tagger labelled as persons or places in each email."""
    tags = read_repartitioned(spark, data_dir, "token_tags").where(
        F.col("label").isin(*TOKEN_LABELS)
    )
    mails = stored_spans.with_covered_ranges(
        read_repartitioned(spark, data_dir), tags, "mail_id", "ranges"
    )
    redacted = mails.withColumn("redacted", masking.mask_spans("text", "ranges"))
    return redacted.select(
        "mail_id",
        "redacted",
        masking.count_changed("text", "redacted").alias("n_masked"),
    )


def mask_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each email, mask all occurrences of the sensitive strings that the model reported for it."""
    mails = _with_reported_values(spark, data_dir)
    return mails.select(
        "mail_id", masking.mask_values("text", "values").alias("redacted"), "n_values"
    )


def mask_values_longest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask as in :func:`mask_values` but longest string first, and count the additional characters masked."""
    mails = _with_reported_values(spark, data_dir).select(
        "mail_id",
        masking.mask_values("text", "values", longest_first=True).alias("redacted"),
        masking.mask_values("text", "values").alias("in_text_order"),
    )
    n_gained = masking.count_masked_only_in("redacted", "in_text_order")
    return mails.select("mail_id", "redacted", n_gained.alias("n_gained"))


def _with_reported_values(spark: SparkSession, data_dir: str) -> DataFrame:
    sensitive_entities = read_table(spark, data_dir, "model_entities").where(
        F.col("label").isin(*ENTITY_LABELS)
    )
    return stored_spans.with_stored_values(
        read_repartitioned(spark, data_dir), sensitive_entities, "mail_id"
    )


def merge_token_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tagger's subword tags into complete entities, tolerating malformed sequences."""
    return merge_tags(read_repartitioned(spark, data_dir, "token_tags"), "mail_id")


def validate_model_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each stored entity against its email before it is used for masking.

    Valid entities are written to the ``entities`` table under ``output``, and invalid ones to ``quarantine``.
    """
    output = resolve_output_location(spark, output)
    entities = read_repartitioned(spark, data_dir, "model_entities")
    mails = read_repartitioned(spark, data_dir)
    validation_results = materialize(
        stored_spans.validate_entities(entities, mails, "mail_id")
    )
    valid_entities, invalid_entities = replace_outputs(
        Output(validation_results.where("status = 'ok'"), f"{output}/entities"),
        Output(validation_results.where("status != 'ok'"), f"{output}/quarantine"),
    )
    return valid_entities.union(invalid_entities)


def store_model_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store both pretrained models' predictions on the original emails so that downstream jobs can skip inference.

    Entities are written to the ``entities`` table under ``output``, and subword tags, with their ``piece`` and
    ``score``, to ``tags``. Both tables are replaced together. Returns their union, distinguished by ``model``.
    """
    output, (entity_model, token_model) = resolve_output_location(
        spark, output
    ), load_archive_models(spark, data_dir)
    mails = read_repartitioned(spark, data_dir)
    # Predictions are larger than the emails, so reading the emails twice is cheaper than writing predictions twice.
    entities, tags = replace_outputs(
        Output(
            apply_recognizer(mails, "mail_id", entity_model.entity_recognizer()),
            f"{output}/entities",
        ),
        Output(
            apply_recognizer(mails, "mail_id", token_model.scored_token_recognizer()),
            f"{output}/tags",
        ),
    )
    predictions = entities.withColumn("model", F.lit("entity")).unionByName(
        tags.withColumn("model", F.lit("token")), allowMissingColumns=True
    )
    return predictions.select(
        "mail_id", "model", *RANGE_COLUMNS, "surface", "piece", "score"
    )


def normalize_model_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw entity and token model responses into a single table of spans.

    Invalid responses are written to the ``quarantine`` table under ``output``.
    """
    trials = with_column_evaluated_once(
        read_repartitioned(spark, data_dir, "model_trials"),
        "parsed",
        parse_response("response"),
    )
    invalid_response = F.when(F.isnull("parsed.shape"), F.col("response")).alias(
        "response"
    )
    parsed = materialize(
        trials.select("trial_id", "mail_id", "model", invalid_response, "parsed.*")
    )
    overwrite_table(
        parsed.where("shape IS NULL").drop("shape", "items"),
        f"{resolve_output_location(spark, output)}/quarantine",
    )
    items = parsed.select("trial_id", "mail_id", "model", "shape", F.inline("items"))
    return items.select(
        "trial_id", "item_no", "mail_id", "model", "shape", *RANGE_COLUMNS
    )


def model_agreement(
    spark: SparkSession, data_dir: str, n_top_labels: int = 16
) -> DataFrame:
    """Cross-tabulate the entity model's labels against the token tagger's labels for overlapping spans.

    A span found by only one model is counted against a null label. Span pairs are never materialized: one sweep over
    each email keeps a running count for each of the tagger's ``n_top_labels`` most frequent labels. A second sweep
    counts any remaining labels, so ``n_top_labels`` does not affect the result.
    """
    entities, tags = (
        materialize(
            stored_spans.distinct_ranges(
                read_repartitioned(spark, data_dir, table), "mail_id"
            )
        )
        for table in ("model_entities", "token_tags")
    )
    frequent_labels = [
        label
        for label, _ in tags.groupBy("label")
        .count()
        .orderBy(F.desc("count"))
        .take(n_top_labels + 1)
    ]
    top_labels, tags = frequent_labels[:n_top_labels], tags.withColumnRenamed(
        "label", "token_label"
    )
    entities = entities.withColumnRenamed("label", "entity_label")

    is_entity = F.isnotnull("entity_label")
    n_overlaps = F.col("n_overlaps")
    kind_predicates = [
        is_entity,
        ~is_entity,
        *(F.col("token_label") == label for label in top_labels),
    ]
    spans_with_counts = count_overlaps_by_kind(
        entities.unionByName(tags, allowMissingColumns=True),
        ["mail_id"],
        kind_predicates,
    )
    is_unmatched = n_overlaps[is_entity.cast("int")] == 0
    label_counts = [(F.col("token_label"), is_unmatched.cast("long"))]
    label_counts += [
        (F.lit(label), F.when(is_entity, n_overlaps[index]))
        for index, label in enumerate(top_labels, 2)
    ]
    count_structs = F.array(
        *(
            F.struct(label.alias("token_label"), count.alias("n_overlaps"))
            for label, count in label_counts
        )
    )
    overlap_counts = spans_with_counts.select(
        "mail_id", "entity_label", F.inline(count_structs)
    )
    if top_labels != frequent_labels:
        overlap_counts = overlap_counts.union(
            _count_overlaps_per_label(
                entities, tags.where(~F.col("token_label").isin(top_labels))
            )
        )
    return (
        overlap_counts.where("n_overlaps > 0")
        .groupBy("entity_label", "token_label")
        .agg(
            F.sum("n_overlaps").alias("n_pairs"),
            F.count_distinct("mail_id").alias("n_mails"),
        )
    )


def _count_overlaps_per_label(entities: DataFrame, tags: DataFrame) -> DataFrame:
    """Count the tags overlapping each entity, returning one row per entity and token label in its email."""
    labels_per_mail = tags.groupBy("mail_id").agg(
        F.collect_set("token_label").alias("token_label")
    )
    entity_label_pairs = salted_join(
        entities, labels_per_mail, "mail_id", "start_char"
    ).withColumn("token_label", F.explode("token_label"))
    overlap_counts = count_overlaps(
        entity_label_pairs, tags, ["mail_id", "token_label"]
    )
    return overlap_counts.select("mail_id", "entity_label", "token_label", "n_overlaps")
