"""Jobs that evaluate redaction and models against hand-labelled emails.

Metrics count only alphanumeric characters, so unmasked spaces and punctuation are never false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.masking import count_alphanumeric, mask_spans, mask_values
from inkmask.functions.responses import parse_response
from inkmask.functions.spans import (
    Labels,
    is_valid_range,
    label_array,
    filter_spans_by_label,
    filter_valid_spans,
    with_surfaces,
)
from inkmask.labels import (
    ALL_LABELS,
    CATEGORY_LABELS,
    ENTITY_LABELS,
    TOKEN_KINDS,
    TOKEN_LABELS,
)
from inkmask.operators.intervals import with_enclosed
from inkmask.operators.rows import explode_structs, with_column_evaluated_once
from inkmask.plans.common import build_archive_redactor
from inkmask.sources.archive import read_repartitioned, read_table
from inkmask.sources.scratch import materialize

_F1_EXPR = "try_divide(2 * tp, 2 * tp + fp + fn) AS f1"


def evaluate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each of the four categories when masked in isolation."""
    categories = F.array(
        *(
            F.struct(
                F.lit(category).alias("category"), label_array(labels).alias("labels")
            )
            for category, labels in CATEGORY_LABELS.items()
        )
    )
    # First-pass detection does not depend on the labels, so run it once for all four categories.
    redactor = build_archive_redactor(spark, data_dir)
    mails_with_entities = redactor.find_entities(_read_labelled_mails(spark, data_dir))
    trials = mails_with_entities.select("*", F.inline(categories))
    redactor = redactor.selecting(F.col("labels"))
    trials = with_column_evaluated_once(
        trials, "values", filter_spans_by_label("entities", redactor.labels)["surface"]
    )
    trials = with_column_evaluated_once(
        trials, "redacted", mask_values("text", "values")
    )
    redacted = redactor.redact_names(
        redactor.redact_tokens(trials, text="redacted"), text="redacted"
    )
    confusion_counts = _compute_confusion_counts(
        _with_gold_spans(redacted, redactor.labels), "category"
    )
    return _fill_missing_groups(
        confusion_counts, "category", list(CATEGORY_LABELS)
    ).selectExpr(
        "*", "try_divide(tp, tp + fp) AS precision", "try_divide(tp, tp + fn) AS recall"
    )


def cascade_versus_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the F1 of each individual pass, the first two chained, and the full three-pass cascade."""
    redactor = build_archive_redactor(spark, data_dir)
    variants = {
        "entities": (redactor.redact_entities, "text"),
        "tokens": (redactor.redact_tokens, "text"),
        "names": (redactor.redact_names, "text"),
        "entities_tokens": (redactor.redact_tokens, "after_entities"),
        "full": (redactor.redact_names, "after_entities_tokens"),
    }
    labelled_mails = _with_gold_spans(
        _read_labelled_mails(spark, data_dir), ENTITY_LABELS
    )

    def evaluate_variants(*names: str) -> DataFrame:
        mails = labelled_mails
        for variant in names:
            run_pass, input_col = variants[variant]
            mails = run_pass(mails, text=input_col).withColumnRenamed(
                "redacted", f"after_{variant}"
            )
        outputs = F.array(
            *(
                F.struct(
                    F.lit(v).alias("variant"), F.col(f"after_{v}").alias("redacted")
                )
                for v in names
            )
        )
        return _compute_confusion_counts(
            mails.select("*", F.inline(outputs)), "variant"
        )

    # A task holds one Python worker per step of its passes, so run the non-cascade passes in separate tasks.
    confusion_counts = evaluate_variants("entities", "entities_tokens", "full").union(
        evaluate_variants("tokens", "names")
    )
    return _fill_missing_groups(confusion_counts, "variant", list(variants)).selectExpr(
        "*", _F1_EXPR
    )


def compare_recognizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate model's F1 on the same emails, using its latest response per email."""
    latest_responses = (
        read_table(spark, data_dir, "model_trials")
        .groupBy("model", "mail_id")
        .agg(F.max_by("response", "trial_id").alias("response"))
    )
    trials = _with_gold_spans(_read_labelled_mails(spark, data_dir), ALL_LABELS).join(
        latest_responses, "mail_id"
    )
    predicted_spans = filter_spans_by_label(
        parse_response("response")["items"], ALL_LABELS
    )
    redacted = with_column_evaluated_once(
        trials, "redacted", mask_spans("text", predicted_spans)
    )
    return _compute_confusion_counts(
        redacted, "model", F.count("*").alias("n_mails")
    ).selectExpr("*", _F1_EXPR)


def missed_gold_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensitive gold spans that remain wholly or partly unmasked after full redaction."""
    redacted = build_archive_redactor(spark, data_dir).redact(
        _read_labelled_mails(spark, data_dir)
    )
    mails = redacted.withColumn(
        "gold",
        filter_valid_spans("text", filter_spans_by_label("spans", ENTITY_LABELS)),
    )
    before_and_after = F.zip_with(
        with_surfaces("text", "gold"),
        with_surfaces("redacted", "gold"),
        lambda before, after: before.withField("shown", after["surface"]),
    )
    return (
        explode_structs(mails, before_and_after, "mail_id")
        .withColumns(
            {
                "n_chars": count_alphanumeric("surface"),
                "n_visible": count_alphanumeric("shown"),
            }
        )
        .where("n_visible > 0")
        .select(
            "mail_id",
            "start_char",
            "end_char",
            "label",
            "n_chars",
            "n_visible",
            "shown",
        )
    )


def token_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the token tagger's precision and lost true positives at score thresholds of 0, 10, ... 90 percent."""
    start = F.col("start_char")
    end = F.col("end_char")
    gold_labels = read_table(spark, data_dir, "gold_labels")
    tags = materialize(
        read_repartitioned(spark, data_dir, "token_tags")
        .join(gold_labels, "mail_id", "left_semi")
        .where(F.col("label").isin(*TOKEN_LABELS) & is_valid_range(start, end))
        .groupBy("mail_id", start, end, "label")
        .agg(F.coalesce(F.max("score"), F.lit(0.0)).alias("score"))
    )
    kind_by_label = F.create_map(
        *(F.lit(part) for pair in TOKEN_KINDS.items() for part in pair)
    )
    gold_spans = explode_structs(gold_labels, "spans", "mail_id").withColumn(
        "kind", kind_by_label[F.col("label")]
    )
    tags_with_kind = tags.withColumn("kind", F.substr("label", F.lit(3)))
    evaluated_tags = with_enclosed(
        tags_with_kind,
        gold_spans.where((start < end) & F.isnotnull("kind")),
        ["mail_id", "kind"],
    )
    threshold_aggs = (
        F.expr(f"""struct({percent} AS threshold_pct,
                       count_if(score >= {percent} / 100) AS n_kept,
                       count_if(enclosed AND score >= {percent} / 100) AS n_correct,
                       count_if(enclosed AND score < {percent} / 100) AS n_lost)""")
        for percent in range(0, 100, 10)
    )
    threshold_counts = evaluated_tags.agg(
        F.array(*threshold_aggs).alias("sweep")
    ).select(F.inline("sweep"))
    return threshold_counts.selectExpr(
        "*", "try_divide(n_correct, n_kept) AS precision"
    )


def _read_labelled_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    mails = read_repartitioned(spark, data_dir).where("text IS NOT NULL")
    return mails.join(read_table(spark, data_dir, "gold_labels"), "mail_id").select(
        "mail_id", "text", "spans"
    )


def _with_gold_spans(mails: DataFrame, labels: Labels) -> DataFrame:
    """Add the ``gold`` spans for ``labels`` and count alphanumeric characters, in total and outside those spans."""
    mails = with_column_evaluated_once(
        mails, "gold", filter_spans_by_label("spans", labels)
    )
    gold_masked_text = mask_spans("text", "gold")
    return mails.withColumns(
        {
            "in_text": count_alphanumeric("text"),
            "not_gold": count_alphanumeric(gold_masked_text),
        }
    )


def _compute_confusion_counts(
    mails: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute TP, FP and FN counts of ``redacted`` per group, for rows from :func:`_with_gold_spans`.

    Instead of comparing individual positions, this derives the counts from the number of alphanumeric
    characters left in the original and redacted text, with and without the gold spans masked.
    """
    unmasked_counts = {
        "not_masked": count_alphanumeric("redacted"),
        "neither": count_alphanumeric(mask_spans("redacted", "gold")),
    }
    mails_with_counts = mails.withColumns(unmasked_counts)
    return mails_with_counts.groupBy(group_col).agg(
        *extra_aggs,
        F.expr("sum(in_text) - sum(not_gold) - sum(not_masked) + sum(neither) AS tp"),
        F.expr("sum(not_gold) - sum(neither) AS fp"),
        F.expr("sum(not_masked) - sum(neither) AS fn"),
    )


def _fill_missing_groups(
    scores: DataFrame, group_col: str, names: list[str]
) -> DataFrame:
    """Return ``scores`` with a zero-filled row for each missing group in ``names``."""
    expected_groups = scores.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(names)).alias(group_col)
    )
    return expected_groups.join(scores, group_col, "left").fillna(0)
