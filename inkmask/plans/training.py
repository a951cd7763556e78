"""Jobs that train models on hand-labeled emails and apply them. Models are fit on the training fold only."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.masking import count_changed, mask_spans
from inkmask.functions.matching import find_spans, find_surfaces
from inkmask.functions.overlaps import with_overlapping
from inkmask.functions.patterns import FORMAT_RULES, NAME_CANDIDATE
from inkmask.functions.spans import filter_spans_by_label
from inkmask.labels import ENTITY_LABELS, PERSON, TOKEN_KINDS
from inkmask.learning.classifier import fit_classifier, with_probability
from inkmask.learning.span_features import candidate_features, entity_features
from inkmask.learning.tagger import WordTagger
from inkmask.operators.detection import apply_recognizer
from inkmask.operators.pages import with_pages
from inkmask.operators.redactor import Redactor
from inkmask.operators.rows import explode_structs
from inkmask.operators.stored_spans import RANGE_COLUMNS, distinct_ranges
from inkmask.plans.common import resolve_output_location, overwrite_table
from inkmask.sources.archive import read_repartitioned, read_table

_ENTITY_KINDS = {label: label for label in ENTITY_LABELS}


def train_token_tagger(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a word tagger for persons and locations, then tag every word in the held-out emails."""
    tagger = _train_and_save_tagger(spark, data_dir, TOKEN_KINDS, model_path)
    test_mails = read_repartitioned(spark, data_dir).join(
        _read_fold(spark, data_dir, "test"), "mail_id", "left_semi"
    )
    return apply_recognizer(test_mails, "mail_id", tagger.word_recognizer()).selectExpr(
        "mail_id",
        "start_char",
        "end_char",
        "surface AS word",
        "label AS predicted",
        "score",
    )


def train_entity_recognizer(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save an entity recognizer, then return its predictions for emails outside the training fold."""
    tagger = _train_and_save_tagger(spark, data_dir, _ENTITY_KINDS, model_path)
    unseen_mails = read_repartitioned(spark, data_dir).join(
        _read_fold(spark, data_dir, "train"), "mail_id", "left_anti"
    )
    return apply_recognizer(unseen_mails, "mail_id", tagger.entity_recognizer())


def redact_with_learned_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train a recognizer, then redact and write the archive using it and the format rules. Requires no lexicon."""
    recognizer = _train_and_save_tagger(
        spark, data_dir, _ENTITY_KINDS, model_path
    ).entity_recognizer()
    annotated = recognizer.annotate(
        read_repartitioned(spark, data_dir), "text", "found"
    )
    redacted = annotated.withColumn(
        "redacted",
        mask_spans("text", F.concat("found", find_spans("text", FORMAT_RULES))),
    )
    n_masked = count_changed("text", "redacted").alias("n_masked")
    return overwrite_table(
        redacted.select("mail_id", "redacted", _n_chars(), n_masked), output
    )


def redact_with_learned_cascade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train models, redact the archive in three passes, and write it with per-pass masked character counts.

    The models are saved as ``entity`` and ``token`` under ``model_path``. The third pass runs the entity model on
    name candidates without context, so it is also trained on isolated candidates from the training emails.
    """
    model_path = resolve_output_location(spark, model_path)
    train_mails = _read_training_mails(spark, data_dir).select("text", "spans")
    entity_model = _save_and_reload(
        WordTagger.train(train_mails, _ENTITY_KINDS, with_candidates=True),
        f"{model_path}/entity",
    )
    token_model = _save_and_reload(
        WordTagger.train(train_mails, TOKEN_KINDS), f"{model_path}/token"
    )
    entity_recognizer = entity_model.entity_recognizer()
    redactor = Redactor(
        entity_recognizer,
        token_model.token_recognizer(),
        entity_recognizer,
        weak_rules=(),
    )

    docs = read_repartitioned(spark, data_dir)
    stage_cols = ["text", "after_1", "after_2", "redacted"]
    passes = (redactor.redact_entities, redactor.redact_tokens, redactor.redact_names)
    for run_pass, (input_col, output_col) in zip(passes, pairwise(stage_cols)):
        docs = run_pass(docs, text=input_col).withColumnRenamed("redacted", output_col)
    counts = (
        count_changed(*col_pair).alias(f"n_pass{pass_num}")
        for pass_num, col_pair in enumerate(pairwise(stage_cols), 1)
    )
    return overwrite_table(
        docs.select("mail_id", "redacted", _n_chars(), *counts), output
    )


def train_candidate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on character features to predict if a candidate contains a name, and score each distinct one."""
    person_overlaps = with_overlapping(
        find_spans("text", [NAME_CANDIDATE]), filter_spans_by_label("spans", [PERSON])
    )
    examples = (
        explode_structs(_read_training_mails(spark, data_dir), person_overlaps)
        .groupBy("span.surface", (F.size("others") > 0).alias("target"))
        .agg(F.count("*").alias("weight"))
        .withColumn("features", candidate_features("surface"))
    )
    model = fit_classifier(examples, penalty=1e-4)
    candidates = (
        read_repartitioned(spark, data_dir)
        .select(F.explode(find_surfaces("text", NAME_CANDIDATE)).alias("surface"))
        .groupBy("surface")
        .agg(F.count("*").alias("n_candidates"))
        .withColumn("features", candidate_features("surface"))
    )
    return with_probability(model, candidates, "p_person").withColumn(
        "confirmed", F.col("p_person") >= 0.5
    )


def learn_entity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and score the entity model's predictions, so false positives can be dropped before masking."""
    sensitive_entities = read_repartitioned(spark, data_dir, "model_entities").where(
        F.col("label").isin(*ENTITY_LABELS)
    )
    start = F.expr("start_char - page_start")
    end = F.expr("end_char - page_start")

    def extract_features(predictions: DataFrame) -> DataFrame:
        entities = with_pages(
            distinct_ranges(predictions, "mail_id"),
            read_repartitioned(spark, data_dir),
            "mail_id",
        )
        features = entity_features("page", start, end, "label").alias("features")
        return entities.where("end_char <= text_length").select(
            "mail_id", *RANGE_COLUMNS, features
        )

    train_fold = _read_fold(spark, data_dir, "train")
    gold_spans = distinct_ranges(
        explode_structs(train_fold, "spans", "mail_id"), "mail_id"
    ).withColumn("target", F.lit(True))
    examples = extract_features(
        sensitive_entities.join(train_fold, "mail_id", "left_semi")
    ).join(gold_spans, gold_spans.columns[:-1], "left")
    model = fit_classifier(
        examples.fillna(False).withColumn("weight", F.lit(1.0)), penalty=1e-3
    )
    return with_probability(model, extract_features(sensitive_entities), "p_right")


def _read_fold(spark: SparkSession, data_dir: str, fold: str) -> DataFrame:
    return read_table(spark, data_dir, "gold_labels").where(F.col("fold") == fold)


def _read_training_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir).join(
        _read_fold(spark, data_dir, "train"), "mail_id"
    )


def _n_chars() -> Column:
    return F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars")


def _train_and_save_tagger(
    spark: SparkSession,
    data_dir: str,
    label_mapping: Mapping[str, str],
    model_path: str | None,
) -> WordTagger:
    return _save_and_reload(
        WordTagger.train(_read_training_mails(spark, data_dir), label_mapping),
        resolve_output_location(spark, model_path),
    )


def _save_and_reload(tagger: WordTagger, path: str) -> WordTagger:
    """Save and reload a tagger, so the returned model matches what later runs will load."""
    tagger.save(path)
    return WordTagger.load(tagger.spark, path)
