"""Archive redaction jobs: individual passes, the full three-pass pipeline, and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.masking import count_changed, mask_spans, mask_values
from inkmask.functions.matching import find_surfaces
from inkmask.functions.patterns import PHONE
from inkmask.functions.reports import output_path, span_counts, format_statistics_block
from inkmask.labels import PERSON, TOKEN_LABELS, labels_for
from inkmask.operators.inference import ModelRecognizer
from inkmask.operators.lexicon import BROADCAST_LIMIT_BYTES
from inkmask.operators.phrase_table import PhraseTable
from inkmask.operators.policies import with_policy
from inkmask.operators.redactor import Redactor
from inkmask.operators.rows import with_column_evaluated_once
from inkmask.operators.rules import usable_rules
from inkmask.operators.skew import split_join
from inkmask.operators.stored_spans import (
    stored_entity_recognizer,
    stored_token_recognizer,
    with_stored_ranges,
)
from inkmask.operators.term_join import TermIndex, TermJoin
from inkmask.plans import cue_models
from inkmask.plans.common import (
    OUTPUT_FOLDER,
    load_archive_lexicon,
    load_archive_models,
    build_archive_redactor,
    load_directory_lexicon,
    resolve_output_location,
    overwrite_table,
)
from inkmask.sources.archive import read_repartitioned, read_table
from inkmask.sources.outputs import (
    Output,
    check_output_path,
    check_stats_path,
    replace_outputs,
    stats_output,
)
from inkmask.sources.scratch import materialize, releasing


def redact_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first pass: mask rule and lexicon entities by value."""
    redacted = build_archive_redactor(spark, data_dir).redact_entities(
        read_repartitioned(spark, data_dir)
    )
    return redacted.select("mail_id", "redacted", *span_counts("entities"))


def redact_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second pass: mask person and location tokens by offset."""
    redacted = build_archive_redactor(spark, data_dir).redact_tokens(
        read_repartitioned(spark, data_dir)
    )
    return redacted.select("mail_id", "redacted", *span_counts("tokens"))


def redact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the third pass: confirm terms within capitalized name candidates and mask them by value."""
    redacted = build_archive_redactor(spark, data_dir).redact_names(
        read_repartitioned(spark, data_dir)
    )
    return redacted.select("mail_id", "redacted")


def redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask names, dates, phone numbers and locations in three passes, and return each email with its span counts."""
    return _select_with_span_counts(
        build_archive_redactor(spark, data_dir).redact(
            read_repartitioned(spark, data_dir)
        )
    )


def redact_mail_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: apply :func:`redact` and overwrite the output table."""
    with releasing():
        return overwrite_table(redact(spark, data_dir), output)


def redact_archive(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    stats_path: str,
    *,
    names: bool = False,
    dates: bool = False,
    phones: bool = False,
    address: bool = False,
) -> DataFrame:
    """Mask the selected categories and write the emails and their statistics blocks, overwriting previous output."""
    labels = labels_for(names=names, dates=dates, phones=phones, address=address)
    redactor = build_archive_redactor(spark, data_dir).selecting(labels)
    return _write_with_statistics(
        redactor, read_repartitioned(spark, data_dir), table_path, stats_path
    )


def redact_with_large_lexicon(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run the main job with the directory of contacts, addresses and locations added to the lexicon.

    The directory grows with the archive. Above ``broadcast_limit`` it is matched with a distributed join,
    so it never has to fit on a single node.
    """
    redactor = Redactor.from_lexicon(
        load_directory_lexicon(spark, data_dir, broadcast_limit)
    )
    with releasing():
        return overwrite_table(
            _select_with_span_counts(
                redactor.redact(
                    read_repartitioned(spark, data_dir).select("mail_id", "text")
                )
            ),
            output,
        )


def redact_feed_with_directory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Redact the raw feed log using the lexicon and the directory, writing one output row per input row.

    The log contains replays and multiple versions of an email, so it has no unique key. The redacted copy can be
    retained for audits and replayed into test systems.
    """
    redactor = Redactor.from_lexicon(
        load_directory_lexicon(spark, data_dir, broadcast_limit)
    )
    with releasing():
        redacted = redactor.redact(read_repartitioned(spark, data_dir, "mail_feed"))
        with_counts = redacted.select("*", *span_counts("entities", "tokens"))
        return overwrite_table(with_counts.drop("text", "entities", "tokens"), output)


def redact_by_policy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redact and write the archive in a single job, using the categories and labels from each mailbox's policy."""
    mails = with_policy(
        read_repartitioned(spark, data_dir),
        read_table(spark, data_dir, "mailbox_policies"),
    )
    redacted = (
        build_archive_redactor(spark, data_dir).selecting(F.col("labels")).redact(mails)
    )
    return overwrite_table(redacted.select("mail_id", "has_policy", "redacted"), output)


def redact_with_custom_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redact and write the archive with additional user-defined patterns, e.g. for addresses or card numbers."""
    rules = usable_rules(read_table(spark, data_dir, "pattern_rules"))
    redacted = (
        build_archive_redactor(spark, data_dir)
        .with_rules(rules)
        .redact(read_repartitioned(spark, data_dir))
    )
    return overwrite_table(
        redacted.select("mail_id", "redacted", *span_counts("entities")), output
    )


def redact_with_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redact and write the archive using stored predictions from an entity model and a token tagger.

    Stored predictions cannot classify a name candidate in isolation, so the third pass uses the lexicon.
    """
    tags = read_repartitioned(spark, data_dir, "token_tags").where(
        F.col("label").isin(*TOKEN_LABELS)
    )
    predictions = {
        "model_spans": read_repartitioned(spark, data_dir, "model_entities"),
        "tagger_spans": tags,
    }
    mails = with_stored_ranges(
        read_repartitioned(spark, data_dir), predictions, "mail_id"
    )
    redactor = Redactor(
        stored_entity_recognizer("model_spans"),
        stored_token_recognizer("tagger_spans"),
        load_archive_lexicon(spark, data_dir).name_recognizer(),
        weak_rules=(),
    )
    return overwrite_table(_select_with_span_counts(redactor.redact(mails)), output)


def redact_with_supplied_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    entity_model: ModelRecognizer = cue_models.TITLED_OR_BARE_NAMES,
    token_model: ModelRecognizer = cue_models.GREETING_TAGGER,
) -> DataFrame:
    """Redact and write the archive using two caller-supplied models, each run on the text as masked by earlier passes.

    Only the phone and date formats are built in. Date phrases such as "next week" are left to the models.
    """
    redactor = Redactor.from_models(entity_model, token_model, date_phrases=False)
    return overwrite_table(
        _select_with_span_counts(redactor.redact(read_repartitioned(spark, data_dir))),
        output,
    )


def redact_with_pretrained_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redact the archive using the pretrained models under ``entity/`` and ``token/`` in ``model_files``.

    As in :func:`redact_with_supplied_models`, only the phone and date formats are built in. Emails are written to the
    ``mails`` table under ``output``, and their statistics blocks to ``stats``.
    """
    output, (entity_model, token_model) = resolve_output_location(
        spark, output
    ), load_archive_models(spark, data_dir)
    redactor = Redactor.from_models(
        entity_model.entity_recognizer(),
        token_model.token_recognizer(),
        date_phrases=False,
    )
    return _write_with_statistics(
        redactor,
        read_repartitioned(spark, data_dir),
        f"{output}/mails",
        f"{output}/stats",
    )


def redact_with_remembered_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redact as in :func:`redact_with_pretrained_models`, running inference only once per distinct name candidate.

    Predictions are cached in the ``candidates`` directory under ``output``, which contains unmasked names. Later
    runs only run inference on new candidates, unless the model files have changed.
    """
    output, (entity_model, token_model) = resolve_output_location(
        spark, output
    ), load_archive_models(spark, data_dir)
    caching_recognizer = PhraseTable(
        entity_model.entity_recognizer(), f"{output}/candidates", entity_model.version
    )
    redactor = Redactor.from_models(
        caching_recognizer, token_model.token_recognizer(), date_phrases=False
    )
    mails = read_repartitioned(spark, data_dir).select("mail_id", "path", "text")
    return _write_with_statistics(redactor, mails, f"{output}/mails", f"{output}/stats")


def redact_document_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing phone numbers, with the numbers masked by value. Requires no lexicon or model."""
    docs = with_column_evaluated_once(
        read_repartitioned(spark, data_dir, "documents"),
        "phones",
        find_surfaces("text", PHONE),
    )
    return docs.where(F.size("phones") > 0).select(
        "doc_id",
        *span_counts("phones"),
        mask_values("text", "phones").alias("redacted"),
    )


def mask_names_across_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask a name in every email of a mailbox if the entity model detected it in any of them.

    A mailbox's name set grows with the archive, so it is joined to the candidate spans of its emails and is
    never collected or broadcast. An email with a null mailbox forms its own scope.
    """
    scope_key = F.struct(
        "mailbox", F.when(F.isnull("mailbox"), F.col("mail_id")).alias("mail_id")
    )
    mails = read_repartitioned(spark, data_dir).select(
        "mail_id", scope_key.alias("owner"), "text"
    )
    person_entities = read_table(spark, data_dir, "model_entities").where(
        F.col("label") == PERSON
    )
    person_terms = person_entities.select(
        "mail_id", F.col("surface").alias("term"), "label"
    )
    scoped_terms = split_join(
        person_terms, mails.drop("text").hint("merge"), "mail_id", spread_by="term"
    )
    annotated = TermJoin(TermIndex.build(scoped_terms, scope=["owner"])).annotate(
        mails, "text", "names"
    )
    redacted = annotated.withColumn("redacted", mask_spans("text", "names"))
    return redacted.select(
        "mail_id", "redacted", count_changed("text", "redacted").alias("n_masked")
    )


def _select_with_span_counts(redacted: DataFrame) -> DataFrame:
    return redacted.select("mail_id", "redacted", *span_counts("entities", "tokens"))


def _write_with_statistics(
    redactor: Redactor, mails: DataFrame, table_path: str, stats_path: str
) -> DataFrame:
    """Materialize the redacted emails once, then overwrite the table and statistics in an all-or-nothing write."""
    check_output_path(mails.sparkSession, table_path)
    check_stats_path(mails.sparkSession, stats_path)
    with releasing():
        redacted = redactor.redact(mails).withColumn(
            "out_path", output_path("path", F.lit(OUTPUT_FOLDER))
        )
        counts = span_counts("entities", "tokens")
        report = format_statistics_block("out_path").alias("report")
        materialized = materialize(
            redacted.select("mail_id", "redacted", *counts, "out_path", report)
        )
        return replace_outputs(
            Output(materialized, table_path), stats_output(materialized, stats_path)
        )[0]
