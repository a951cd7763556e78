import re

import pytest
import regex

from inkmask.operators.lexicon import BROADCAST_LIMIT_BYTES
from inkmask.plans import redaction
from inkmask.sources.outputs import replace_output
from tests.support import naive
from tests.support.archive import assert_rows, group_by_key, valid_ranges

REDACTED_WITH_COUNTS_SCHEMA = (
    "mail_id bigint, redacted string, n_entities bigint, n_tokens bigint"
)


def test_redact_mail_table(spark, archive):
    results = {
        mail.mail_id: archive.redaction.run(mail.text) for mail in archive.emails
    }
    for stage in (1, 2, 3):
        assert any(r.stages[stage] != r.stages[stage - 1] for r in results.values())
    expected = [
        (mail_id, r.redacted, len(r.entities), len(r.tokens))
        for mail_id, r in results.items()
    ]
    assert_rows(
        redaction.redact_mail_table(spark, archive.folder),
        REDACTED_WITH_COUNTS_SCHEMA,
        expected,
    )


def test_rerun_overwrites_previous_output(spark, odd_archive, tmp_path):
    replace_output(spark.range(50, numPartitions=20), str(tmp_path))
    redaction.redact_mail_table(spark, odd_archive.folder, str(tmp_path))
    stored_df = (
        spark.read.option("mergeSchema", True)
        .parquet(str(tmp_path))
        .drop("n_entities", "n_tokens")
    )
    expected = [
        (mail.mail_id, odd_archive.redacted(mail.text)) for mail in odd_archive.emails
    ]
    assert_rows(stored_df, "mail_id bigint, redacted string", expected)


@pytest.fixture(scope="module")
def with_directory(archive):
    return naive.ReferenceRedactor(archive.lexicon + archive.directory_terms)


@pytest.mark.parametrize("broadcast_limit", [0, BROADCAST_LIMIT_BYTES])
def test_redact_with_large_lexicon(spark, archive, with_directory, broadcast_limit):
    results = {mail.mail_id: with_directory.run(mail.text) for mail in archive.emails}
    assert any(
        result.redacted != archive.redacted(result.stages[0])
        for result in results.values()
    )
    assert_rows(
        redaction.redact_with_large_lexicon(
            spark, archive.folder, broadcast_limit=broadcast_limit
        ),
        REDACTED_WITH_COUNTS_SCHEMA,
        [
            (mail_id, r.redacted, len(r.entities), len(r.tokens))
            for mail_id, r in results.items()
        ],
    )


def test_feed_redaction_via_join_preserves_duplicate_rows(
    spark, archive, with_directory
):
    assert len(set(archive.mail_feed)) < len(archive.mail_feed)
    stored_df = redaction.redact_feed_with_directory(
        spark, archive.folder, broadcast_limit=0
    )
    results = [
        (delivery, with_directory.run(delivery.text)) for delivery in archive.mail_feed
    ]
    assert_rows(
        stored_df.drop("mailbox", "changed_at", "arrived_at"),
        f"delivery_id bigint, {REDACTED_WITH_COUNTS_SCHEMA}",
        [
            (*delivery[:2], r.redacted, len(r.entities), len(r.tokens))
            for delivery, r in results
        ],
    )


def test_redact_entities(spark, archive):
    results = {
        mail.mail_id: archive.redaction.run(mail.text) for mail in archive.emails
    }
    assert_rows(
        redaction.redact_entities(spark, archive.folder),
        "mail_id bigint, redacted string, n_entities bigint",
        [
            (mail_id, result.stages[1], len(result.entities))
            for mail_id, result in results.items()
        ],
    )


def test_redact_tokens(spark, archive):
    mail_tokens = [
        (mail, archive.redaction.tokens(mail.text)) for mail in archive.emails
    ]
    assert_rows(
        redaction.redact_tokens(spark, archive.folder),
        "mail_id bigint, redacted string, n_tokens bigint",
        [
            (mail.mail_id, naive.mask_by_offset(mail.text, tokens), len(tokens))
            for mail, tokens in mail_tokens
        ],
    )


def test_redact_names(spark, archive):
    assert_rows(
        redaction.redact_names(spark, archive.folder),
        "mail_id bigint, redacted string",
        [
            (mail.mail_id, archive.redaction.names_masked(mail.text))
            for mail in archive.emails
        ],
    )


def test_redact_by_policy(spark, archive):
    expected = []
    for mail in archive.emails:
        labels = archive.policy_labels(mail.mailbox)
        result = archive.redaction.run(
            mail.text, naive.ALL_LABELS if labels is None else labels
        )
        expected.append((mail.mail_id, labels is not None, result.redacted))
    schema = "mail_id bigint, has_policy boolean, redacted string"
    assert_rows(redaction.redact_by_policy(spark, archive.folder), schema, expected)


def test_redact_with_custom_rules(spark, archive):
    rules = [(rule.label, rule.pattern) for rule in archive.usable_rules]
    labels = naive.ALL_LABELS | {label for label, _ in rules}
    results = {
        mail.mail_id: archive.redaction.run(mail.text, labels, rules)
        for mail in archive.emails
    }
    assert_rows(
        redaction.redact_with_custom_rules(spark, archive.folder),
        "mail_id bigint, redacted string, n_entities bigint",
        [
            (mail_id, result.redacted, len(result.entities))
            for mail_id, result in results.items()
        ],
    )


def test_redact_with_stored_models(spark, archive):
    expected = []
    for mail in archive.emails:
        resolved_spans = naive.resolve_overlaps(
            naive.find_format_spans(mail.text), archive.model_spans(mail)
        )
        entities = [
            span for span in resolved_spans if span.label in naive.SENSITIVE_LABELS
        ]
        text = naive.mask_by_value(mail.text, [entity.surface for entity in entities])
        tags = [
            (start, end)
            for start, end, label in valid_ranges(
                archive.tags_of[mail.mail_id], len(text or "")
            )
            if label in naive.TOKEN_TAGS and text[start:end].strip(naive.MASK_CHAR)
        ]
        redacted = archive.redaction.names_masked(naive.mask_by_offset(text, tags))
        expected.append((mail.mail_id, redacted, len(entities), len(tags)))
    assert_rows(
        redaction.redact_with_stored_models(spark, archive.folder),
        REDACTED_WITH_COUNTS_SCHEMA,
        expected,
    )


def test_redact_with_supplied_models(spark, archive):
    def entity_model(text):
        return naive.find_regex_spans(
            r"\A[A-Z][a-z]+ [A-Z][a-z]+\Z", text, "PERSON"
        ) or naive.titled_names(text)

    expected = []
    for mail in archive.emails:
        entities = naive.resolve_overlaps(
            naive.find_format_spans(mail.text), entity_model(mail.text)
        )
        text = naive.mask_by_value(mail.text, [entity.surface for entity in entities])
        tags = [
            match.span()
            for match in regex.finditer(r"(?<=Hi |X-Origin: )\p{L}+", text or "")
        ]
        text = naive.mask_by_offset(text, tags)
        names = [
            e.surface
            for candidate in re.findall(naive.CANDIDATE, text or "")
            for e in entity_model(candidate)
        ]
        expected.append(
            (mail.mail_id, naive.mask_by_value(text, names), len(entities), len(tags))
        )
    assert_rows(
        redaction.redact_with_supplied_models(spark, archive.folder),
        REDACTED_WITH_COUNTS_SCHEMA,
        expected,
    )


def test_redact_document_phones(spark, archive):
    doc_phones = [
        (doc, re.findall(naive.PHONE, doc.text or "")) for doc in archive.documents
    ]
    assert_rows(
        redaction.redact_document_phones(spark, archive.folder),
        "doc_id bigint, n_phones bigint, redacted string",
        [
            (doc.doc_id, len(phones), naive.mask_by_value(doc.text, phones))
            for doc, phones in doc_phones
            if phones
        ],
    )


def test_mask_names_across_mailbox(spark, archive):
    expected = []
    for mails in group_by_key(
        archive.emails, lambda m: m.mail_id if m.mailbox is None else m.mailbox
    ).values():
        entities = [
            entity for mail in mails for entity in archive.entities_of[mail.mail_id]
        ]
        matcher = naive.TermMatcher(
            (entity.surface, entity.label)
            for entity in entities
            if entity.label == "PERSON"
        )
        for mail in mails:
            redacted = naive.mask_by_offset(mail.text, matcher.find(mail.text))
            expected.append(
                (mail.mail_id, redacted, naive.count_changed_chars(mail.text, redacted))
            )
    schema = "mail_id bigint, redacted string, n_masked bigint"
    assert_rows(
        redaction.mask_names_across_mailbox(spark, archive.folder), schema, expected
    )
