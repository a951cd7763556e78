from collections import Counter, defaultdict

import pytest

from inkmask.plans import model_outputs
from tests.support import naive
from tests.support.archive import assert_rows, parse_response, valid_ranges


def get_reported_values(archive, mail):
    starts = defaultdict(list)
    for entity in archive.entities_of[mail.mail_id]:
        if entity.label in naive.SENSITIVE_LABELS and entity.surface:
            starts[entity.surface].append(
                float("inf") if entity.start_char is None else entity.start_char
            )
    return sorted(starts, key=lambda surface: (min(starts[surface]), surface))


def test_resolve_overlaps(spark, archive):
    expected = []
    for mail in archive.emails:
        rule_spans = [(*span, "rule") for span in naive.find_format_spans(mail.text)]
        model_spans = [(*span, "model") for span in archive.model_spans(mail)]
        expected += [
            (mail.mail_id, *span)
            for span in naive.resolve_overlaps(rule_spans, model_spans)
        ]
    schema = "mail_id bigint, start_char int, end_char int, label string, surface string, origin string"
    assert_rows(model_outputs.resolve_overlaps(spark, archive.folder), schema, expected)


def test_hidden_entities(spark, archive):
    expected = []
    for mail in archive.emails:
        spans = archive.model_spans(mail)
        resolved_spans = naive.resolve_overlaps(
            naive.find_format_spans(mail.text), spans
        )
        expected += [
            (mail.mail_id, *span[:3], *resolved[:3])
            for span in spans
            for resolved in resolved_spans
            if span.label in naive.SENSITIVE_LABELS
            and resolved.label not in naive.SENSITIVE_LABELS
            and naive.spans_overlap(span, resolved)
        ]
    assert expected
    schema = "mail_id bigint, start_char int, end_char int, label string, by_start int, by_end int, by_label string"
    assert_rows(model_outputs.hidden_entities(spark, archive.folder), schema, expected)


def test_select_entities(spark, archive):
    expected = []
    for origin, rows in (
        ("entity", archive.model_entities),
        ("token", archive.token_tags),
    ):
        for row in rows:
            labels = archive.policy_labels(row.mailbox)
            if row.label in (naive.ALL_LABELS if labels is None else labels):
                expected.append(
                    (row.mail_id, origin, row.start_char, row.end_char, row.label)
                )
    schema = "mail_id bigint, origin string, start_char int, end_char int, label string"
    assert_rows(model_outputs.select_entities(spark, archive.folder), schema, expected)


def test_mask_range(spark, archive):
    expected = [
        (
            mail.mail_id,
            start,
            end,
            naive.mask_by_offset(mail.text, [(start, end)])[
                max(start - 20, 0) : end + 20
            ],
        )
        for mail in archive.emails
        for start, end, label in valid_ranges(archive.entities_of[mail.mail_id])
        if label == "PERSON" and start < len(mail.text or "")
    ]
    schema = "mail_id bigint, start_char int, end_char int, preview string"
    assert_rows(model_outputs.mask_range(spark, archive.folder), schema, expected)


def test_mask_spans(spark, archive):
    expected = []
    for mail in archive.emails:
        ranges = [
            (tag.start_char, tag.end_char)
            for tag in archive.tags_of[mail.mail_id]
            if tag.label in naive.TOKEN_TAGS
        ]
        redacted = naive.mask_by_offset(mail.text, ranges)
        expected.append(
            (mail.mail_id, redacted, naive.count_changed_chars(mail.text, redacted))
        )
    schema = "mail_id bigint, redacted string, n_masked bigint"
    assert_rows(model_outputs.mask_spans(spark, archive.folder), schema, expected)


def test_mask_values(spark, archive):
    mail_values = [
        (mail, get_reported_values(archive, mail)) for mail in archive.emails
    ]
    assert_rows(
        model_outputs.mask_values(spark, archive.folder),
        "mail_id bigint, redacted string, n_values bigint",
        [
            (mail.mail_id, naive.mask_by_value(mail.text, values), len(values))
            for mail, values in mail_values
        ],
    )


def test_mask_values_longest_first(spark, archive):
    expected = []
    for mail in archive.emails:
        values = get_reported_values(archive, mail)
        redacted = naive.mask_by_value(mail.text, sorted(values, key=len, reverse=True))
        newly_masked = naive.masked_positions(redacted) - naive.masked_positions(
            naive.mask_by_value(mail.text, values)
        )
        expected.append((mail.mail_id, redacted, len(newly_masked)))
    assert any(row[2] for row in expected)
    schema = "mail_id bigint, redacted string, n_gained bigint"
    assert_rows(
        model_outputs.mask_values_longest_first(spark, archive.folder), schema, expected
    )


def test_merge_token_tags(spark, archive):
    expected = []
    for mail_id, rows in archive.tags_of.items():
        entities = []
        for start, end, label in valid_ranges(rows):
            prefix, kind = label[:2], label[2:]
            if prefix not in ("B-", "I-") or not kind:
                continue
            if (
                entities
                and entities[-1][0] == kind
                and start - entities[-1][2] in ((0, 1) if prefix == "I-" else (0,))
            ):
                entities[-1] = (kind, entities[-1][1], end, entities[-1][3] + 1)
            else:
                entities.append((kind, start, end, 1))
        expected += [
            (mail_id, entity_no, *entity)
            for entity_no, entity in enumerate(entities, 1)
        ]
    schema = "mail_id bigint, entity_no int, kind string, start_char int, end_char int, n_tags bigint"
    assert_rows(model_outputs.merge_token_tags(spark, archive.folder), schema, expected)


def test_validate_model_entities(spark, archive, tmp_path):
    def get_status(mail_id, start, end, label, surface):
        text = archive.text_of(mail_id)
        if text is None:
            return "no_text"
        if None in (start, end, label, surface):
            return "missing_field"
        if not 0 <= start < end <= len(text):
            return "bad_range"
        return "ok" if text[start:end] == surface else "surface_mismatch"

    counts = Counter(
        (e.mail_id, e.start_char, e.end_char, e.label, e.surface)
        for e in archive.model_entities
    )
    expected = [(*entity, n, get_status(*entity)) for entity, n in counts.items()]
    schema = "mail_id bigint, start_char int, end_char int, label string, surface string, n_rows bigint, status string"
    assert_rows(
        model_outputs.validate_model_entities(spark, archive.folder, str(tmp_path)),
        schema,
        expected,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/entities"),
        schema,
        [row for row in expected if row[-1] == "ok"],
    )


def test_normalize_model_responses(spark, archive, tmp_path):
    parsed = [
        (trial, *parse_response(trial.response)) for trial in archive.model_trials
    ]
    assert_rows(
        model_outputs.normalize_model_responses(spark, archive.folder, str(tmp_path)),
        "trial_id bigint, item_no int, mail_id bigint, model string, shape string, "
        "start_char int, end_char int, label string",
        [
            (t.trial_id, i, t.mail_id, t.model, shape, *span)
            for t, shape, items in parsed
            for i, *span in items
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        "trial_id bigint, mail_id bigint, model string, response string",
        [trial for trial, shape, _ in parsed if shape is None],
    )


@pytest.mark.parametrize("counted_labels", [2, 64])
def test_model_agreement(spark, archive, counted_labels):
    mail_ids_by_label_pair = defaultdict(list)
    for mail_id in {*archive.entities_of, *archive.tags_of}:
        entities, tags = valid_ranges(archive.entities_of[mail_id]), valid_ranges(
            archive.tags_of[mail_id]
        )
        for entity in entities:
            for token_label in [
                tag[2] for tag in tags if naive.spans_overlap(entity, tag)
            ] or [None]:
                mail_ids_by_label_pair[entity[2], token_label].append(mail_id)
        for tag in tags:
            if not any(naive.spans_overlap(entity, tag) for entity in entities):
                mail_ids_by_label_pair[None, tag[2]].append(mail_id)
    assert_rows(
        model_outputs.model_agreement(spark, archive.folder, counted_labels),
        "entity_label string, token_label string, n_pairs bigint, n_mails bigint",
        [
            (*labels, len(mail_ids), len(set(mail_ids)))
            for labels, mail_ids in mail_ids_by_label_pair.items()
        ],
    )
