from collections import defaultdict

from inkmask.plans import evaluation
from tests.support import naive
from tests.support.archive import (
    assert_rows,
    confusion_counts,
    f1,
    group_by_key,
    parse_response,
    ratio,
    valid_ranges,
)


def test_evaluate_by_category(spark, archive):
    expected = []
    for category, labels in naive.CATEGORIES.items():
        cases = [
            (m.text, archive.redaction.run(m.text, labels).redacted, gold)
            for m, gold in archive.labelled()
        ]
        tp, fp, fn = confusion_counts(cases, labels - naive.TOKEN_TAGS)
        expected.append((category, tp, fp, fn, ratio(tp, tp + fp), ratio(tp, tp + fn)))
    schema = "category string, tp bigint, fp bigint, fn bigint, precision double, recall double"
    assert_rows(
        evaluation.evaluate_by_category(spark, archive.folder), schema, expected
    )


def test_cascade_versus_single_pass(spark, archive):
    reference = archive.redaction
    variants = {
        "entities": lambda text: reference.run(text).stages[1],
        "tokens": lambda text: naive.mask_by_offset(text, reference.tokens(text)),
        "names": reference.names_masked,
        "entities_tokens": lambda text: reference.run(text).stages[2],
        "full": archive.redacted,
    }
    expected = []
    for variant, redact in variants.items():
        counts = confusion_counts(
            [(mail.text, redact(mail.text), gold) for mail, gold in archive.labelled()],
            naive.SENSITIVE_LABELS,
        )
        expected.append((variant, *counts, f1(*counts)))
    schema = "variant string, tp bigint, fp bigint, fn bigint, f1 double"
    assert_rows(
        evaluation.cascade_versus_single_pass(spark, archive.folder), schema, expected
    )


def test_compare_recognizers(spark, archive):
    trials_by_mail = group_by_key(
        sorted(archive.model_trials), lambda trial: trial.mail_id
    )
    cases = defaultdict(list)
    for mail, gold in archive.labelled():
        for model, response in {
            trial.model: trial.response for trial in trials_by_mail[mail.mail_id]
        }.items():
            predicted = [
                span
                for _, *span in parse_response(response)[1]
                if span[2] in naive.ALL_LABELS
            ]
            cases[model].append(
                (mail.text, naive.mask_by_offset(mail.text, predicted), gold)
            )
    counts = {
        model: confusion_counts(model_cases, naive.ALL_LABELS)
        for model, model_cases in cases.items()
    }
    assert_rows(
        evaluation.compare_recognizers(spark, archive.folder),
        "model string, n_mails bigint, tp bigint, fp bigint, fn bigint, f1 double",
        [
            (model, len(cases[model]), *counts[model], f1(*counts[model]))
            for model in cases
        ],
    )


def test_missed_gold_spans(spark, archive):
    expected = []
    for mail, gold in archive.labelled():
        for start, end, label in valid_ranges(gold, len(mail.text)):
            redacted_span = archive.redacted(mail.text)[start:end]
            n_chars, n_visible = (
                sum(map(naive.is_alnum, text))
                for text in (mail.text[start:end], redacted_span)
            )
            if label in naive.SENSITIVE_LABELS and n_visible:
                expected.append(
                    (mail.mail_id, start, end, label, n_chars, n_visible, redacted_span)
                )
    assert_rows(
        evaluation.missed_gold_spans(spark, archive.folder),
        "mail_id bigint, start_char int, end_char int, label string, n_chars bigint, n_visible bigint, shown string",
        expected,
    )


def test_token_threshold_sweep(spark, archive):
    gold_labels = {"PER": {"PERSON"}, "LOC": {"ADDRESS", *naive.LOCATION_LABELS}}
    predictions = []
    for gold in archive.gold_labels:
        spans = [
            tuple(span.values())
            for span in gold.spans
            if span and None not in span.values()
        ]
        by_span = group_by_key(
            archive.tags_of[gold.mail_id],
            lambda tag: (tag.start_char, tag.end_char, tag.label),
        )
        for start, end, label in valid_ranges(by_span):
            if label in naive.TOKEN_TAGS:
                score = max(
                    (
                        row.score
                        for row in by_span[start, end, label]
                        if row.score is not None
                    ),
                    default=0,
                )
                enclosing_labels = {
                    gold_label
                    for low, high, gold_label in spans
                    if low <= start and end <= high
                }
                predictions.append(
                    (score, bool(enclosing_labels & gold_labels[label[2:]]))
                )
    expected = []
    for threshold_pct in range(0, 100, 10):
        accepted = [
            is_correct
            for score, is_correct in predictions
            if score >= threshold_pct / 100
        ]
        n_lost = sum(is_correct for _, is_correct in predictions) - sum(accepted)
        expected.append(
            (
                threshold_pct,
                len(accepted),
                sum(accepted),
                n_lost,
                ratio(sum(accepted), len(accepted)),
            )
        )
    schema = "threshold_pct int, n_kept bigint, n_correct bigint, n_lost bigint, precision double"
    assert_rows(
        evaluation.token_threshold_sweep(spark, archive.folder), schema, expected
    )
