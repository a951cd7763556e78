from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from inkmask import Redactor
from inkmask.labels import PERSON
from inkmask.learning.tagger import WordTagger
from inkmask.plans import training
from inkmask.sources.archive import read_table
from tests.support import naive
from tests.support.archive import (
    assert_rows,
    confusion_counts,
    f1,
    group_by_key,
    valid_ranges,
)


@pytest.fixture(params=["odd", "sample"])
def archive(request):
    """Provide each archive separately, because the edge-case rows have random labels that would skew the metrics."""
    return request.getfixturevalue(f"{request.param}_archive")


def has_enough_examples(archive):
    return len(archive.labelled("train")) >= 100


def set_f1(predicted, gold):
    return f1(len(predicted & gold), len(predicted - gold), len(gold - predicted))


def test_train_token_tagger(spark, archive):
    tagged = training.train_token_tagger(spark, archive.folder)
    words, gold_tags = [], set()
    for mail, gold in archive.labelled("test"):
        mail_words = naive.find_regex_spans(naive.WORD, mail.text)
        words += [
            (mail.mail_id, word.start, word.end, word.surface) for word in mail_words
        ]
        for start, end, label in valid_ranges(gold):
            if label in {"PERSON", "ADDRESS", *naive.LOCATION_LABELS}:
                entity_type = "PER" if label == "PERSON" else "LOC"
                starts = [
                    word.start for word in mail_words if start <= word.start < end
                ]
                gold_tags |= {
                    (mail.mail_id, s, f"{'I' if i else 'B'}-{entity_type}")
                    for i, s in enumerate(starts)
                }
    assert_rows(
        tagged.drop("predicted", "score"),
        "mail_id bigint, start_char int, end_char int, word string",
        words,
    )
    rows = tagged.collect()
    assert all(
        row.predicted in {"O", *naive.TOKEN_TAGS} and 0 <= row.score <= 1
        for row in rows
    )
    if has_enough_examples(archive):
        assert (
            set_f1(
                {
                    (r.mail_id, r.start_char, r.predicted)
                    for r in rows
                    if r.predicted != "O"
                },
                gold_tags,
            )
            >= 0.85
        )


def test_train_entity_recognizer(spark, archive):
    predictions = training.train_entity_recognizer(spark, archive.folder)
    assert predictions.columns == [
        "mail_id",
        "start_char",
        "end_char",
        "label",
        "surface",
    ]
    rows = sorted(predictions.collect())
    assert not {row.mail_id for row in rows} & {
        gold.mail_id for gold in archive.gold_labels if gold.fold == "train"
    }
    for mail_id, entities in group_by_key(rows, lambda row: row.mail_id).items():
        assert all(e.label in naive.SENSITIVE_LABELS and e.surface for e in entities)
        assert all(
            archive.text_of(mail_id)[e.start_char : e.end_char] == e.surface
            for e in entities
        )
        assert all(
            first.end_char <= second.start_char for first, second in pairwise(entities)
        )
    if has_enough_examples(archive):
        held_out = {mail.mail_id: gold for mail, gold in archive.labelled("test")}
        gold = {
            (mail_id, *span) for mail_id, spans in held_out.items() for span in spans
        }
        assert (
            set_f1({row[:4] for row in rows if row.mail_id in held_out}, gold) >= 0.75
        )


def test_redact_with_learned_model(spark, archive):
    result = training.redact_with_learned_model(spark, archive.folder)
    positions_by_text = {
        archive.text_of(row.mail_id): naive.masked_positions(row.redacted)
        for row in result.collect()
    }

    def redact_text(text):
        """Mask the positions the model masked in any duplicate of the text, plus all format rule matches."""
        return naive.mask_by_offset(
            text,
            [
                *((p, p + 1) for p in positions_by_text[text]),
                *naive.find_format_spans(text),
            ],
        )

    assert_rows(
        result,
        "mail_id bigint, redacted string, n_chars bigint, n_masked bigint",
        [
            (
                mail.mail_id,
                redact_text(mail.text),
                len(mail.text or ""),
                naive.count_changed_chars(mail.text, redact_text(mail.text)),
            )
            for mail in archive.emails
        ],
    )
    if has_enough_examples(archive):
        cases = [
            (mail.text, redact_text(mail.text), gold)
            for mail, gold in archive.labelled("test")
        ]
        tp, fp, fn = confusion_counts(cases, naive.SENSITIVE_LABELS)
        assert tp / (tp + fn) >= 0.92 and tp / (tp + fp) >= 0.8


def test_train_candidate_classifier(spark, archive):
    predictions = training.train_candidate_classifier(spark, archive.folder)
    counts = Counter(
        candidate.surface
        for mail in archive.emails
        for candidate in naive.find_regex_spans(naive.CANDIDATE, mail.text)
    )
    assert_rows(
        predictions.drop("p_person", "confirmed"),
        "surface string, n_candidates bigint",
        counts.items(),
    )
    rows = predictions.collect()
    assert all(
        0 <= row.p_person <= 1 and row.confirmed == (row.p_person >= 0.5)
        for row in rows
    )
    if has_enough_examples(archive):
        confirmed = {row.surface for row in rows if row.confirmed}
        confusion_matrix = Counter(
            (
                candidate.surface in confirmed,
                any(
                    span[2] == "PERSON" and naive.spans_overlap(candidate, span)
                    for span in gold
                ),
            )
            for mail, gold in archive.labelled("test")
            for candidate in naive.find_regex_spans(naive.CANDIDATE, mail.text)
        )
        assert (
            f1(
                confusion_matrix[True, True],
                confusion_matrix[True, False],
                confusion_matrix[False, True],
            )
            >= 0.85
        )


def test_learn_entity_filter(spark, archive):
    predictions = training.learn_entity_filter(spark, archive.folder)
    assert_rows(
        predictions.drop("p_right"),
        "mail_id bigint, start_char int, end_char int, label string",
        [
            (mail.mail_id, *span[:3])
            for mail in archive.emails
            for span in archive.model_spans(mail)
            if span.label in naive.SENSITIVE_LABELS
        ],
    )
    rows = predictions.collect()
    assert all(0 <= row.p_right <= 1 for row in rows)
    if has_enough_examples(archive):
        held_out = {mail.mail_id: gold for mail, gold in archive.labelled("test")}
        held_out_rows = [row for row in rows if row.mail_id in held_out]
        by_correctness = group_by_key(
            held_out_rows, lambda row: row[1:4] in held_out[row.mail_id]
        )
        pos_scores, neg_scores = (
            sorted(row.p_right for row in by_correctness[is_correct])
            for is_correct in (True, False)
        )
        concordant_pairs = (
            sum(
                bisect_left(neg_scores, p) + bisect_right(neg_scores, p)
                for p in pos_scores
            )
            / 2
        )
        assert concordant_pairs / (len(pos_scores) * len(neg_scores)) >= 0.82


def test_redact_with_learned_cascade(spark, archive):
    rows = {
        row.mail_id: row
        for row in training.redact_with_learned_cascade(spark, archive.folder).collect()
    }
    assert rows.keys() == archive.mails.keys()
    for mail_id, redacted, n_chars, *counts_by_pass in rows.values():
        text = archive.text_of(mail_id)
        assert redacted == naive.mask_by_offset(
            text, [(p, p + 1) for p in naive.masked_positions(redacted)]
        )
        assert (n_chars, sum(counts_by_pass)) == (
            len(text or ""),
            naive.count_changed_chars(text, redacted),
        )
    if has_enough_examples(archive):
        assert all(
            any(row[f"n_pass{pass_number}"] for row in rows.values())
            for pass_number in (1, 2, 3)
        )
        cases = [
            (mail.text, rows[mail.mail_id].redacted, gold)
            for mail, gold in archive.labelled("test")
        ]
        tp, fp, fn = confusion_counts(cases, naive.SENSITIVE_LABELS)
        assert tp / (tp + fn) >= 0.92 and tp / (tp + fp) >= 0.8
        assert all(
            "\nFrom:" in redacted for text, redacted, _ in cases if "\nFrom:" in text
        )


def test_tagger_is_partition_invariant_and_supports_all_passes(spark, sample_archive):
    emails, gold = (
        read_table(spark, sample_archive.folder, name)
        for name in ("emails", "gold_labels")
    )
    inputs = (emails.join(gold, "mail_id").repartition(n) for n in (1, 32))
    baseline, partitioned = (
        WordTagger.train(labelled, {PERSON: PERSON}, with_candidates=True)
        for labelled in inputs
    )
    assert len(baseline.weights) > 0 and baseline.weights.equals(partitioned.weights)
    docs = spark.createDataFrame(
        [(1, "X-From: Ann\n"), (2, None), (3, "no candidate")], "id INT, text STRING"
    )
    redacted = (
        Redactor.from_models(partitioned.entity_recognizer()).redact(docs).collect()
    )
    assert [row.redacted for row in redacted] == ["X-From: ███\n", None, "no candidate"]
