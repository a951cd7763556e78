import logging
from collections import Counter
from itertools import pairwise

import pytest

from inkmask.plans import detection
from tests.support import naive
from tests.support.archive import assert_rows, expected_rule_status

SPAN_ROW_SCHEMA = (
    "mail_id bigint, start_char int, end_char int, label string, surface string"
)


def expected_span_rows(archive, find_spans):
    rows = [
        (mail.mail_id, *span)
        for mail in archive.emails
        for span in find_spans(mail.text)
    ]
    assert rows
    return rows


@pytest.mark.parametrize(
    ("job", "pattern", "label"),
    [
        (detection.detect_phones, naive.PHONE, "PHONE"),
        (detection.detect_dates, naive.DATE, "DATE"),
        (detection.tag_date_phrases, naive.DATE_PHRASE, "DATE"),
    ],
    ids=["phones", "dates", "date_phrases"],
)
def test_built_in_patterns(spark, archive, job, pattern, label):
    expected = expected_span_rows(
        archive, lambda text: naive.find_regex_spans(pattern, text, label)
    )
    assert_rows(job(spark, archive.folder), SPAN_ROW_SCHEMA, expected)


def test_detect_rules(spark, archive, caplog):
    resolved = expected_span_rows(
        archive, lambda text: naive.resolve_overlaps(archive.rule_matches(text))
    )
    with caplog.at_level(logging.WARNING, "inkmask"):
        result = detection.detect_rules(spark, archive.folder)
    assert len(caplog.records) == len(archive.pattern_rules) - len(archive.usable_rules)
    assert_rows(
        result,
        "mail_id bigint, start_char int, end_char int, rule_id bigint, label string, surface string",
        [
            (mail_id, start, end, rule_id, label, surface)
            for mail_id, start, end, label, surface, rule_id in resolved
        ],
    )


@pytest.mark.parametrize(
    ("job", "labels"),
    [
        (detection.tag_persons, {"PERSON"}),
        (detection.tag_places, naive.LOCATION_LABELS),
    ],
)
def test_lexicon_terms(spark, archive, job, labels):
    matcher = naive.TermMatcher(
        (e.term, e.label) for e in archive.lexicon if e.tier == 1 and e.label in labels
    )
    expected = expected_span_rows(
        archive, lambda text: naive.resolve_overlaps(matcher.find(text))
    )
    assert_rows(job(spark, archive.folder), SPAN_ROW_SCHEMA, expected)


def test_tag_directory_terms_via_join(spark, archive):
    entries = archive.lexicon + archive.directory_terms
    matcher = naive.TermMatcher(
        (e.term, e.label)
        for e in entries
        if e.tier == 1 and e.label in naive.SENSITIVE_LABELS
    )
    expected = expected_span_rows(
        archive, lambda text: naive.resolve_overlaps(matcher.find(text))
    )
    assert_rows(
        detection.tag_directory_terms(spark, archive.folder, broadcast_limit=0),
        SPAN_ROW_SCHEMA,
        expected,
    )


def test_tag_tokens(spark, archive):
    expected = expected_span_rows(archive, archive.redaction.tokens)
    assert {row[3] for row in expected} == naive.TOKEN_TAGS
    assert_rows(detection.tag_tokens(spark, archive.folder), SPAN_ROW_SCHEMA, expected)


def test_name_candidates(spark, archive):
    spans = expected_span_rows(
        archive, lambda text: naive.find_regex_spans(naive.CANDIDATE, text)
    )
    assert_rows(
        detection.name_candidates(spark, archive.folder),
        "mail_id bigint, start_char int, end_char int, surface string",
        [(mail_id, start, end, surface) for mail_id, start, end, _, surface in spans],
    )


def test_confirm_candidates(spark, archive):
    assert_rows(
        detection.confirm_candidates(spark, archive.folder),
        "mail_id bigint, candidate_start int, start_char int, end_char int, label string, surface string",
        [
            (mail_id, start, *term)
            for mail_id, start, term in expected_span_rows(
                archive, archive.redaction.confirmed
            )
        ],
    )


def test_apply_recognizer(spark, archive):
    expected = expected_span_rows(archive, naive.titled_names)
    assert_rows(
        detection.apply_recognizer(spark, archive.folder), SPAN_ROW_SCHEMA, expected
    )


def test_apply_recognizer_in_windows(spark, archive):
    tags = dict.fromkeys(["Mr.", "Ms.", "Mx.", "Dr."], "B-PER") | dict.fromkeys(
        ["Lake", "Mount", "Port"], "B-LOC"
    )

    def tag_whole_text(text):
        words = naive.find_regex_spans(r"[^ \t\r\n]+", text)
        return [
            word._replace(label=tags[cue.surface])
            for cue, word in pairwise(words)
            if cue.surface in tags
        ]

    expected = expected_span_rows(archive, tag_whole_text)
    assert_rows(
        detection.apply_recognizer_in_windows(spark, archive.folder),
        SPAN_ROW_SCHEMA,
        expected,
    )


def test_rule_hit_counts(spark, archive):
    n_matches = Counter()
    n_mails = Counter()
    n_kept = Counter()
    for mail in archive.emails:
        matches = archive.rule_matches(mail.text)
        n_matches.update(match[-1] for match in matches)
        n_mails.update({match[-1] for match in matches})
        n_kept.update(match[-1] for match in naive.resolve_overlaps(matches))
    assert_rows(
        detection.rule_hit_counts(spark, archive.folder),
        "rule_id bigint, label string, status string, n_matches bigint, n_mails bigint, n_kept bigint",
        [
            (
                r.rule_id,
                r.label,
                expected_rule_status(r),
                n_matches[r.rule_id],
                n_mails[r.rule_id],
                n_kept[r.rule_id],
            )
            for r in archive.pattern_rules
        ],
    )
