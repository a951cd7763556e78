import re
from collections import Counter, defaultdict
from itertools import pairwise

from inkmask.plans import statistics
from tests.support import naive
from tests.support.archive import (
    assert_rows,
    group_by_key,
    expected_output_path,
    ratio,
    report,
    read_stats_blocks,
)


def run_reference_redaction(archive):
    return [(mail, archive.redaction.run(mail.text)) for mail in archive.emails]


def test_entity_stats(spark, archive):
    expected = [
        (
            mail.mail_id,
            label,
            len(spans),
            ",".join(f"{span.start}-{span.end}" for span in spans),
        )
        for mail, result in run_reference_redaction(archive)
        for label, spans in group_by_key(
            result.entities, lambda entity: entity.label
        ).items()
    ]
    schema = "mail_id bigint, label string, n bigint, offsets string"
    assert_rows(statistics.entity_stats(spark, archive.folder), schema, expected)


def test_token_stats(spark, archive):
    expected = [
        (mail.mail_id, *label_count)
        for mail, result in run_reference_redaction(archive)
        for label_count in Counter(token.label for token in result.tokens).items()
    ]
    assert_rows(
        statistics.token_stats(spark, archive.folder),
        "mail_id bigint, label string, n bigint",
        expected,
    )


def test_stats_report(spark, archive, tmp_path):
    expected = [
        (
            m.mail_id,
            expected_output_path(m.path),
            report(expected_output_path(m.path), result),
        )
        for m, result in run_reference_redaction(archive)
    ]
    report_df = statistics.stats_report(spark, archive.folder, str(tmp_path))
    assert_rows(report_df, "mail_id bigint, out_path string, report string", expected)
    assert read_stats_blocks(tmp_path) == sorted(block for _, _, block in expected)


def test_write_stats(spark, odd_archive):
    blocks = [
        report(expected_output_path(mail.path), result)
        for mail, result in run_reference_redaction(odd_archive)
    ]
    lines = [(line,) for block in blocks for line in block.split("\n")]
    assert_rows(statistics.write_stats(spark, odd_archive.folder), "line string", lines)


def test_label_totals(spark, archive):
    mail_ids_by_group = defaultdict(list)
    for mail, result in run_reference_redaction(archive):
        for span in result.entities + result.tokens:
            mail_ids_by_group["mailbox_label", mail.mailbox, span.label].append(
                mail.mail_id
            )
            mail_ids_by_group["mailbox", mail.mailbox, None].append(mail.mail_id)
            mail_ids_by_group["label", None, span.label].append(mail.mail_id)
            mail_ids_by_group["all", None, None].append(mail.mail_id)
    assert_rows(
        statistics.label_totals(spark, archive.folder),
        "level string, mailbox string, label string, n bigint, n_mails bigint",
        [
            (*group, len(mail_ids), len(set(mail_ids)))
            for group, mail_ids in mail_ids_by_group.items()
        ],
    )


def test_masked_share_by_month(spark, archive):
    expected = []
    by_month = group_by_key(
        archive.emails,
        lambda mail: (mail.mailbox, mail.received_at and f"{mail.received_at:%Y-%m}"),
    )
    for group, mails in by_month.items():
        change_counts = [
            [
                naive.count_changed_chars(*stage_pair)
                for stage_pair in pairwise(archive.redaction.run(m.text).stages)
            ]
            for m in mails
        ]
        pass_totals = [sum(column) for column in zip(*change_counts)]
        n_chars = sum(len(mail.text or "") for mail in mails)
        expected.append(
            (
                *group,
                len(mails),
                n_chars,
                *pass_totals,
                ratio(sum(pass_totals), n_chars),
            )
        )
    assert_rows(
        statistics.masked_share_by_month(spark, archive.folder),
        "mailbox string, month string, n_mails bigint, n_chars bigint, "
        "n_pass1 bigint, n_pass2 bigint, n_pass3 bigint, masked_share double",
        expected,
    )


def test_top_masked_values(spark, archive):
    mail_ids_by_label = defaultdict(lambda: defaultdict(list))
    for mail, result in run_reference_redaction(archive):
        for entity in result.entities:
            mail_ids_by_label[entity.label][entity.surface].append(mail.mail_id)
    expected = []
    for label, mail_ids_by_surface in mail_ids_by_label.items():
        ranked = sorted(
            (-len(set(mail_ids)), -len(mail_ids), surface)
            for surface, mail_ids in mail_ids_by_surface.items()
        )
        expected += [
            (label, rank, surface, -m, -n)
            for rank, (m, n, surface) in enumerate(ranked[:20], 1)
        ]
    schema = "label string, value_rank int, surface string, n_mails bigint, n bigint"
    assert_rows(statistics.top_masked_values(spark, archive.folder), schema, expected)


def test_collateral_masking(spark, archive):
    counts_by_surface = defaultdict(list)
    for mail, result in run_reference_redaction(archive):
        padded = f" {mail.text} "
        for surface, n_detected in Counter(
            entity.surface for entity in result.entities
        ).items():
            matches = naive.find_regex_spans(re.escape(surface), mail.text)
            n_inside_word = sum(
                naive.is_alnum(padded[match.start])
                or naive.is_alnum(padded[match.end + 1])
                for match in matches
            )
            counts_by_surface[surface].append(
                (1, n_detected, len(matches), n_inside_word)
            )
    totals = [
        (surface, *map(sum, zip(*counts)))
        for surface, counts in counts_by_surface.items()
    ]
    assert_rows(
        statistics.collateral_masking(spark, archive.folder),
        "surface string, n_mails bigint, n_detected bigint, n_occurrences bigint, n_inside_word bigint",
        [row for row in totals if row[3] > row[2]],
    )
