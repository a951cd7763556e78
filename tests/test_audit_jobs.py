import re
from collections import defaultdict
from itertools import takewhile

from inkmask.plans import audits
from tests.support import naive
from tests.support.archive import assert_rows, group_by_key


def get_aligned_releases(archive):
    """Return (release, original) pairs where both texts are non-null and have the same length."""
    pairs = [
        (release, archive.text_of(release.mail_id))
        for release in archive.legacy_outputs
    ]
    return [
        (r, original)
        for r, original in pairs
        if None not in (r.text, original) and len(r.text) == len(original)
    ]


def test_audit_leaks(spark, archive):
    assert_rows(
        audits.audit_leaks(spark, archive.folder),
        "release_id bigint, mail_id bigint, start_char int, end_char int, label string, surface string",
        [
            (release.release_id, release.mail_id, *leak)
            for release in archive.legacy_outputs
            for leak in archive.redaction.entities(release.text)
        ],
    )


def test_review_queue(spark, archive):
    expected = []
    for mailbox, releases in group_by_key(
        archive.legacy_outputs, lambda release: release.mailbox
    ).items():
        leaks = {
            r.release_id: [leak.surface for leak in archive.redaction.entities(r.text)]
            for r in releases
        }
        queue = sorted(
            (-len(set(values)), -len(values), i)
            for i, values in leaks.items()
            if values
        )
        expected += [
            (i, mailbox, rank, -n_values, -n)
            for rank, (n_values, n, i) in enumerate(queue[:10], 1)
        ]
    schema = "release_id bigint, mailbox string, queue_rank int, n_values bigint, n_leaks bigint"
    assert_rows(audits.review_queue(spark, archive.folder), schema, expected)


def test_verify_output_integrity(spark, archive):
    expected = []
    for release in archive.legacy_outputs:
        redacted, original = release.text, archive.text_of(release.mail_id)
        altered_positions = [
            p
            for p, (c, o) in enumerate(zip(redacted or "", original or ""))
            if c not in (o, naive.MASK_CHAR)
        ]
        if release.mail_id not in archive.mails:
            status = "no_source"
        elif None in (redacted, original):
            status = "null_text"
        elif len(redacted) != len(original):
            status = "wrong_length"
        else:
            status = (
                "altered"
                if altered_positions
                else "unmasked" if redacted == original else "ok"
            )
        expected.append(
            (
                release.release_id,
                release.mail_id,
                status,
                min(altered_positions, default=None),
            )
        )
    schema = "release_id bigint, mail_id bigint, status string, first_bad_char int"
    assert_rows(audits.verify_output_integrity(spark, archive.folder), schema, expected)


def test_recover_masked_runs(spark, archive):
    expected = [
        (release.release_id, run.start, run.end, original[run.start : run.end])
        for release, original in get_aligned_releases(archive)
        for run in naive.find_regex_spans(f"{naive.MASK_CHAR}+", release.text)
    ]
    schema = "release_id bigint, start_char int, end_char int, original string"
    assert_rows(audits.recover_masked_runs(spark, archive.folder), schema, expected)


def test_compare_with_legacy(spark, archive):
    expected = []
    for release, original in get_aligned_releases(archive):
        old, new = (
            naive.masked_positions(text) - naive.masked_positions(original)
            for text in (release.text, archive.redacted(original))
        )
        expected.append(
            (
                release.release_id,
                release.mail_id,
                len(old & new),
                len(old - new),
                len(new - old),
            )
        )
    schema = "release_id bigint, mail_id bigint, n_both bigint, n_old_only bigint, n_new_only bigint"
    assert_rows(audits.compare_with_legacy(spark, archive.folder), schema, expected)


def test_header_exposure(spark, archive):
    flags_by_field = defaultdict(list)
    for release in archive.legacy_outputs:
        lines = list(takewhile(bool, (release.text or "").split("\n")))
        fields = [re.fullmatch("([A-Za-z-]+):(.*)", line) for line in lines]
        for i, field in enumerate(fields):
            if field and fields[0]:
                continuation_lines = takewhile(
                    lambda line: line[0] in " \t", lines[i + 1 :]
                )
                value = "\n".join([field[2], *continuation_lines])
                flags = (
                    True,
                    naive.MASK_CHAR in value,
                    bool(re.search(naive.DATE, value)),
                    "@" in value,
                )
                flags_by_field[field[1].lower()].append(flags)
    assert_rows(
        audits.header_exposure(spark, archive.folder),
        "field string, n_fields bigint, n_masked bigint, n_with_date bigint, n_with_address bigint",
        [(field, *map(sum, zip(*values))) for field, values in flags_by_field.items()],
    )


def test_uncovered_identifiers(spark, archive):
    matches_by_label = defaultdict(list)
    for mail in archive.emails:
        for _, _, label, surface, _ in naive.resolve_overlaps(
            archive.rule_matches(archive.redacted(mail.text))
        ):
            matches_by_label[label].append((mail.mail_id, surface, mail.mailbox))
    assert_rows(
        audits.uncovered_identifiers(spark, archive.folder),
        "label string, n_spans bigint, n_mails bigint, n_values bigint, n_mailboxes bigint",
        [
            (label, len(rows), *(len(set(column) - {None}) for column in zip(*rows)))
            for label, rows in matches_by_label.items()
        ],
    )


def test_parse_stats_reports(spark, archive):
    expected = []
    for release in archive.legacy_outputs:
        lines = (release.report or "").split("\n")
        path = next(
            (
                line.removeprefix("File: ")
                for line in lines
                if line.startswith("File: ")
            ),
            None,
        )
        for line_no, line in enumerate(lines, 1):
            label = line.partition(":")[0]
            numbers = re.findall("[0-9]{1,9}", line)
            if not numbers or not re.fullmatch("[A-Z_-]+", label):
                continue
            pairs = list(zip(numbers[1::2], numbers[2::2]))
            formatted_pairs = ", ".join(f"({start}, {end})" for start, end in pairs)
            count = (
                f"{{'count': {numbers[0]}, 'indices': [{formatted_pairs}]}}"
                if pairs
                else numbers[0]
            )
            if line == f"{label}: {count} occurrences":
                offsets = ",".join(map("-".join, pairs)) or None
                expected.append(
                    (release.release_id, line_no, path, label, int(numbers[0]), offsets)
                )
    schema = "release_id bigint, line_no int, out_path string, label string, n bigint, offsets string"
    assert_rows(audits.parse_stats_reports(spark, archive.folder), schema, expected)
