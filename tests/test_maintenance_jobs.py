from datetime import date

from inkmask.plans import maintenance
from inkmask.sources.tables import KeyedTable, Table
from tests.support import naive
from tests.support.archive import assert_rows, group_by_key, expected_output_path

UPSERT_SCHEMA = (
    "mail_id bigint, mailbox string, delivery_id bigint, action string, redacted string"
)


def generation_sizes(spark, path):
    """Return the row count of each write to a table, oldest first."""
    return [
        spark.read.parquet(generation.path).count()
        for generation in reversed(Table(spark, str(path)).current())
    ]


def expected_upserted_rows(archive):
    rows = {
        m.mail_id: (m.mail_id, m.mailbox, None, "kept", archive.redacted(m.text))
        for m in archive.emails
    }
    for d in archive.latest_deliveries:
        action = "replaced" if d.mail_id in archive.mails else "inserted"
        rows[d.mail_id] = (
            d.mail_id,
            d.mailbox,
            d.delivery_id,
            action,
            archive.redacted(d.text),
        )
    return rows.values()


def test_redact_resume_after_stop(spark, archive, tmp_path):
    assert_rows(
        maintenance.redact_resume_after_stop(spark, archive.folder, str(tmp_path)),
        "mail_id bigint, mailbox string, redacted string",
        [
            (mail.mail_id, mail.mailbox, archive.redacted(mail.text))
            for mail in archive.emails
        ],
    )
    n_before_stop, n_after_resume = generation_sizes(spark, tmp_path)
    assert n_before_stop > 0 and n_after_resume > 0


def test_upsert_redacted_archive(spark, archive, tmp_path):
    result = maintenance.upsert_redacted_archive(spark, archive.folder, str(tmp_path))
    assert_rows(result, UPSERT_SCHEMA, expected_upserted_rows(archive))
    assert generation_sizes(spark, tmp_path) == [
        len(archive.emails),
        len(archive.latest_deliveries),
    ]


def test_repeated_upsert_writes_no_rows(spark, odd_archive, tmp_path):
    maintenance.upsert_redacted_archive(spark, odd_archive.folder, str(tmp_path))
    result = maintenance.upsert_redacted_archive(
        spark, odd_archive.folder, str(tmp_path)
    )
    assert_rows(result, UPSERT_SCHEMA, expected_upserted_rows(odd_archive))
    assert generation_sizes(spark, tmp_path)[2:] == [0]


def test_refresh_after_lexicon_update(spark, archive, tmp_path):
    baseline = naive.ReferenceRedactor(
        [
            e
            for e in archive.lexicon
            if e.added_on is None or e.added_on < date(2023, 1, 1)
        ]
    )
    expected = []
    for mail in archive.emails:
        old = naive.masked_positions(baseline.run(mail.text).redacted)
        new = naive.masked_positions(archive.redacted(mail.text))
        if old != new:
            expected.append(
                (
                    mail.mail_id,
                    archive.redacted(mail.text),
                    len(new - old),
                    len(old - new),
                )
            )
    assert expected
    assert_rows(
        maintenance.refresh_after_lexicon_update(spark, archive.folder, str(tmp_path)),
        "mail_id bigint, redacted string, n_newly_masked bigint, n_newly_visible bigint",
        expected,
    )
    assert_rows(
        KeyedTable(spark, str(tmp_path), "mail_id").read(),
        "mail_id bigint, redacted string",
        [(mail.mail_id, archive.redacted(mail.text)) for mail in archive.emails],
    )


def test_repair_legacy_outputs(spark, archive):
    repaired = [
        (release, archive.redacted(release.text)) for release in archive.legacy_outputs
    ]
    assert_rows(
        maintenance.repair_legacy_outputs(spark, archive.folder),
        "release_id bigint, repaired string, n_added bigint",
        [
            (release.release_id, text, naive.count_changed_chars(release.text, text))
            for release, text in repaired
        ],
    )


def test_redact_until_stable(spark, archive):
    expected = []
    for mail in archive.emails:
        text, n_rounds = mail.text, 0
        while archive.redacted(text) != text:
            text = archive.redacted(text)
            n_rounds = n_rounds + 1
        expected.append(
            (
                mail.mail_id,
                text,
                n_rounds,
                naive.count_changed_chars(archive.redacted(mail.text), text),
            )
        )
    assert any(row[2] > 1 for row in expected)
    schema = "mail_id bigint, redacted string, n_rounds int, n_extra bigint"
    assert_rows(
        maintenance.redact_until_stable(spark, archive.folder), schema, expected
    )


def test_rerun_replacing_outputs(spark, archive):
    expected = []
    for path, mails in group_by_key(
        archive.emails, lambda mail: expected_output_path(mail.path)
    ).items():
        outcomes = [archive.redaction.run(mail.text) for mail in mails]
        n_reported = sum(
            len(outcome.entities) + len(outcome.tokens) for outcome in outcomes
        )
        expected += [
            (mail.mail_id, archive.redacted(mail.text), path, len(mails), n_reported)
            for mail in mails
        ]
    assert_rows(
        maintenance.rerun_replacing_outputs(spark, archive.folder),
        "mail_id bigint, redacted string, out_path string, n_blocks bigint, n_reported bigint",
        expected,
    )
