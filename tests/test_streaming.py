"""Streaming job tests: input is split randomly into three micro-batches, with a crash before the second commits."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from inkmask import Redactor, labels_for, streaming
from inkmask.plans.common import build_archive_redactor
from tests.support import naive
from tests.support.archive import (
    assert_rows,
    decode,
    group_by_key,
    expected_output_path,
    report,
)

N_BATCHES = 3


@pytest.fixture
def stream_of(spark, archive, tmp_path):
    def make_shuffled_stream(name):
        table = pq.read_table(f"{archive.folder}/{name}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
        (tmp_path / name).mkdir()
        for batch_id in range(N_BATCHES):
            pq.write_table(
                table.take(shuffled_indices[batch_id::N_BATCHES]),
                tmp_path / name / f"{batch_id}.parquet",
            )
        return streaming.read_stream(
            spark, str(tmp_path / name), name, files_per_batch=1
        )

    return make_shuffled_stream


@pytest.fixture
def redactor(spark, archive):
    return build_archive_redactor(spark, archive.folder)


def run_with_crash_recovery(job):
    """Crash the job after a batch is written but before Spark commits it, then restart and return the result.

    The job's tables are compacted before the restart, which must not cause the replayed batch to be written twice.
    """

    def store_and_crash(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("crash made up for the test")

    with pytest.raises(StreamingQueryException, match="crash made up for the test"):
        replace(job, store_batch=store_and_crash).catch_up()
    job.compact()
    return job.catch_up()


def test_redact_file_stream(archive, stream_of, redactor, tmp_path):
    expected = []
    for file in archive.mail_files:
        status, text = decode(file.content)
        result = archive.redaction.run(text)
        block = (
            report(expected_output_path(file.path), result) if status == "ok" else None
        )
        expected.append((file.path, status, result.redacted, block))
    job = streaming.redact_file_stream(
        stream_of("mail_files"), redactor, f"{tmp_path}/output"
    )
    assert_rows(
        run_with_crash_recovery(job),
        "path string, status string, redacted string, report string",
        expected,
    )


def test_redact_feed(archive, stream_of, redactor, tmp_path):
    results = [
        (delivery, archive.redaction.run(delivery.text))
        for delivery in set(archive.mail_feed)
    ]
    assert len(results) < len(archive.mail_feed)
    assert_rows(
        run_with_crash_recovery(
            streaming.redact_feed(
                stream_of("mail_feed"), redactor, f"{tmp_path}/output"
            )
        ),
        "delivery_id bigint, mail_id bigint, redacted string, n_entities bigint, n_tokens bigint",
        [
            (d.delivery_id, d.mail_id, r.redacted, len(r.entities), len(r.tokens))
            for d, r in results
        ],
    )


def test_upsert_feed(archive, stream_of, redactor, tmp_path):
    assert_rows(
        run_with_crash_recovery(
            streaming.upsert_feed(
                stream_of("mail_feed"), redactor, f"{tmp_path}/output"
            )
        ),
        "mail_id bigint, delivery_id bigint, mailbox string, redacted string",
        [
            (d.mail_id, d.delivery_id, d.mailbox, archive.redacted(d.text))
            for d in archive.latest_deliveries
        ],
    )


def test_count_daily_labels(archive, stream_of, redactor, tmp_path):
    delivery_ids_by_group = defaultdict(list)
    for delivery in set(archive.mail_feed):
        for entity in archive.redaction.entities(delivery.text):
            delivery_ids_by_group[delivery.changed_at.date(), entity.label].append(
                delivery.delivery_id
            )
    assert_rows(
        run_with_crash_recovery(
            streaming.count_daily_labels(
                stream_of("mail_feed"), redactor, f"{tmp_path}/output"
            )
        ),
        "day date, label string, n bigint, n_deliveries bigint",
        [
            (*group, len(delivery_ids), len(set(delivery_ids)))
            for group, delivery_ids in delivery_ids_by_group.items()
        ],
    )


def test_watch_leaks(archive, stream_of, redactor, tmp_path):
    leak_counts = {
        release: len(archive.redaction.entities(release.text))
        for release in archive.legacy_outputs
    }
    leaking_releases = sorted(
        filter(leak_counts.get, leak_counts), key=lambda release: release.released_at
    )
    incidents = []
    for releases in group_by_key(
        leaking_releases, lambda release: release.mailbox
    ).values():
        for previous, release in zip([None, *releases], releases):
            if (
                previous is None
                or release.released_at - previous.released_at > timedelta(hours=12)
            ):
                incidents.append([])
            incidents[-1].append(release)
    expected = [
        (
            min(release.release_id for release in releases),
            releases[0].mailbox,
            releases[0].released_at.date(),
            (releases[-1].released_at - releases[0].released_at)
            // timedelta(seconds=1),
            len(releases),
            sum(map(leak_counts.get, releases)),
        )
        for releases in incidents
    ]
    assert_rows(
        run_with_crash_recovery(
            streaming.watch_leaks(
                stream_of("legacy_outputs"), redactor, f"{tmp_path}/output"
            )
        ),
        "incident_id bigint, mailbox string, first_day date, "
        "duration_seconds bigint, n_releases bigint, n_leaks bigint",
        expected,
    )


def test_mask_with_model_stream(archive, stream_of, tmp_path):
    expected = []
    for mail in archive.emails:
        predictions = [
            e
            for e in archive.entities_of[mail.mail_id]
            if mail.received_at and e.tagged_at
        ]
        on_time_predictions = [
            e
            for e in predictions
            if timedelta(0) <= e.tagged_at - mail.received_at <= timedelta(hours=1)
        ]
        ranges = [
            (e.start_char, e.end_char)
            for e in on_time_predictions
            if e.label in naive.SENSITIVE_LABELS
        ]
        result = (
            ("released", naive.mask_by_offset(mail.text, ranges))
            if on_time_predictions
            else ("held", None)
        )
        expected.append((mail.mail_id, *result))
    job = streaming.mask_with_model_stream(
        stream_of("emails"), stream_of("model_entities"), f"{tmp_path}/output"
    )
    assert_rows(
        run_with_crash_recovery(job),
        "mail_id bigint, status string, redacted string",
        expected,
    )


@pytest.fixture
def opened(monkeypatch):
    """Track the input files of every table read through DataFrameReader.load or DataFrameReader.parquet."""
    files = set()

    def track_input_files(read):
        def wrapper(*args, **kwargs):
            df = read(*args, **kwargs)
            files.update(file.removeprefix("file://") for file in df.inputFiles())
            return df

        return wrapper

    for method in ("load", "parquet"):
        monkeypatch.setattr(
            DataFrameReader, method, track_input_files(getattr(DataFrameReader, method))
        )
    return files


def test_frequent_batches_read_bounded_history_and_include_late_rows(
    spark, tmp_path, opened
):
    emails_df, entities_df = (
        streaming.read_stream(spark, str(tmp_path), name)
        for name in ("emails", "model_entities")
    )
    job = streaming.mask_with_model_stream(
        emails_df, entities_df, f"{tmp_path}/output", patience=timedelta(minutes=10)
    )
    start, rows_read = datetime(2020, 1, 1), []

    def make_mail(mail_id):
        return (
            mail_id,
            True,
            start + timedelta(seconds=10 * mail_id),
            "Ann Lee",
            None,
            None,
            None,
        )

    def make_prediction(mail_id):
        return (
            mail_id,
            False,
            make_mail(mail_id)[2] + timedelta(minutes=5),
            None,
            0,
            3,
            "PERSON",
        )

    def process_batch(rows):
        opened.clear()
        job.store_batch(
            spark.createDataFrame(rows, job.stream.schema.toNullable()).coalesce(1),
            len(rows_read),
        )
        rows_read.append(
            sum(pq.read_metadata(file).num_rows for file in opened if "/inbox/" in file)
        )

    # Each five-minute batch has 30 emails and predictions for the previous 30. The prediction for email 7 arrives late.
    for first_id in range(0, 240, 30):
        process_batch(
            [
                *map(make_mail, range(first_id, first_id + 30)),
                *(make_prediction(n) for n in range(first_id - 30, first_id) if n != 7),
            ]
        )
    process_batch([make_prediction(7)])
    assert rows_read[4:6] == rows_read[6:8] and max(rows_read) <= 4 * 60
    assert rows_read[8] < max(rows_read) / 2
    expected = [
        (n, "released", "███ Lee") if n < 210 else (n, "held", None) for n in range(240)
    ]
    assert_rows(
        job.result(), "mail_id bigint, status string, redacted string", expected
    )


@pytest.mark.parametrize(
    "name", ["upsert_feed", "watch_leaks", "mask_with_model_stream"]
)
def test_batch_io_does_not_grow_with_history(spark, tmp_path, opened, name):
    def read_source(table):
        return streaming.read_stream(spark, str(tmp_path), table)

    phone_redactor = Redactor(labels=labels_for(phones=True))
    output_dir = tmp_path / "output"
    inputs = {
        "upsert_feed": (read_source("mail_feed"), phone_redactor),
        "watch_leaks": (read_source("legacy_outputs"), phone_redactor),
        "mask_with_model_stream": (
            read_source("emails"),
            read_source("model_entities"),
        ),
    }
    job = getattr(streaming, name)(*inputs[name], str(output_dir))

    io_row_counts = []
    for batch_id in range(6):
        expr_by_type = {
            "bigint": "id",
            "int": "1",
            "string": "'202-555-0101'",
            "boolean": "true",
        }
        expr_by_type["timestamp_ntz"] = (
            f"TIMESTAMP_NTZ '{datetime(2020, 1, 1) + timedelta(days=28 * batch_id)}'"
        )
        columns = (
            f"{expr_by_type[dtype]} AS {column}" for column, dtype in job.stream.dtypes
        )
        batch_df = spark.range(
            10 * batch_id, 10 * batch_id + 10, numPartitions=1
        ).selectExpr(*columns)
        if "is_mail" in batch_df.columns:
            batch_df = batch_df.union(
                batch_df.where("mail_id % 2 = 0").replace(True, False)
            )
        existing_files = set(output_dir.rglob("*.parquet"))
        opened.clear()
        job.store_batch(batch_df, batch_id)
        read_and_written_files = (
            opened,
            set(output_dir.rglob("*.parquet")) - existing_files,
        )
        io_row_counts.append(
            [
                sum(pq.read_metadata(file).num_rows for file in files)
                for files in read_and_written_files
            ]
        )
    assert io_row_counts[0][1] > 0 and io_row_counts == [io_row_counts[0]] * 6
