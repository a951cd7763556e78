import logging
from collections import Counter
from fnmatch import fnmatchcase

import pytest

from inkmask.operators import file_jobs
from inkmask.plans import files
from inkmask.plans.common import build_archive_redactor
from inkmask.sources.archive import read_table
from tests.support import naive
from tests.support.archive import (
    assert_rows,
    decode,
    flagged_labels,
    expected_output_path,
    report,
    read_stats_blocks,
)

ALL_CATEGORIES = {"names": True, "dates": True, "phones": True, "address": True}


@pytest.fixture
def mail_folder(archive, tmp_path):
    """Write the archive's raw files to disk, using dangling symlinks to simulate unreadable files."""
    for file in archive.mail_files:
        path = tmp_path / "input" / file.path
        path.parent.mkdir(parents=True, exist_ok=True)
        if file.content is None:
            path.symlink_to(tmp_path / "nowhere")
        else:
            path.write_bytes(file.content)
    return str(tmp_path / "input")


def size(content):
    return None if content is None else len(content)


def read_folder_contents(folder):
    return {file.name: file.read_bytes().decode() for file in folder.iterdir()}


def matches_glob(pattern, path):
    if not pattern:
        return False
    if not set(pattern) & set("*?[") and path.startswith(f"{pattern}/"):
        pattern += "/*"
    segments = list(zip(pattern.split("/"), path.split("/")))
    return pattern.count("/") == path.count("/") and all(
        fnmatchcase(name, segment) and (segment[:1] == "." or name[:1] != ".")
        for segment, name in segments
    )


def expected_files_by_output_path(mail_files, output_dir="out"):
    """Map each output path to the decodable input file expected to be written there."""
    return {
        expected_output_path(file.path, output_dir): file
        for file in sorted(mail_files)
        if decode(file.content)[0] == "ok"
    }


def find_invalid_utf8_byte(content):
    try:
        (content or b"").decode()
    except UnicodeDecodeError as error:
        return error.start
    return None


def test_scan_by_glob(spark, archive):
    expected = [
        (request.run_id, file.path, size(file.content))
        for request in archive.run_requests
        for file in archive.mail_files
        if matches_glob(request.input_glob, file.path)
    ]
    assert_rows(
        files.scan_by_glob(spark, archive.folder),
        "run_id bigint, path string, n_bytes bigint",
        expected,
    )


def test_output_names(spark, archive):
    n_sharing = Counter(expected_output_path(file.path) for file in archive.mail_files)
    assert_rows(
        files.output_names(spark, archive.folder),
        "path string, out_path string, n_sharing bigint",
        [
            (
                file.path,
                expected_output_path(file.path),
                n_sharing[expected_output_path(file.path)],
            )
            for file in archive.mail_files
        ],
    )


def test_decode_documents(spark, archive):
    decoded = [(file, *decode(file.content)) for file in archive.mail_files]
    assert_rows(
        files.decode_documents(spark, archive.folder),
        "path string, status string, n_bytes bigint, text string",
        [
            (file.path, status, size(file.content), text)
            for file, status, text in decoded
        ],
    )


def test_export_redacted_mails_round_trip(spark, odd_archive):
    assert_rows(
        files.export_redacted_mails(spark, odd_archive.folder),
        "path string, redacted string",
        [
            (f"{m.mail_id}.censored", odd_archive.redacted(m.text))
            for m in odd_archive.emails
            if m.text is not None
        ],
    )


def test_ingest_files(spark, archive, mail_folder, tmp_path):
    decoded = [(file, *decode(file.content)) for file in archive.mail_files]
    expected = [
        (file.path, status, size(file.content), size(text), text)
        for file, status, text in decoded
    ]
    assert_rows(
        file_jobs.ingest_files(spark, mail_folder, f"{tmp_path}/tables"),
        "path string, status string, n_bytes bigint, n_chars bigint, text string",
        expected,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/tables/quarantine"),
        "path string, status string, n_bytes bigint",
        [row[:3] for row in expected if row[1] != "ok"],
    )


def test_redact_files(spark, archive, mail_folder, tmp_path, caplog):
    written = expected_files_by_output_path(archive.mail_files)
    expected = []
    for file in archive.mail_files:
        (status, text), target = decode(file.content), expected_output_path(file.path)
        if status == "ok":
            outcome = archive.redaction.run(text)
            status = "written" if written[target] is file else "collided"
            expected.append(
                (file.path, status, target, outcome.redacted, report(target, outcome))
            )
        else:
            expected.append((file.path, status, None, None, None))

    redactor = build_archive_redactor(spark, archive.folder)
    with caplog.at_level(logging.WARNING, "inkmask"):
        result = file_jobs.redact_files(
            spark,
            mail_folder,
            "out",
            stats_path="stats",
            redactor=redactor,
            base=str(tmp_path),
            **ALL_CATEGORIES,
        )

    assert_rows(
        result,
        "path string, status string, out_path string, redacted string, report string",
        expected,
    )
    written_rows = [row for row in expected if row[1] == "written"]
    assert read_folder_contents(tmp_path / "out") == {
        row[2].removeprefix("out/"): row[3] for row in written_rows
    }
    assert read_stats_blocks(tmp_path / "stats") == sorted(
        row[4] for row in written_rows
    )
    for status, n_files in Counter(
        row[1] for row in expected if row[1] != "written"
    ).items():
        assert f"{n_files} file(s) will not be written: {status}" in caplog.text
    skipped_df = spark.read.parquet(f"{tmp_path}/out-skipped").select("path", "reason")
    assert_rows(
        skipped_df,
        "path string, reason string",
        [row[:2] for row in expected if row[1] != "written"],
    )


def test_run_requests(spark, archive, mail_folder, tmp_path):
    root = tmp_path / "runs"
    requests = read_table(spark, archive.folder, "run_requests")
    result = file_jobs.run_requests(
        requests, mail_folder, str(root), build_archive_redactor(spark, archive.folder)
    )

    expected = []
    for run in archive.run_requests:
        if None in (run.input_glob, run.output_dir):
            expected.append((run.run_id, "rejected", 0, 0, 0, 0))
            assert not any(
                path and (root / path).exists()
                for path in (run.output_dir, run.stats_path)
            )
            continue
        matched = [
            file
            for file in archive.mail_files
            if matches_glob(run.input_glob, file.path)
        ]
        outcomes = {
            target: archive.redaction.run(decode(file.content)[1], flagged_labels(run))
            for target, file in expected_files_by_output_path(
                matched, run.output_dir
            ).items()
        }
        n_rejected = sum(decode(file.content)[0] != "ok" for file in matched)
        n_masked = sum(
            naive.count_changed_chars(outcome.stages[0], outcome.redacted)
            for outcome in outcomes.values()
        )
        expected.append(
            (run.run_id, "done", len(matched), n_rejected, len(outcomes), n_masked)
        )
        folder = root / run.output_dir.replace("../", "")
        assert read_folder_contents(folder) == {
            target.split("/")[-1]: outcome.redacted
            for target, outcome in outcomes.items()
        }
        if run.stats_path:
            assert read_stats_blocks(root / run.stats_path) == sorted(
                report(*item) for item in outcomes.items()
            )
    schema = "run_id bigint, status string, n_matched bigint, n_rejected bigint, n_written bigint, n_masked bigint"
    assert_rows(result, schema, expected)


def test_each_run_overwrites_its_stats_file(spark, archive, mail_folder, tmp_path):
    runs = [
        run
        for run in archive.run_requests
        if None not in (run.input_glob, run.output_dir, run.stats_path)
    ]
    stats_files = {
        run: tmp_path / f"runs/run-{run.run_id}" / run.stats_path for run in runs
    }
    for file in list(stats_files.values())[1:]:
        file.parent.mkdir(parents=True)
        file.write_text("File: old.censored\n")
    requests = read_table(spark, archive.folder, "run_requests")
    redactor = build_archive_redactor(spark, archive.folder)
    result = file_jobs.run_with_stats_files(
        requests, mail_folder, f"{tmp_path}/runs", redactor
    )

    expected = []
    for run, stats_file in stats_files.items():
        written = expected_files_by_output_path(
            [
                file
                for file in archive.mail_files
                if matches_glob(run.input_glob, file.path)
            ],
            run.output_dir,
        )
        outcomes = {
            t: archive.redaction.run(decode(f.content)[1], flagged_labels(run))
            for t, f in written.items()
        }
        expected += [
            (run.run_id, target, report(target, outcome))
            for target, outcome in outcomes.items()
        ]
        *blocks, trailing_text = stats_file.read_text().split("\n\n")
        assert trailing_text == "" and sorted(blocks) == sorted(
            report(*item)[:-1] for item in outcomes.items()
        )
        folder = tmp_path / f"runs/run-{run.run_id}" / run.output_dir.replace("../", "")
        assert read_folder_contents(folder) == {
            target.split("/")[-1]: outcome.redacted
            for target, outcome in outcomes.items()
        }
    assert_rows(result, "run_id bigint, out_path string, report string", expected)

    (tmp_path / f"taken/run-{runs[0].run_id}" / runs[0].stats_path).mkdir(parents=True)
    with pytest.raises(IsADirectoryError):
        file_jobs.run_with_stats_files(
            requests, mail_folder, f"{tmp_path}/taken", redactor
        )
    assert not any(path.is_file() for path in (tmp_path / "taken").rglob("*"))


def test_report_skipped(spark, archive, mail_folder, tmp_path):
    expected = []
    for run in (run for run in archive.run_requests if run.output_dir is not None):
        matched = [
            file
            for file in archive.mail_files
            if matches_glob(run.input_glob, file.path)
        ]
        written = expected_files_by_output_path(matched)
        for file in matched:
            if (status := decode(file.content)[0]) != "ok":
                expected.append(
                    (
                        run.run_id,
                        file.path,
                        status,
                        find_invalid_utf8_byte(file.content),
                        None,
                    )
                )
            elif (written_file := written[expected_output_path(file.path)]) is not file:
                expected.append(
                    (run.run_id, file.path, "collided", None, written_file.path)
                )
    assert {row[2] for row in expected} == {"unreadable", "invalid_utf8", "collided"}

    file_jobs.report_skipped(
        read_table(spark, archive.folder, "run_requests"),
        mail_folder,
        f"{tmp_path}/skipped",
    )
    schema = (
        "run_id bigint, path string, reason string, bad_byte bigint, kept_path string"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/skipped"), schema, expected)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["input", "skipped"]


def test_output_dir_is_sanitized_per_request_not_per_file(
    spark, odd_archive, tmp_path, monkeypatch
):
    original_confined = file_jobs.confined

    def sanitize_directory_only(path):
        if path.endswith(".censored"):
            raise ValueError("A Python step was spent on the path of each file.")
        return original_confined(path)

    monkeypatch.setattr(file_jobs, "confined", sanitize_directory_only)
    (tmp_path / "in").mkdir()
    # The phone number is synthetic.
    (tmp_path / "in/a.txt").write_text("call 555-010-0199")
    folders = {"../x//y/": "x/y", "/": "", "": "", "x/..": ""}
    rows = [
        (run_id, "*.txt", False, False, True, False, folder, "stats")
        for run_id, folder in enumerate(folders)
    ]
    requests = spark.createDataFrame(
        rows, read_table(spark, odd_archive.folder, "run_requests").schema
    )
    redactor = build_archive_redactor(spark, odd_archive.folder)
    file_jobs.run_with_stats_files(
        requests, f"{tmp_path}/in", f"{tmp_path}/out", redactor
    )
    for run_id, folder in enumerate(folders.values()):
        assert (
            tmp_path / f"out/run-{run_id}" / folder / "a.censored"
        ).read_bytes().decode() == "call ████████████"
