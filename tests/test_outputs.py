"""Tests for all-or-nothing replacement of multiple outputs. Emails and statistics blocks are synthetic."""

import os
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import functions as F

from inkmask import redact_files
from inkmask.__main__ import main
from inkmask.plans.redaction import redact_archive
from inkmask.sources import commit, folders
from inkmask.sources.folders import MountedFolder, RemoteFolder
from inkmask.sources.outputs import (
    Output,
    read_stats_files,
    replace_outputs,
    stats_output,
    write_stats,
)
from tests.support.odd_archive import write_archive


def run(spark, prefix, n_files):
    """Build a DataFrame that can be written as either a table or statistics blocks."""
    report = F.format_string(f"File: {prefix}%d\n", "id").alias("report")
    return spark.range(3 * n_files, numPartitions=n_files).select(report)


def write_test_outputs(df, root, few_files=0, failing=None):
    outputs = [
        Output(df, f"{root}/table[1]"),
        stats_output(df, f"{root}/stats{{2024}}*"),
        stats_output(df, f"{root}/_all[2024].gz", single_file=True),
    ]
    if failing is not None:
        failing_df = outputs[failing].rows.where(
            F.assert_true(F.spark_partition_id() == 0, F.lit("disk full")).isNull()
        )
        outputs[failing] = outputs[failing]._replace(rows=failing_df)
    return replace_outputs(*outputs, few_files=few_files)


def snapshot(root):
    return {str(path): path.is_file() and path.read_bytes() for path in root.rglob("*")}


def assert_stored_outputs(stored_dfs, root, prefix, n_files):
    blocks = [f"File: {prefix}{i}\n" for i in range(3 * n_files)]
    table, *texts = (sorted(row[0] for row in df.collect()) for df in stored_dfs)
    assert table == sorted(blocks)
    assert texts == [sorted(line for block in blocks for line in block.split("\n"))] * 2
    assert (root / "_all[2024].gz").read_text() == "".join(
        f"{block}\n" for block in blocks
    )
    assert not any(
        b"Secret" in (content or b"") or "_draft" in path
        for path, content in snapshot(root).items()
    )


def patch_folders(
    monkeypatch, *, remote=False, before_move=lambda source, target: None
):
    """Patch local folders to open as mounted or remote folders and call `before_move` before each move."""

    def open_location(location):
        root = location.removeprefix("file:")
        folder = (
            RemoteFolder(fs.LocalFileSystem(), root) if remote else MountedFolder(root)
        )
        original_move = folder.move
        folder.move = lambda source, target: before_move(
            source, target
        ) or original_move(source, target)
        return folder

    monkeypatch.setitem(folders.STORES, "file", open_location)


@pytest.mark.parametrize("remote", [False, True])
def test_executors_move_all_output_files_regardless_of_name(
    spark, tmp_path, monkeypatch, remote
):
    def require_task_context(source, target):
        if TaskContext.get() is None:
            raise RuntimeError("A file was moved outside a task.")

    write_test_outputs(run(spark, "Secret", 4), tmp_path, few_files=99)
    patch_folders(monkeypatch, remote=remote, before_move=require_task_context)
    assert_stored_outputs(
        write_test_outputs(run(spark, "new", 3), tmp_path), tmp_path, "new", 3
    )


def test_failed_write_preserves_all_previous_outputs(spark, tmp_path):
    write_test_outputs(run(spark, "old", 2), tmp_path, few_files=99)
    before = snapshot(tmp_path)
    for failing_index in range(3):
        with pytest.raises(Exception, match="disk full"):
            write_test_outputs(run(spark, "new", 2), tmp_path, failing=failing_index)
        assert {
            path: content
            for path, content in snapshot(tmp_path).items()
            if "_draft" not in path
        } == before


@pytest.mark.parametrize(
    ("few_files", "remote", "n_files"), [(0, False, 5), (99, False, 2), (99, True, 5)]
)
def test_failed_move_rolls_back_all_outputs(
    spark, tmp_path, monkeypatch, few_files, remote, n_files
):
    def fail_one_move(source, target):
        if target == "inkmask-00001.txt" and "/earlier/" not in source:
            raise PermissionError("not allowed")

    write_test_outputs(run(spark, "old", 3), tmp_path, few_files=99)
    before = snapshot(tmp_path)
    patch_folders(monkeypatch, remote=remote, before_move=fail_one_move)
    with pytest.raises(
        OSError, match="Nothing was replaced.*inkmask-00001.txt: not allowed"
    ):
        write_test_outputs(run(spark, "new", n_files), tmp_path, few_files)
    assert snapshot(tmp_path) == before


def test_incomplete_rollback_preserves_backups(spark, tmp_path, monkeypatch):
    def fail_commit_and_rollback(source, target):
        if target.endswith(".txt") or "/earlier/" in source:
            raise PermissionError("not allowed")

    write_test_outputs(run(spark, "old", 2), tmp_path, few_files=99)
    before = snapshot(tmp_path)
    patch_folders(monkeypatch, before_move=fail_commit_and_rollback)
    with pytest.raises(commit.IncompleteRollbackError):
        write_test_outputs(run(spark, "new", 2), tmp_path, few_files=99)
    assert set(before.values()) <= set(snapshot(tmp_path).values())


def test_commit_steps_are_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    write_test_outputs(run(spark, "Secret", 3), tmp_path, few_files=99)
    original_attempts = commit._attempts
    monkeypatch.setattr(
        commit,
        "_attempts",
        lambda *args: original_attempts(*args) + original_attempts(*args),
    )
    assert_stored_outputs(
        write_test_outputs(run(spark, "new", 2), tmp_path, few_files=99),
        tmp_path,
        "new",
        2,
    )


def test_falls_back_to_hadoop_without_file_system_client(spark, tmp_path, monkeypatch):
    def fail_to_open(location):
        raise OSError("no such client")

    monkeypatch.setitem(folders.STORES, "file", fail_to_open)
    write_test_outputs(run(spark, "Secret", 3), tmp_path)
    stored_dfs = write_test_outputs(run(spark, "new", 2), tmp_path)
    monkeypatch.undo()
    assert_stored_outputs([*stored_dfs[:2], stored_dfs[1]], tmp_path, "new", 2)
    # Stale Hadoop checksum files must not invalidate the next run's output.
    assert_stored_outputs(
        write_test_outputs(run(spark, "newer", 1), tmp_path, few_files=99),
        tmp_path,
        "newer",
        1,
    )


def test_failed_table_commit_preserves_previous_table_and_stats(
    spark, tmp_path, monkeypatch
):
    def fail_table_move(source, target):
        if target.endswith(".parquet") and "/earlier/" not in source:
            raise PermissionError("not allowed")

    (data_dir := tmp_path / "data").mkdir()
    write_archive(
        data_dir, {"emails": [(1, None, "a.txt", None, "202-555-0101 today")]}
    )
    paths = f"{tmp_path}/out/mails", f"{tmp_path}/out/stats[2024]"
    assert (
        redact_archive(spark, str(data_dir), *paths, phones=True).first().redacted
        == "████████████ today"
    )
    before = snapshot(tmp_path / "out")
    patch_folders(monkeypatch, before_move=fail_table_move)
    with pytest.raises(OSError, match="not allowed"):
        redact_archive(spark, str(data_dir), *paths, phones=True, dates=True)
    assert snapshot(tmp_path / "out") == before


@pytest.mark.parametrize("option", ["--stats", "--stats-file"])
def test_stats_file_path_is_written_as_single_file(spark, tmp_path, option):
    (tmp_path / "a.txt").write_text("202-555-0101")
    if option == "--stats":
        (tmp_path / "stats.txt").write_text("File: old.censored\n")
    main(
        [
            "--phones",
            f"--input={tmp_path}/a.txt",
            f"--output={tmp_path}/out",
            f"{option}={tmp_path}/stats.txt",
        ]
    )
    assert (
        tmp_path / "stats.txt"
    ).read_text() == f"File: {tmp_path}/out/a.censored\nPHONE: 1 occurrences\n\n"


@pytest.mark.parametrize(
    ("paths", "error"),
    [
        (
            {"output_dir": "out", "stats_path": "folder", "stats_as_file": True},
            IsADirectoryError,
        ),
        ({"output_dir": "out", "stats_path": "a.txt/below/stats"}, NotADirectoryError),
        ({"output_dir": "a.txt"}, NotADirectoryError),
    ],
)
def test_invalid_output_path_fails_fast(spark, tmp_path, paths, error):
    (tmp_path / "a.txt").write_text("202-555-0101")
    (tmp_path / "folder").mkdir()
    with pytest.raises(error):
        redact_files(spark, f"{tmp_path}/a.txt", base=str(tmp_path), **paths)
    assert sorted(os.listdir(tmp_path)) == ["a.txt", "folder"]


def test_empty_stats_produce_empty_file(spark, tmp_path):
    assert write_stats(
        run(spark, "none", 1).limit(0), f"{tmp_path}/new/stats.txt", single_file=True
    ).isEmpty()
    assert Path(f"{tmp_path}/new/stats.txt").read_bytes() == b""


@pytest.mark.parametrize("bytes_per_read", [1, 7, 10**6])
def test_chunked_read_returns_each_block_once(spark, tmp_path, bytes_per_read):
    blocks = [f"File: é{i}\n" + "DATE: 1 occurrences\n" * (i % 3) for i in range(12)]
    (tmp_path / "stats").write_text("".join(f"{block}\n" for block in blocks))
    rows = read_stats_files(
        spark.sql("SELECT 'stats' AS path"), str(tmp_path), bytes_per_read
    ).collect()
    assert sorted(row.report for row in rows) == sorted(blocks)
