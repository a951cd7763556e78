"""Tests for listing and writing to remote stores, simulated by in-process file systems. Names are synthetic."""

import io
import json
import os
import random
from collections import Counter
from itertools import batched, groupby
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, unquote, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark import TaskContext

from inkmask.sources import files, folders
from inkmask.sources.folders import RemoteFolder
from inkmask.sources.listing import find_files
from inkmask.sources.paging import (
    gcs_page_lister,
    hdfs_page_lister,
    s3_page_lister,
    split_remaining_range,
)

PAGE_SIZE = 20


@pytest.fixture
def paged_store(tmp_path, monkeypatch):
    """List local folders in small pages and return a function that counts the entries listed per task."""
    (log_dir := tmp_path / "notes").mkdir()
    page_size = PAGE_SIZE

    def list_page(folder, start_after):
        names = sorted(
            entry.name + "/" * entry.is_dir() for entry in os.scandir(folder)
        )
        page = [name for name in names if name > start_after][:page_size]
        with open(log_dir / str(TaskContext.get().taskAttemptId()), "a") as log_file:
            log_file.write("." * len(page))
        return page

    def open_location(location):
        return RemoteFolder(
            fs.LocalFileSystem(), location.removeprefix("file:"), list_page
        )

    monkeypatch.setitem(folders.STORES, "file", open_location)
    return lambda: [log_file.stat().st_size for log_file in log_dir.iterdir()]


def make_files(root, paths):
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)
    return paths


def test_flat_folder_listing_is_distributed_across_tasks(spark, tmp_path, paged_store):
    paths = [f"mail-{i}.txt" for i in range(3_000)]
    paths = make_files(
        tmp_path / "in",
        [
            *paths,
            ".hidden",
            "é.txt",
            "😀",
            "mail-15/a.txt",
            "mail-2/deep/b",
            "mail-2-x",
        ],
    )
    searches_df = spark.createDataFrame([(1, None)], "search_id BIGINT, pattern STRING")
    files_df = find_files(searches_df, f"{tmp_path}/in", entries_per_task=150)
    assert sorted(row.path for row in files_df.collect()) == sorted(paths)
    assert max(paged_store()) < len(paths) / 3


def test_globbing_and_reading_work_on_paginated_store(spark, tmp_path, paged_store):
    paths = make_files(
        tmp_path / "in",
        [f"{i % 3}/{i}.{extension}" for i in range(90) for extension in "ab"],
    )
    rows = files.scan_documents(spark, f"{tmp_path}/in/[01]/*.a").collect()
    assert sorted(rows) == sorted(
        (path, path.encode()) for path in paths if path[0] < "2" and path[-1] == "a"
    )


@settings(max_examples=500, database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.text("01a-é😀", min_size=1, max_size=5), min_size=3, unique=True),
    st.data(),
)
def test_split_ranges_cover_each_remaining_name_once(names, data):
    names.sort()
    n_seen = data.draw(st.integers(1, len(names) - 1))
    upper_bound = data.draw(st.sampled_from([None, *names[n_seen:]]))
    ranges = split_remaining_range(names[:n_seen], upper_bound)
    covered = [
        name
        for low, high in ranges
        for name in names
        if low < name and (high is None or name <= high)
    ]
    assert covered == [
        name for name in names[n_seen:] if upper_bound is None or name <= upper_bound
    ]


@pytest.mark.parametrize(
    "naming",
    ["{:07}".format, "m-2024-{}.eml".format, lambda n: f"{n * 2654435761 % 2**32:x}"],
)
def test_large_folder_is_listed_in_few_steps(naming):
    pending, n_steps = [(sorted(map(naming, range(200_000))), None)], 1
    while pending := [
        (names, upper_bound) for names, upper_bound in pending if len(names) > 500
    ]:
        n_steps, ranges, pending = n_steps + 1, pending, []
        for names, upper_bound in ranges:
            split_bounds = iter(
                high for _, high in split_remaining_range(names[:500], upper_bound)
            )
            pending.append(([], next(split_bounds)))
            for name in names[500:]:
                while pending[-1][1] is not None and name > pending[-1][1]:
                    pending.append(([], next(split_bounds)))
                pending[-1][0].append(name)
    assert n_steps <= 6


class Bucket:
    """Fake S3 or Cloud Storage client that alternates between pages of up to three entries and empty pages."""

    def __init__(self, keys):
        self.keys, self.n_calls = sorted(keys), 0

    def list_objects_v2(self, **request):
        self.n_calls += 1
        prefix = request["Prefix"]
        start = request.get("ContinuationToken", 0)
        names = (
            key[len(prefix) :]
            for key in self.keys
            if key.startswith(prefix) and key > request["StartAfter"]
        )
        entries = [
            prefix + entry
            for entry, _ in groupby("".join(name.partition("/")[:2]) for name in names)
        ]
        page = entries[start : start + 3 * (self.n_calls % 2)]
        return {
            "Contents": [{"Key": entry} for entry in page if not entry.endswith("/")],
            "CommonPrefixes": [
                {"Prefix": entry} for entry in page if entry.endswith("/")
            ],
            "IsTruncated": start + len(page) < len(entries),
            "NextContinuationToken": start + len(page),
        }

    def list_blobs(self, bucket, prefix, delimiter, start_offset):
        names = (
            key[len(prefix) :]
            for key in self.keys
            if key.startswith(prefix) and key >= start_offset
        )
        entries = (
            prefix + entry
            for entry, _ in groupby(
                "".join(name.partition(delimiter)[:2]) for name in names
            )
        )
        return SimpleNamespace(
            pages=(
                FakeBlobPage(page)
                for batch in batched(entries, 3)
                for page in ((), batch)
            )
        )


class FakeBlobPage(list):
    def __init__(self, entries):
        super().__init__(
            SimpleNamespace(name=entry) for entry in entries if not entry.endswith("/")
        )
        self.prefixes = [entry for entry in entries if entry.endswith("/")]


@pytest.mark.parametrize("page_lister", [s3_page_lister, gcs_page_lister])
def test_bucket_listing_follows_pagination(page_lister):
    names = ["".join(random.Random(seed).choices("ab-.z", k=3)) for seed in range(40)]
    keys = {
        "mail/",
        "mailbox",
        *(f"mail/{name}" for name in names[:25]),
        *(f"mail/{name}/x" for name in names[20:]),
    }
    folder = RemoteFolder(
        fs.LocalFileSystem(), "bucket/mail", page_lister(Bucket(keys))
    )
    expected = {
        *((name, False) for name in names[:25]),
        *((name, True) for name in names[20:]),
    }
    assert Counter(folder.entries("")) == Counter(expected)


def test_hdfs_range_listing_handles_subfolders_sorted_without_trailing_slash(
    spark, tmp_path, monkeypatch
):
    def fake_webhdfs_urlopen(url):
        folder = unquote(urlsplit(url).path).removeprefix("/webhdfs/v1")
        if not os.path.isdir(folder):
            raise HTTPError(url, 404, "Not Found", None, None)
        [start_after] = parse_qs(urlsplit(url).query).get("startAfter", [""])
        page = sorted(
            (entry.name, entry.is_dir())
            for entry in os.scandir(folder)
            if entry.name > start_after
        )[:7]
        statuses = [
            {"pathSuffix": name, "type": "DIRECTORY" if is_folder else "FILE"}
            for name, is_folder in page
        ]
        listing = {"partialListing": {"FileStatuses": {"FileStatus": statuses}}}
        return io.BytesIO(json.dumps({"DirectoryListing": listing}).encode())

    def open_location(location):
        list_page = hdfs_page_lister("https://name-node.example", fake_webhdfs_urlopen)
        return RemoteFolder(
            fs.LocalFileSystem(),
            location.removeprefix("file:"),
            list_page,
            sorts_with_slash=False,
        )

    monkeypatch.setattr(folders, "STORES", {})
    folders.register_store("file", open_location)
    paths = make_files(
        tmp_path / "in",
        [
            f"é &{n}{suffix}"
            for n in range(60)
            for suffix in ("/inner", ".txt", "-copy")
        ],
    )
    searches_df = spark.createDataFrame([(1, None)], "search_id BIGINT, pattern STRING")
    assert sorted(
        row.path for row in find_files(searches_df, f"{tmp_path}/in", 40).collect()
    ) == sorted(paths)
    with pytest.raises(FileNotFoundError):
        list(open_location(f"file:{tmp_path}").entries("missing"))


def flaky_file_system(n_failures, error=ConnectionError):
    """Return a local file system whose first `n_failures` writes fail partway through."""
    local_fs = fs.LocalFileSystem()
    failures = iter(range(n_failures))

    class FlakyOutputStream:
        def __init__(self, path, compression):
            self.stream = local_fs.open_output_stream(path, compression)

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            self.stream.close()

        def write(self, content):
            self.stream.write(content[:4])
            if next(failures, None) is not None:
                raise error("cut off")
            self.stream.write(content[4:])

    class FlakyFileSystem:
        def __getattr__(self, name):
            return (
                FlakyOutputStream
                if name == "open_output_stream"
                else getattr(local_fs, name)
            )

    return FlakyFileSystem()


@pytest.mark.parametrize("error", [ConnectionError, KeyboardInterrupt])
def test_interrupted_write_preserves_existing_file(tmp_path, error):
    (tmp_path / "a.censored").write_text("the older file")
    folder = RemoteFolder(flaky_file_system(2, error), str(tmp_path))
    for name in ("a.censored", "b.censored"):
        with pytest.raises(error):
            folder.write(name, b"the newer file")
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "a.censored": "the older file"
    }


@pytest.mark.parametrize(
    ("n_failures", "content"), [(2, "the newer file"), (99, "the older file")]
)
def test_job_retries_transient_failures_and_never_leaves_partial_files(
    spark, tmp_path, monkeypatch, n_failures, content
):
    (tmp_path / "a.censored").write_text("the older file")
    fs_cls = type(flaky_file_system(n_failures))
    monkeypatch.setitem(
        folders.STORES,
        "file",
        lambda location: RemoteFolder(fs_cls(), location.removeprefix("file:")),
    )
    docs_df = spark.sql("SELECT 'a.censored' AS out_path, 'the newer file' AS redacted")
    if n_failures < 3:
        assert files.write_documents(docs_df, str(tmp_path)) == 1
    else:
        with pytest.raises(Exception, match="cut off"):
            files.write_documents(docs_df, str(tmp_path))
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "a.censored": content
    }
