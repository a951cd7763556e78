"""Distributed file listing for folder trees of any width or depth."""

from __future__ import annotations

import posixpath
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.sources import globs, hadoop
from inkmask.sources.folders import Folder, open_folder
from inkmask.sources.paging import split_remaining_range
from inkmask.sources.scratch import materialize

ENTRIES_PER_TASK = 50_000
_FOLDERS_PER_TASK = 100
_ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = "search_id BIGINT, path STRING, pattern STRING, is_file BOOLEAN, after STRING, until STRING"


class _ListingEntry(NamedTuple):
    """A matched file, or a folder that still has to be searched for the remaining pattern.

    A folder's listing can be restricted to the key range from ``after`` (exclusive) to ``until`` (inclusive).
    """

    search_id: int
    path: str
    pattern: str | None
    is_file: bool
    after: str = ""
    until: str | None = None


def find_files(
    searches_df: DataFrame, root: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Return a (search_id, path) row for each file under ``root`` that matches a (search_id, pattern) row.

    A null pattern matches every file at any depth. A task stops descending once it has found ``entries_per_task``
    entries, and returns the remaining folders to be redistributed across the cluster. If the store lists in order, it
    also stops after that many names in one folder and returns the remainder as key ranges. Names are streamed as they
    are read, except from a remote store without pagination, which returns a folder's entire listing at once.
    """
    location = hadoop.qualify_path(searches_df.sparkSession, root)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(location)
        for batch in batches:
            schema = pa.schema([field.with_nullable(True) for field in batch.schema])
            entries = _walk(
                folder,
                map(_ListingEntry, *batch.to_pydict().values()),
                entries_per_task,
            )
            for chunk in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(zip(*chunk)), schema=schema)

    pending_df = searches_df.selectExpr(
        "search_id",
        "'' AS path",
        "pattern",
        "false AS is_file",
        "'' AS after",
        "string(NULL) AS until",
    )
    file_dfs = []
    while True:
        entries_df = materialize(pending_df.mapInArrow(list_partition, _ENTRY_SCHEMA))
        file_dfs.append(entries_df.where("is_file").select("search_id", "path"))
        pending_df = entries_df.where(~F.col("is_file"))
        if pending_df.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        pending_df = repartition_listing(pending_df, _FOLDERS_PER_TASK, "path", "after")


def repartition_listing(
    listing_df: DataFrame, rows_per_task: int, *partition_cols: str
) -> DataFrame:
    """Repartition a listing by row count rather than size, since each row is small relative to the work it causes."""
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.repartition(
        max(parallelism, listing_df.count() // rows_per_task), *partition_cols
    )


def _walk(
    root: Folder, folders: Iterable[_ListingEntry], limit: int
) -> Iterator[_ListingEntry]:
    """Walk ``folders`` breadth-first, yielding matching files and any unvisited folders or key ranges.

    Every input folder is listed; subfolders are visited only until ``limit`` entries have been found.
    """
    queue, budget = deque(folders), limit
    n_required = len(queue)
    while queue and (n_required > 0 or budget > 0):
        n_required -= 1
        for entry in _list_matching_entries(root, queue.popleft(), limit):
            budget -= 1
            if entry.is_file or entry.after or budget <= 0:
                yield entry
            else:
                queue.append(entry)
    yield from queue


def _list_matching_entries(
    root: Folder, folder: _ListingEntry, limit: int
) -> Iterator[_ListingEntry]:
    """Yield the entries matching the first segment of the folder's pattern: files if it is the last, else folders."""
    match_all = folder.pattern is None
    segment, separator, remaining_pattern = (folder.pattern or "").partition("/")
    matches = re.compile(globs.to_regex(segment)).fullmatch
    seen_keys = []
    # A pattern bounds the depth. Without one, following symlinks to folders could loop forever.
    options = (
        {"after": folder.after}
        if root.lists_in_order
        else {"follow_links": not match_all}
    )
    try:
        for name, is_folder in root.entries(folder.path, **options):
            if root.lists_in_order:
                sort_key = root.sort_key(name, is_folder)
                if folder.until is not None and sort_key > folder.until:
                    return
                if len(seen_keys) >= limit:
                    yield from (
                        folder._replace(after=low, until=high)
                        for low, high in split_remaining_range(seen_keys, folder.until)
                    )
                    return
                seen_keys.append(sort_key)
            if name and (match_all or (matches(name) and is_folder == bool(separator))):
                path = posixpath.join(folder.path, name)
                yield _ListingEntry(
                    folder.search_id,
                    path,
                    None if match_all else remaining_pattern,
                    not is_folder,
                )
    except (FileNotFoundError, NotADirectoryError):
        return
    except PermissionError:
        # Emit the folder as a file so that it is reported as unreadable instead of silently skipped.
        yield folder._replace(is_file=True)
