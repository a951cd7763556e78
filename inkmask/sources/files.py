"""List, read, decode and write documents stored one per file, all on the executors.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore, and
they hold the entire listing on the driver. A redaction run has to account for every file, so this
module keeps the listing in a DataFrame.
"""

from __future__ import annotations

import errno
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.session import with_small_batches
from inkmask.sources import globs, hadoop
from inkmask.sources.folders import Folder, open_folder
from inkmask.sources.listing import find_files, repartition_listing

OK = "ok"
UNREADABLE = "unreadable"
INVALID_UTF8 = "invalid_utf8"

_FILES_PER_TASK = 20_000
_FILES_PER_BATCH = 128
_BYTES_PER_BATCH = 512 << 10
_RETRY_DELAYS_SECONDS = (0.1, 1.0)

# Non-retryable errors: they indicate a problem with the file itself, not with the storage or network.
_PERMANENT_ERRORS = (
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)
_PERMANENT_ERRNOS = (errno.ELOOP, errno.ENAMETOOLONG)

# Matches the longest well-formed UTF-8 prefix (RFC 3629) of content decoded as Latin-1.
_UTF8_PREFIX = r"""(?x)\A(?:
      [\x00-\x7F]++
    | [\xC2-\xDF][\x80-\xBF]
    | (?:\xE0[\xA0-\xBF] | [\xE1-\xEC\xEE\xEF][\x80-\xBF] | \xED[\x80-\x9F])[\x80-\xBF]
    | (?:\xF0[\x90-\xBF] | [\xF1-\xF3][\x80-\xBF] | \xF4[\x80-\x8F])[\x80-\xBF]{2}
)*+"""


def scan_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return a (path, content) row per file in ``source``: a glob, a single file, or a folder read recursively.

    Paths are relative to the search root. An unreadable file has null content, and a source that
    matches nothing returns no rows.
    """
    if globs.has_wildcard(source) or hadoop.is_file(spark, source):
        root, pattern = globs.split_literal_prefix(source)
    else:
        root, pattern = source, None
    search_df = (
        with_small_batches(spark)
        .range(1, numPartitions=1)
        .select(
            F.col("id").alias("search_id"),
            F.lit(pattern).cast("string").alias("pattern"),
        )
    )
    return read_files(find_files(search_df, root or "."), root or ".").drop("search_id")


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the bytes of the file at ``path`` under ``root``, or null if it is unreadable.

    A file counts as unreadable only if it is missing, access is denied or it is not a regular file. Any other error
    is retried and then fails the task, so that an outage is never mistaken for bad input files.
    """
    location = hadoop.qualify_path(files_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(location)
        for batch in batches:
            offset = 0
            for contents in _batch_contents(
                _prefetch_contents(folder, batch["path"].to_pylist())
            ):
                yield batch.slice(offset, len(contents)).append_column(
                    "content", pa.array(contents, pa.binary())
                )
                offset += len(contents)

    schema = files_df.withColumn("content", F.lit(None).cast("binary")).schema
    return repartition_listing(files_df, _FILES_PER_TASK, "path").mapInArrow(
        read_partition, schema
    )


def _prefetch_contents(folder: Folder, paths: Iterable[str]) -> Iterator[bytes | None]:
    """Yield the contents of ``paths`` in order, prefetching just enough files to keep the threads busy."""
    with ThreadPoolExecutor(folder.concurrent_files) as pool:
        futures = deque()
        for path in paths:
            futures.append(pool.submit(read_or_none, folder, path))
            if len(futures) == 2 * folder.concurrent_files:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def _batch_contents(contents: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    """Group ``contents`` into batches, flushing each once it reaches the byte or file count limit."""
    batch, n_bytes = [], 0
    for content in contents:
        batch.append(content)
        n_bytes += len(content or b"")
        if n_bytes >= _BYTES_PER_BATCH or len(batch) == _FILES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def read_or_none(folder: Folder, path: str) -> bytes | None:
    """Return the content of a file, or None on a permanent error."""
    try:
        return with_retries(lambda: folder.read(path))
    except OSError as error:
        if _is_permanent_error(error):
            return None
        raise


def with_retries(operation: Callable[[], Any]) -> Any:
    """Run a file operation and return its result, retrying transient errors with backoff."""
    for delay in _RETRY_DELAYS_SECONDS:
        try:
            return operation()
        except OSError as error:
            if _is_permanent_error(error):
                raise
            time.sleep(delay)
    return operation()


def _is_permanent_error(error: OSError) -> bool:
    return isinstance(error, _PERMANENT_ERRORS) or error.errno in _PERMANENT_ERRNOS


def decode_documents(files_df: DataFrame) -> DataFrame:
    """Replace the ``content`` column with ``status``, ``n_bytes`` and ``text``.

    The text is the content decoded as strict UTF-8, with CRLF and CR normalized to LF. It is null unless
    the status is ``ok``; a bad file never fails the run.
    """
    raw = F.col("content").cast("string")
    status = (
        F.when(raw.isNull(), UNREADABLE)
        .when(F.is_valid_utf8(raw), OK)
        .otherwise(INVALID_UTF8)
    )
    text = F.replace(
        F.replace(F.try_validate_utf8(raw), F.lit("\r\n"), F.lit("\n")),
        F.lit("\r"),
        F.lit("\n"),
    )
    columns = {
        "status": status,
        "n_bytes": F.octet_length("content").cast("bigint"),
        "text": text,
    }
    return files_df.withColumns(columns).drop("content")


def utf8_prefix_length(content_col: str) -> Column:
    """Return the length in bytes of the longest valid UTF-8 prefix of a binary column."""
    return F.length(
        F.regexp_extract(F.decode(content_col, "ISO-8859-1"), _UTF8_PREFIX, 0)
    ).cast("bigint")


def write_documents(
    docs_df: DataFrame, root: str, path: str = "out_path", text_col: str = "redacted"
) -> int:
    """Write each row's text as a UTF-8 file at its path under ``root``, and return the number of files written.

    Text is written verbatim, existing files are overwritten, and rows with null text are skipped. On every file
    system, a file is written to a temporary path and then renamed, so a failed write leaves the existing file intact.
    Writes are idempotent, so tasks can be retried. Paths must be unique.
    """
    location = hadoop.qualify_path(docs_df.sparkSession, root)
    open_folder(location).create("")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(location)

        def write_file(file_path: str, content: bytes) -> None:
            with_retries(lambda: folder.write(file_path, content))

        with ThreadPoolExecutor(folder.concurrent_files) as pool:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "n": [
                            len(list(pool.map(write_file, *batch.to_pydict().values())))
                        ]
                    }
                )

    files_df = docs_df.where(F.col(text_col).isNotNull()).select(
        path, F.col(text_col).cast("binary")
    )
    return (
        files_df.mapInArrow(write_partition, "n BIGINT").agg(F.sum("n")).collect()[0][0]
        or 0
    )
