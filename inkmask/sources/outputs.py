"""Batch outputs, written as plain Parquet or text files in a folder, or as a single text file, readable by any tool.

A run first writes all its outputs to hidden staging folders, so a failed write leaves all previous outputs intact.
The commit then replaces the previous part files under the same numbered names and overwrites any surplus ones with
empty files; see :mod:`inkmask.sources.commit`. No data from the previous run remains readable, and files with other
names are not touched. Only one job may write to a path at a time. If the application is killed during the commit,
the outputs contain a mix of both runs until the job is rerun.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from inkmask.sources import hadoop
from inkmask.sources.commit import (
    SMALL_COMMIT_MAX_FILES,
    PART_PREFIX,
    StagedOutput,
    IncompleteRollbackError,
    commit,
    commit_on_executors,
)
from inkmask.sources.folders import Folder, open_folder

_SUFFIXES = {"parquet": ".parquet", "text": ".txt"}
_BLOCK_DELIMITER = b"\n\n"
_BYTES_PER_READ = 16 << 20


class Output(NamedTuple):
    """A DataFrame and its destination: a folder of ``parquet`` or ``text`` files, or a ``single_file`` of text."""

    rows: DataFrame
    path: str
    file_format: str = "parquet"
    single_file: bool = False


def replace_outputs(
    *outputs: Output, few_files: int = SMALL_COMMIT_MAX_FILES
) -> list[DataFrame]:
    """Overwrite several outputs in one commit and return a DataFrame that reads each one back.

    On failure, the error is raised and all previous outputs are preserved.
    """
    spark = outputs[0].rows.sparkSession
    outputs = [
        output._replace(path=hadoop.qualify_path(spark, output.path))
        for output in outputs
    ]
    if len({(output.path, output.file_format) for output in outputs}) < len(outputs):
        raise ValueError("Two outputs have the same path.")
    for output in outputs:
        if output.single_file and output.file_format != "text":
            raise ValueError("Only text can be stored as a single file.")
        check_output_path(spark, output.path, output.single_file)
    with ExitStack() as stack:
        commit(
            spark,
            [stack.enter_context(_drafted(output)) for output in outputs],
            few_files,
        )
    return [_read_output(output) for output in outputs]


def replace_output(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the output in the folder ``path`` with ``df`` and return the written rows."""
    return replace_outputs(Output(df, path, file_format))[0]


def check_output_path(
    spark: SparkSession, path: str, single_file: bool = False
) -> None:
    """Raise if ``path`` cannot be used as an output folder or single file. Jobs call this first to fail fast."""
    path = hadoop.qualify_path(spark, path)
    if single_file and hadoop.exists(spark, path) and not hadoop.is_file(spark, path):
        raise IsADirectoryError(
            f"{path} is a folder, so it cannot be replaced by a file."
        )
    if hadoop.is_file(
        spark,
        nearest := hadoop.find_nearest_existing_path(
            spark, _parent_location(path) if single_file else path
        ),
    ):
        raise NotADirectoryError(
            f"{nearest} is a file, so nothing can be stored in it as a folder."
        )


def check_stats_path(spark: SparkSession, path: str, single_file: bool = False) -> None:
    """Validate the destination of a :func:`stats_output` with :func:`check_output_path`."""
    check_output_path(spark, path, single_file or hadoop.is_file(spark, path))


def stats_output(
    blocks: DataFrame,
    path: str,
    report_col: str = "report",
    *,
    single_file: bool = False,
) -> Output:
    """Build a text output of statistics blocks, each followed by an empty line.

    The output is a single file if requested or if ``path`` is already a file, and a folder of files otherwise.
    """
    single_file = single_file or hadoop.is_file(blocks.sparkSession, path)
    return Output(
        blocks.select(F.col(report_col).alias("value")), path, "text", single_file
    )


def write_stats(
    blocks: DataFrame,
    path: str,
    report_col: str = "report",
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write a :func:`stats_output` and return its lines. A failed write raises and preserves the previous output."""
    return replace_outputs(
        stats_output(blocks, path, report_col, single_file=single_file)
    )[0]


def write_stats_by_run(
    blocks: DataFrame, paths: DataFrame, root: str, *, single_files: bool = False
) -> None:
    """Like :func:`write_stats` for each (``run_id``, ``path`` relative to ``root``) row, in a single commit."""
    spark = blocks.sparkSession
    location = hadoop.qualify_path(blocks.sparkSession, root)
    with _staging_folder(spark, location) as staging_name:
        reports = blocks.join(paths, "run_id", "left_semi").select(
            F.col("report").alias("value"), "run_id"
        )
        reports.write.partitionBy("run_id").text(f"{location}/{staging_name}/rows")
        partition_folder = F.concat(F.lit(f"{staging_name}/rows/run_id="), "run_id")
        suffix = F.lit(None if single_files else _SUFFIXES["text"]).cast("string")
        fields = (
            F.lit(location),
            partition_folder,
            "path",
            partition_folder,
            suffix,
            F.lit(b""),
        )
        commit_on_executors(paths.select(*fields).toDF(*StagedOutput._fields))


def read_stats_files(
    paths: DataFrame, root: str, bytes_per_read: int = _BYTES_PER_READ
) -> DataFrame:
    """Explode ``paths`` into one row per ``report`` block in the statistics file at each ``path`` under ``root``.

    Files of any size are read in parallel splits. Spark's text source is avoided because it skips some file names.
    """
    spark = paths.sparkSession
    location = hadoop.qualify_path(paths.sparkSession, root)

    @F.arrow_udf("ARRAY<BIGINT>")
    def get_split_offsets(files: pa.Array) -> pa.Array:
        folder = open_folder(location)
        offsets = [
            list(range(0, folder.size(file) or 1, bytes_per_read))
            for file in files.to_pylist()
        ]
        return pa.array(offsets, pa.list_(pa.int64()))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(location)
        for batch in batches:
            for row_index, (file, start) in enumerate(
                zip(batch["path"].to_pylist(), batch["_start"].to_pylist())
            ):
                reports = pa.array(
                    _read_blocks_in_split(folder, file, start, bytes_per_read),
                    pa.string(),
                )
                repeated_rows = batch.drop_columns("_start").take(
                    pa.repeat(row_index, len(reports))
                )
                yield repeated_rows.append_column("report", reports)

    splits = paths.withColumn("_start", F.explode(get_split_offsets("path")))
    schema = paths.withColumn("report", F.lit(None).cast("string")).schema
    return splits.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_splits, schema
    )


def _read_blocks_in_split(
    folder: Folder, path: str, start: int, n_bytes: int
) -> list[str]:
    """Read the blocks that start within the given byte range of a file."""
    read_start = max(start - len(_BLOCK_DELIMITER), 0)
    # Blocks start after a delimiter, so prepend one to handle the file's first block the same way.
    content = (b"" if start else _BLOCK_DELIMITER) + folder.read(
        path, read_start, start + n_bytes - 1 - read_start
    )
    n_blocks = content.count(_BLOCK_DELIMITER)
    offset = start + n_bytes - 1
    while content.count(_BLOCK_DELIMITER) == n_blocks > 0 and (
        chunk := folder.read(path, offset, 1 << 16)
    ):
        content, offset = content + chunk, offset + len(chunk)
    return [
        f"{block.decode()}\n"
        for block in content.split(_BLOCK_DELIMITER)[1 : n_blocks + 1]
        if block
    ]


@contextmanager
def _drafted(output: Output) -> Iterator[StagedOutput]:
    df, path, file_format, single_file = output
    location, target = (
        (_parent_location(path), posixpath.basename(path))
        if single_file
        else (path, "")
    )
    with _staging_folder(df.sparkSession, location) as staging_name:
        df.write.save(f"{location}/{staging_name}/rows", file_format)
        suffix = None if single_file else _SUFFIXES[file_format]
        empty_content = _empty_parquet_bytes(df) if file_format == "parquet" else b""
        yield StagedOutput(
            location,
            f"{staging_name}/rows",
            target,
            staging_name,
            suffix,
            empty_content,
        )


@contextmanager
def _staging_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Create a hidden staging folder and yield its name. Remove it on exit unless a rollback was incomplete."""
    name = f"_draft-{uuid4().hex}"
    keep_for_recovery = False
    hadoop.make_folder(spark, f"{location}/{name}")
    try:
        yield name
    except IncompleteRollbackError:
        keep_for_recovery = True
        raise
    finally:
        if not keep_for_recovery:
            hadoop.remove(spark, f"{location}/{name}")


def _read_output(output: Output) -> DataFrame:
    spark = output.rows.sparkSession
    if output.single_file:
        path_df = spark.range(1, numPartitions=1).select(
            F.lit(posixpath.basename(output.path)).alias("path")
        )
        return read_stats_files(path_df, _parent_location(output.path)).select(
            F.explode(F.split("report", "\n")).alias("value")
        )
    part_glob = f"{hadoop.literal(output.path)}/{PART_PREFIX}[0-9]*{_SUFFIXES[output.file_format]}"
    return spark.read.load(
        part_glob, format=output.file_format, schema=output.rows.schema
    )


def _empty_parquet_bytes(df: DataFrame) -> bytes:
    pq.write_table(
        to_arrow_schema(df.schema).empty_table(), buffer := pa.BufferOutputStream()
    )
    return buffer.getvalue().to_pybytes()


def _parent_location(location: str) -> str:
    return f"{location.rpartition('/')[0]}/"
