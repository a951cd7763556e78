"""All-or-nothing commit of staged output files, replacing any previous outputs.

Every step is first recorded in a journal. Each staged file then replaces its target, which is backed up to the
staging folder. If any step fails, all steps are rolled back. Steps are idempotent, so they can run in parallel on the
executors and tolerate executor loss.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import accumulate, batched, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkmask.functions.buffers import string_array
from inkmask.sources.files import with_retries
from inkmask.sources.folders import Folder, open_folder
from inkmask.sources.hadoop import HadoopFolder
from inkmask.sources.scratch import materialize, releasing

PART_PREFIX = "inkmask-"
# Up to this many files, moving them on the driver is faster than launching Spark jobs.
SMALL_COMMIT_MAX_FILES = 32
_STEPS_PER_BATCH = 1_000


class StagedOutput(NamedTuple):
    """Part files staged in the ``parts`` folder and their ``target``. Paths are relative to ``location``.

    Attributes:
        workplace: this run's staging folder, which holds backups and the concatenated file.
        suffix: the suffix of the numbered files in the ``target`` folder; None if ``target`` is a single file.
        nothing: the content to write when the output has no rows.
    """

    location: str
    parts: str
    target: str
    workplace: str
    suffix: str | None
    nothing: bytes


class _CommitStep(NamedTuple):
    """Copy ``sources`` into a staged file at ``offset`` or, without an offset, move a single source to ``target``.

    Without a source, ``target`` is overwritten with empty output. An existing file is first backed up to ``earlier``.
    """

    location: str
    sources: list[str]
    target: str
    offset: int | None = None
    earlier: str | None = None
    nothing: bytes = b""


STAGED_OUTPUT_SCHEMA = "location STRING, parts STRING, target STRING, workplace STRING, suffix STRING, nothing BINARY"
_COMMIT_STEP_SCHEMA = "location STRING, sources ARRAY<STRING>, target STRING, offset BIGINT, earlier STRING, nothing BINARY"
_StepAction = Callable[[Folder, _CommitStep], None]


class IncompleteRollbackError(OSError):
    """A commit failed and could not be undone. The earlier files are left in the hidden folders of the drafts."""


def commit(
    spark: SparkSession,
    outputs: Sequence[StagedOutput],
    few_files: int = SMALL_COMMIT_MAX_FILES,
) -> None:
    """Commit the staged outputs as a single unit.

    Runs on the executors, unless there are at most ``few_files`` files or a file system is only accessible via the JVM.
    """
    folders = {
        output.location: _open_folder_with_fallback(spark, output) for output in outputs
    }
    names = (
        name
        for o in outputs
        for path in (o.parts, o.target)
        for name in _list_file_names(folders[o.location], path)
    )
    is_reachable = not any(
        isinstance(folder, HadoopFolder) for folder in folders.values()
    )
    if is_reachable and any(
        islice((name for name in names if name[0] not in "._"), few_files, None)
    ):
        # The JVM reads an Arrow table directly. A list would need an extra Python worker on every core.
        schema = to_arrow_schema(StructType.fromDDL(STAGED_OUTPUT_SCHEMA))
        commit_on_executors(
            spark.createDataFrame(pa.table(list(zip(*outputs)), schema=schema))
        )
    else:
        steps = [
            step
            for output in outputs
            for step in _plan_commit_steps(folders[output.location], output)
        ]
        _run_commit_phases(
            lambda action: min(_attempts(action, steps, folders.get), default=None)
        )


def commit_on_executors(outputs_df: DataFrame) -> None:
    """Commit a DataFrame of staged outputs as a single unit, without collecting paths or files to the driver."""
    step_schema = to_arrow_schema(StructType.fromDDL(_COMMIT_STEP_SCHEMA))

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_folder = cache(open_folder)
        for batch in batches:
            plans = (
                _plan_commit_steps(get_folder(row[0]), StagedOutput(*row))
                for row in zip(*batch.to_pydict().values())
            )
            for steps in batched(
                (step for steps in plans for step in steps), _STEPS_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*steps)), schema=step_schema)

    def run_phase(action: _StepAction) -> str | None:
        def apply_to_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_folder = cache(open_folder)
            for batch in batches:
                failures = _attempts(
                    action, map(_CommitStep, *batch.to_pydict().values()), get_folder
                )
                yield pa.RecordBatch.from_arrays([string_array(failures)], ["failure"])

        return (
            journal_df.mapInArrow(apply_to_partition, "failure STRING")
            .agg(F.min("failure"))
            .collect()[0][0]
        )

    with releasing():
        parallelism = outputs_df.sparkSession.sparkContext.defaultParallelism
        journal_df = materialize(
            outputs_df.mapInArrow(plan_partition, _COMMIT_STEP_SCHEMA)
        ).repartition(parallelism)
        _run_commit_phases(run_phase)


def _run_commit_phases(run_phase: Callable[[_StepAction], str | None]) -> None:
    """Concatenate and publish the staged files, rolling back if publishing fails.

    ``run_phase`` applies an action to every step and returns an error message, or None on success.
    """
    if failure := run_phase(_concatenate_parts):
        raise OSError(f"Nothing was replaced. {failure}")
    try:
        if failure := run_phase(_publish_step):
            raise OSError(f"Nothing was replaced. {failure}")
    except BaseException as cause:
        try:
            if failure := run_phase(_roll_back_step):
                raise OSError(failure)
        except Exception as error:
            raise IncompleteRollbackError(
                f"{IncompleteRollbackError.__doc__} {error}"
            ) from cause
        raise


def _attempts(
    action: _StepAction,
    steps: Iterable[_CommitStep],
    get_folder: Callable[[str], Folder],
) -> list[str]:
    """Apply ``action`` to the steps concurrently and return the error messages.

    I/O errors are returned rather than raised; otherwise other tasks would still be moving files during the rollback.
    """

    def try_step(step: _CommitStep) -> str | None:
        try:
            with_retries(lambda: action(get_folder(step.location), step))
        except OSError as error:
            return f"Cannot write {posixpath.join(step.location, step.target)}: {error}"
        return None

    with ThreadPoolExecutor(16) as pool:
        return list(filter(None, pool.map(try_step, steps)))


def _plan_commit_steps(folder: Folder, output: StagedOutput) -> Iterator[_CommitStep]:
    location = output.location
    target = output.target
    staging_dir = output.workplace
    parts = sorted(
        f"{output.parts}/{name}"
        for name in _list_file_names(folder, output.parts)
        if name.startswith("part-")
    )

    def plan_replacement(
        source: str | None, path: str, exists: Callable[[str], bool]
    ) -> Iterator[_CommitStep]:
        def build_step(
            source: str | None, path: str, empty_content: bytes
        ) -> _CommitStep:
            backup_path = (
                f"{staging_dir}/earlier/{posixpath.basename(path)}"
                if exists(path)
                else None
            )
            return _CommitStep(
                location,
                [source] if source else [],
                path,
                None,
                backup_path,
                b"" if source else empty_content,
            )

        yield build_step(source, path, output.nothing)
        # Hadoop rejects a local file that does not match its .crc sidecar, but accepts an empty sidecar.
        if exists(_checksum_path(path)):
            has_checksum = source and folder.size(_checksum_path(source)) is not None
            yield build_step(
                _checksum_path(source) if has_checksum else None,
                _checksum_path(path),
                b"",
            )

    if output.suffix is None or folder.size(target) is not None:
        groups = (
            [[part] for part in parts]
            if parts and folder.writes_at_offsets
            else [parts]
        )
        offsets = accumulate(
            (folder.size(group[0]) for group in groups[:-1]), initial=0
        )
        yield from (
            _CommitStep(location, group, f"{staging_dir}/whole", offset)
            for group, offset in zip(groups, offsets)
        )
        yield from plan_replacement(
            f"{staging_dir}/whole", target, lambda path: folder.size(path) is not None
        )
        return

    is_output_part = re.compile(
        rf"{PART_PREFIX}\d+{re.escape(output.suffix)}"
    ).fullmatch
    existing_names = set(_list_file_names(folder, target))
    sources = {
        f"{PART_PREFIX}{index:05d}{output.suffix}": part
        for index, part in enumerate(parts or [None])
    }
    for name, source in (
        dict.fromkeys(filter(is_output_part, existing_names)) | sources
    ).items():
        yield from plan_replacement(
            source,
            posixpath.join(target, name),
            lambda path: posixpath.basename(path) in existing_names,
        )


def _concatenate_parts(folder: Folder, step: _CommitStep) -> None:
    if step.offset is not None:
        folder.splice(step.sources, step.target, step.offset)


def _publish_step(folder: Folder, step: _CommitStep) -> None:
    if step.offset is not None:
        return
    if step.sources and folder.size(step.sources[0]) is None:
        # Either a previous attempt already moved the staged file, or it was lost.
        if folder.size(step.earlier or step.target) is None:
            raise FileNotFoundError(f"The draft {step.sources[0]} is gone")
        return
    if step.earlier:
        folder.duplicate(step.target, step.earlier)
    if step.sources:
        folder.move(step.sources[0], step.target)
    else:
        folder.write(step.target, step.nothing)


def _roll_back_step(folder: Folder, step: _CommitStep) -> None:
    if step.earlier:
        if folder.size(step.earlier) is not None:
            folder.move(step.earlier, step.target)
    elif step.offset is None and folder.size(step.target) is not None:
        # This run created the file. If the caller chose its name, truncate it instead of deleting it.
        if any(posixpath.basename(source) == "whole" for source in step.sources):
            folder.write(step.target, b"")
        else:
            folder.remove(step.target)


def _open_folder_with_fallback(
    spark: SparkSession, output: StagedOutput
) -> Folder | HadoopFolder:
    try:
        if (folder := open_folder(output.location)).is_folder(output.workplace):
            return folder
    except (OSError, pa.ArrowException):
        pass
    return HadoopFolder(spark, output.location)


def _list_file_names(folder: Folder, path: str) -> Iterator[str]:
    """Yield the names of the files in ``path``, or nothing if it is not a folder."""
    return (
        name
        for name, is_folder in (folder.entries(path) if folder.is_folder(path) else ())
        if not is_folder
    )


def _checksum_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".{posixpath.basename(path)}.crc")
