"""File-to-file redaction jobs, run individually from arguments or in bulk from a table of requests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmask.functions.masking import count_changed
from inkmask.functions.reports import (
    FILE_PREFIX,
    OUTPUT_SUFFIX,
    output_path,
    format_statistics_block,
)
from inkmask.labels import labels_for
from inkmask.operators.policies import labels_from_flags
from inkmask.operators.redactor import Redactor
from inkmask.operators.rows import explode_structs
from inkmask.operators.skew import salted_join
from inkmask.sources import globs, hadoop
from inkmask.sources.files import (
    OK,
    decode_documents,
    read_files,
    scan_documents,
    utf8_prefix_length,
    write_documents,
)
from inkmask.sources.folders import confined, open_folder
from inkmask.sources.listing import find_files
from inkmask.sources.outputs import (
    Output,
    check_output_path,
    check_stats_path,
    read_stats_files,
    replace_output,
    replace_outputs,
    write_stats,
    write_stats_by_run,
)
from inkmask.sources.scratch import materialize, releasing

logger = logging.getLogger(__name__)

WRITTEN = "written"
COLLIDED = "collided"
NAME_TOO_LONG = "name_too_long"

# The longest file name that common file systems accept.
_MAX_NAME_BYTES = 255
_FILE_COLUMNS = ("run_id", "path", "status", "out_path", "bad_byte")


def ingest_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Decode the files in ``source`` into the ``documents`` table under ``output``.

    Unreadable or non-UTF-8 files go to the ``quarantine`` table, along with the reason. Returns the
    union of both tables: ``path``, ``status``, ``n_bytes``, ``n_chars`` and ``text``.
    """
    with releasing():
        decoded = materialize(decode_documents(scan_documents(spark, source))).select(
            "path",
            "status",
            "n_bytes",
            F.length("text").cast("bigint").alias("n_chars"),
            "text",
        )
        is_ok = F.col("status") == OK
        documents, rejected = replace_outputs(
            Output(decoded.where(is_ok), f"{output}/documents"),
            Output(
                decoded.where(~is_ok).drop("n_chars", "text"), f"{output}/quarantine"
            ),
        )
    return documents.unionByName(rejected, allowMissingColumns=True)


def redact_files(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    names: bool = False,
    dates: bool = False,
    phones: bool = False,
    address: bool = False,
    stats_path: str | None = None,
    stats_as_file: bool = False,
    skipped_path: str | None = None,
    redactor: Redactor | None = None,
    base: str | None = None,
) -> DataFrame:
    """Mask the selected categories in every file in ``source`` and write one ``.censored`` file for each.

    Skipped inputs do not fail the run; they are reported with a reason before anything else is written.
    When inputs share a file name, the one whose path sorts last is written.

    Args:
        source: a glob, a file, or a directory to read recursively.
        stats_path: optional destination for the statistics blocks of the written files.
        stats_as_file: write ``stats_path`` as a single file instead of a directory. An existing file stays a
            single file regardless.
        skipped_path: Parquet destination for the skipped-files report. Defaults to ``<output_dir>-skipped``.
        redactor: provides custom rules and the recognizers that are required to mask names and addresses.
        base: a base directory against which the three output paths are resolved.

    Returns:
        One row per input: ``path``, ``status`` (written, collided, name_too_long, unreadable or invalid_utf8),
        ``out_path``, ``redacted`` and ``report``.
    """
    labels = labels_for(names=names, dates=dates, phones=phones, address=address)
    redactor = redactor.selecting(labels) if redactor else Redactor(labels=labels)
    prefix = f"{base}/" if base else ""
    check_output_path(spark, prefix + output_dir)
    if stats_path is not None:
        check_stats_path(spark, prefix + stats_path, stats_as_file)

    files = scan_documents(spark, source).withColumns(
        {"run_id": F.lit(0), "output_dir": F.lit(output_dir)}
    )
    outcomes = _outcomes(files, redactor, "output_dir")
    default_skipped_path = f"{hadoop.qualify_path(spark, prefix + output_dir)}-skipped"
    _write_skipped_files(
        outcomes,
        default_skipped_path if skipped_path is None else prefix + skipped_path,
    )
    written = outcomes.where(F.col("status") == WRITTEN)
    write_documents(
        written.withColumn("name", F.substring_index("out_path", "/", -1)),
        prefix + output_dir,
        "name",
    )
    if stats_path is not None:
        write_stats(written, prefix + stats_path, single_file=stats_as_file)
    return outcomes.select("path", "status", "out_path", "redacted", "report")


def run_requests(
    requests: DataFrame,
    input_root: str,
    output_root: str,
    redactor: Redactor,
    skipped_path: str | None = None,
) -> DataFrame:
    """Execute a table of :func:`redact_files`-style requests in a single distributed pass.

    Each request has ``run_id``, ``input_glob``, the four ``mask_`` flags, ``output_dir`` and ``stats_path``.
    Its paths are resolved against the two roots and cannot escape them. A request with a null glob or output
    directory is rejected before anything is read. When runs share an output file, the highest ``run_id`` wins.
    The :func:`report_skipped` report is written first, by default to ``skipped-files`` under ``output_root``.

    Returns:
        One row per request: ``status`` (done or rejected), the counts of matched, rejected and
        written files, and the count of masked characters.
    """
    outcomes = _execute_requests(
        requests,
        input_root,
        output_root,
        redactor,
        place=_confine_path,
        skipped_path=skipped_path,
    )
    is_written = F.col("status") == WRITTEN
    totals = outcomes.groupBy("run_id").agg(
        F.count("*").alias("n_matched"),
        F.count_if(F.isnull("out_path")).alias("n_rejected"),
        F.count_if(is_written).alias("n_written"),
        F.sum(F.when(is_written, F.col("n_masked"))).alias("n_masked"),
    )
    statuses = requests.select(
        "run_id",
        F.when(_is_complete_request(), "done").otherwise("rejected").alias("status"),
    )
    return statuses.join(totals, "run_id", "left").fillna(0)


def run_with_stats_files(
    requests: DataFrame, input_root: str, output_root: str, redactor: Redactor
) -> DataFrame:
    """Execute the requests that have a ``stats_path``, writing each run's statistics as a single plain file.

    Each run writes to its own ``run-<run_id>`` directory under ``output_root``, so runs never overwrite each other.
    An existing file at a statistics path is replaced; a directory there raises before any work starts. If any
    file cannot be written, the error is raised and all previous files are preserved.

    Returns:
        The statistics files as read back: ``run_id``, and each block's ``out_path`` and ``report``.
    """
    paths = stats_files(requests)
    runs = requests.where(F.isnotnull("stats_path"))
    _check_no_directories(paths, output_root)
    with releasing():
        _execute_requests(
            runs,
            input_root,
            output_root,
            redactor,
            place=_run_folder_path,
            stats_as_files=True,
        )
    out_path_regex = rf"(?s)\A{FILE_PREFIX}(.*\Q{OUTPUT_SUFFIX}\E)\n"
    blocks = read_stats_files(paths, output_root)
    return blocks.select(
        "run_id",
        F.regexp_extract("report", out_path_regex, 1).alias("out_path"),
        "report",
    )


def stats_files(requests: DataFrame) -> DataFrame:
    """Return the ``run_id`` and root-relative ``path`` of each statistics file :func:`run_with_stats_files` writes."""
    runs = requests.where(_is_complete_request() & F.isnotnull("stats_path"))
    return runs.select("run_id", _run_folder_path("stats_path").alias("path"))


def report_skipped(
    requests: DataFrame, input_root: str, skipped_path: str
) -> DataFrame:
    """Write and return the inputs that :func:`run_requests` would skip. This is a dry run: nothing is redacted.

    Returns:
        ``run_id``, ``path``, ``reason`` (unreadable, invalid_utf8, name_too_long or collided), ``bad_byte`` (the
        offset where decoding fails) and ``kept_path`` (the input that is written instead of a collided one).
    """
    with releasing():
        files = materialize(
            _decode_requested_files(_read_requested_files(requests, input_root)).select(
                *_FILE_COLUMNS
            )
        )
        return _write_skipped_files(
            _resolve_file_status(files.withColumn("place", F.col("out_path"))),
            skipped_path,
        )


def match_globs(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Join ``files`` to each (run_id, input_glob) request whose glob matches their ``path``.

    The join keys are path depth and literal directory prefix, so a path is only tested against patterns
    that could match it.
    """
    segments = F.split("path", "/")
    depth = F.size(segments)
    parent_dirs = F.transform(
        F.sequence(F.lit(0), depth - 1),
        lambda n: F.when(n == 0, "").otherwise(
            F.concat(F.array_join(F.slice(segments, 1, n), "/"), F.lit("/"))
        ),
    )
    keyed_files = files.withColumn("depth", depth).withColumn(
        "folder", F.explode(parent_dirs)
    )
    patterns = _expand_glob_patterns(requests).withColumn(
        "depth", F.size(F.split("pattern", "/"))
    )
    is_match = F.regexp_like("path", F.concat(F.lit(r"\A"), "regex", F.lit(r"\z")))
    return (
        keyed_files.join(patterns, ["folder", "depth"])
        .where(is_match)
        .select("run_id", *files.columns)
    )


def output_names(files: DataFrame, output_dir: str) -> DataFrame:
    """Return each ``path`` with its ``out_path`` and ``n_sharing``; a count above 1 means an output collision."""
    paths = files.select(
        "path", output_path("path", F.lit(output_dir)).alias("out_path")
    )
    counts = paths.groupBy("out_path").agg(F.count("*").alias("n_sharing"))
    return salted_join(paths, counts, "out_path", spread_by="path").select(
        "path", "out_path", "n_sharing"
    )


def _expand_glob_patterns(requests: DataFrame) -> DataFrame:
    """Expand each request's ``input_glob`` into one (run_id, pattern, folder, regex) row per pattern."""
    fields = ("pattern", "folder", "regex")

    @F.arrow_udf(f"ARRAY<STRUCT<{', '.join(f'{name} STRING' for name in fields)}>>")
    def parse_globs(input_globs: pa.Array) -> pa.Array:
        return pa.array(
            [
                [
                    (p, globs.split_literal_prefix(p)[0], globs.to_regex(p))
                    for p in globs.expand_input_pattern(glob)
                ]
                for glob in input_globs.to_pylist()
            ],
            pa.list_(pa.struct([(name, pa.string()) for name in fields])),
        )

    return explode_structs(requests, parse_globs("input_glob"), "run_id")


def _is_complete_request() -> Column:
    return F.col("input_glob").isNotNull() & F.col("output_dir").isNotNull()


def _read_requested_files(
    requests: DataFrame, input_root: str, *extra_cols: Column
) -> DataFrame:
    """Return one (run_id, path, output_dir, labels, *extra_cols, content) row per complete request and matched file."""
    runs = requests.where(_is_complete_request())
    searches = _expand_glob_patterns(runs).select(
        F.col("run_id").alias("search_id"), "pattern"
    )
    matched = find_files(searches, input_root).withColumnRenamed("search_id", "run_id")
    files = matched.join(
        runs.select(
            "run_id", "output_dir", labels_from_flags().alias("labels"), *extra_cols
        ),
        "run_id",
    )
    return read_files(files, input_root)


def _execute_requests(
    requests: DataFrame,
    input_root: str,
    output_root: str,
    redactor: Redactor,
    *,
    place: Callable[[str], Column],
    skipped_path: str | None = None,
    stats_as_files: bool = False,
) -> DataFrame:
    """Write all requested outputs and return the per-file outcomes.

    ``place`` resolves a request's path column to a path relative to ``output_root``.
    """
    # Resolve the directory once per request. Doing it per file would add a Python worker to every redaction task.
    files = _read_requested_files(
        requests, input_root, place("output_dir").alias("folder")
    )
    outcomes = _outcomes(files, redactor.selecting(F.col("labels")), "folder")
    _write_skipped_files(outcomes, skipped_path or f"{output_root}/skipped-files")
    written = outcomes.where(F.col("status") == WRITTEN)
    runs = requests.where(_is_complete_request())
    _create_folders(
        runs.select(place("output_dir").alias("folder")).distinct(), output_root
    )
    write_documents(written.where("is_superseded IS NOT TRUE"), output_root, "place")

    stats_paths = runs.where("stats_path IS NOT NULL").select(
        "run_id", place("stats_path").alias("path")
    )
    latest_runs = stats_paths.groupBy("path").agg(F.max("run_id").alias("run_id"))
    write_stats_by_run(written, latest_runs, output_root, single_files=stats_as_files)
    return outcomes


def _run_folder_path(path: str) -> Column:
    return F.concat(F.lit("run-"), "run_id", F.lit("/"), _confine_path(path))


def _confine_path(path: str) -> Column:
    @F.arrow_udf("string")
    def confine_paths(paths: pa.Array) -> pa.Array:
        return pa.array(
            [path and confined(path) for path in paths.to_pylist()], paths.type
        )

    return confine_paths(path)


def _check_no_directories(paths: DataFrame, root: str) -> None:
    root_uri = hadoop.qualify_path(paths.sparkSession, root)

    @F.arrow_udf("boolean")
    def is_directory(file_paths: pa.Array) -> pa.Array:
        return pa.array(
            map(open_folder(root_uri).is_folder, file_paths.to_pylist()), pa.bool_()
        )

    if conflict := paths.where(is_directory("path")).first():
        raise IsADirectoryError(
            f"{root_uri}/{conflict.path} is a folder, so it cannot be replaced by a file."
        )


def _create_folders(paths: DataFrame, root: str) -> None:
    root_uri = hadoop.qualify_path(paths.sparkSession, root)

    def create_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = open_folder(root_uri)
        for batch in batches:
            for path in batch[0].to_pylist():
                folder.create(path)
            yield batch

    paths.mapInArrow(create_directories, paths.schema).write.format("noop").mode(
        "append"
    ).save()


def _decode_requested_files(files: DataFrame) -> DataFrame:
    """Decode the files, setting ``out_path`` for those that decode and ``bad_byte`` for those with invalid UTF-8."""
    invalid_byte_offset = F.when(
        ~F.is_valid_utf8(F.col("content").cast("string")), utf8_prefix_length("content")
    )
    out_path = F.when(F.col("status") == OK, output_path("path", "output_dir"))
    is_too_long = (
        F.octet_length(F.substring_index("out_path", "/", -1)) > _MAX_NAME_BYTES
    )
    return (
        decode_documents(files.withColumn("bad_byte", invalid_byte_offset))
        .withColumn("out_path", out_path)
        .withColumn(
            "status", F.when(is_too_long, NAME_TOO_LONG).otherwise(F.col("status"))
        )
    )


def _outcomes(files: DataFrame, redactor: Redactor, folder: str) -> DataFrame:
    """Redact each (run_id, path, content, output_dir) row once and resolve its status and target path in ``folder``."""
    with releasing() as retain:
        redacted = redactor.redact(_decode_requested_files(files))
        report = format_statistics_block("out_path")
        n_masked = count_changed("text", "redacted")
        target_path = F.when(F.isnotnull("out_path"), output_path("path", folder))
        derived_cols = (
            report.alias("report"),
            n_masked.alias("n_masked"),
            target_path.alias("place"),
        )
        materialized = retain(
            materialize(redacted.select(*_FILE_COLUMNS, "redacted", *derived_cols))
        )
    return _resolve_file_status(materialized)


def _resolve_file_status(files: DataFrame) -> DataFrame:
    """Set the final ``status`` of valid files, and add ``kept_path`` and ``is_superseded`` (by a later run).

    Only collided or superseded files are joined back, by path, so the text is not shuffled unless there are
    many of them.
    """
    valid_files = files.where(F.col("status") == OK).select(
        "path", F.struct("run_id", "place").alias("target")
    )
    is_superseded = F.col("target.run_id") < F.max("target.run_id").over(
        Window.partitionBy("target.place")
    )
    winners = (
        valid_files.groupBy("target")
        .agg(F.max("path").alias("winner"))
        .withColumn("is_superseded", is_superseded)
    )
    conflicts = materialize(
        salted_join(valid_files, winners, "target", spread_by="path")
        .where("path != winner OR is_superseded")
        .selectExpr(
            "target.run_id",
            "path",
            "nullif(winner, path) AS kept_path",
            "is_superseded",
        )
    )
    status = (
        F.when(F.isnotnull("kept_path"), COLLIDED)
        .when(F.col("status") == OK, WRITTEN)
        .otherwise(F.col("status"))
    )
    return files.join(conflicts, ["run_id", "path"], "left").withColumn(
        "status", status
    )


def _write_skipped_files(outcomes: DataFrame, path: str) -> DataFrame:
    skipped = outcomes.where(F.col("status") != WRITTEN)
    stored = replace_output(
        skipped.selectExpr(
            "run_id", "path", "status AS reason", "bad_byte", "kept_path"
        ),
        path,
    )
    for reason, n_files in stored.groupBy("reason").count().collect():
        logger.warning(
            "%d file(s) will not be written: %s. They are listed in %s",
            n_files,
            reason,
            path,
        )
    return stored
