"""Redact a directory of text files. See ``python -m inkmask --help``, or run this file with ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from inkmask.labels import CATEGORY_LABELS
from inkmask.operators.file_jobs import WRITTEN, redact_files
from inkmask.operators.pretrained import OnnxModel
from inkmask.operators.redactor import Redactor
from inkmask.session import build_session

# Limits console output only; the saved list of skipped files is never truncated.
_MAX_SKIPPED_FILES_SHOWN = 1_000


def main(argv: Sequence[str] | None = None) -> None:
    """Run the file redaction job, then print the skipped files and the file count per status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (args.names or args.address) and not (args.lexicon or args.model):
        parser.error("--names and --address need --lexicon or --model")
    stats_path = args.stats_file or args.stats
    if stats_path in ("stdout", "stderr"):
        parser.error(
            "the executors write the statistics, so --stats takes a path and not a stream"
        )

    spark = SparkSession.getActiveSession() or build_session()
    categories = {category: getattr(args, category) for category in CATEGORY_LABELS}
    path_options = {
        "stats_path": stats_path,
        "stats_as_file": bool(args.stats_file),
        "skipped_path": args.skipped,
    }
    redactor = _build_redactor(spark, args)
    status_df = redact_files(
        spark, args.input, args.output, redactor=redactor, **path_options, **categories
    )
    skipped_df = status_df.where(status_df["status"] != WRITTEN).select(
        "path", "status"
    )
    for path, status in skipped_df.orderBy("path").take(_MAX_SKIPPED_FILES_SHOWN):
        print(f"skipped {path}: {status}", file=sys.stderr)
    for status, n_files in sorted(status_df.groupBy("status").count().collect()):
        print(f"{status}: {n_files}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="inkmask", description="Mask personal data in text files with Spark."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="a glob, a file, or a folder with everything below it",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the .censored files"
    )
    stats_group = parser.add_mutually_exclusive_group()
    stats_group.add_argument(
        "--stats",
        help="a folder, or an existing file, for what was found in each input",
    )
    stats_group.add_argument("--stats-file", help="like --stats, but always one file")
    parser.add_argument(
        "--skipped",
        help="a folder for the list of all skipped files; by default <output>-skipped",
    )
    for category, labels in CATEGORY_LABELS.items():
        parser.add_argument(
            f"--{category}", action="store_true", help=f"mask {', '.join(labels)}"
        )
    recognizer_group = parser.add_mutually_exclusive_group()
    recognizer_group.add_argument(
        "--lexicon",
        help="a Parquet table, or a CSV file with a header, of term, label and tier",
    )
    recognizer_group.add_argument(
        "--model", help="the folder of a token classification model in ONNX format"
    )
    return parser


def _build_redactor(spark: SparkSession, args: argparse.Namespace) -> Redactor | None:
    if args.model:
        model = OnnxModel.from_folder(spark, args.model)
        return Redactor.from_models(model.entity_recognizer(), model.token_recognizer())
    return (
        Redactor.from_lexicon(_read_lexicon(spark, args.lexicon))
        if args.lexicon
        else None
    )


def _read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.csv(
            path,
            "term STRING, label STRING, tier INT",
            header=True,
            enforceSchema=False,
        )
    return spark.read.parquet(path)


if __name__ == "__main__":
    main()
