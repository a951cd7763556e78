"""Jobs that query the catalogue of raw email files and export redacted emails as files.

Jobs that read an input directory from the filesystem are in :mod:`inkmask.operators.file_jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.reports import OUTPUT_SUFFIX
from inkmask.operators import file_jobs
from inkmask.plans.common import OUTPUT_FOLDER, resolve_output_location
from inkmask.plans.redaction import redact
from inkmask.sources import files
from inkmask.sources.archive import read_table


def scan_by_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files matching each run request's input glob, with their sizes."""
    file_sizes = read_table(spark, data_dir, "mail_files").select(
        "path", F.octet_length("content").cast("bigint").alias("n_bytes")
    )
    return file_jobs.match_globs(
        file_sizes, read_table(spark, data_dir, "run_requests")
    )


def output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's output name and the number of files that share it and would overwrite each other."""
    return file_jobs.output_names(
        read_table(spark, data_dir, "mail_files"), OUTPUT_FOLDER
    )


def decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file as strict UTF-8 with normalized line endings, or report why it cannot be decoded."""
    return files.decode_documents(
        read_table(spark, data_dir, "mail_files").select("path", "content")
    )


def export_redacted_mails(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each redacted email with non-null text to ``<mail_id>.censored``, then read back and return the files.

    Files are read by explicit path because listing the flat directory would run in a single task.
    """
    output = resolve_output_location(spark, output)
    file_name = F.concat("mail_id", F.lit(OUTPUT_SUFFIX))
    files.write_documents(
        redact(spark, data_dir).withColumn("out_path", file_name), output
    )
    paths = (
        read_table(spark, data_dir, "emails")
        .where("text IS NOT NULL")
        .select(file_name.alias("path"))
    )
    return files.read_files(paths, output).select(
        "path", F.col("content").cast("string").alias("redacted")
    )
