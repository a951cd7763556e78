"""Shared job helpers for the archive's lexicons, models, redactor and output location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkmask.operators.lexicon import BROADCAST_LIMIT_BYTES, Lexicon
from inkmask.operators.pretrained import OnnxModel
from inkmask.operators.redactor import Redactor
from inkmask.sources.archive import read_table
from inkmask.sources.outputs import replace_output
from inkmask.sources.scratch import new_scratch_path

# The directory that reports list as the location of the redacted files.
OUTPUT_FOLDER = "out"


def load_archive_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the archive's lexicon of known names and places."""
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def load_directory_lexicon(
    spark: SparkSession, data_dir: str, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> Lexicon:
    """Load the lexicon plus the directory of contacts, addresses and places, which grows with the archive."""
    entries = read_table(spark, data_dir, "lexicon").drop("added_on")
    return Lexicon(
        entries.unionByName(read_table(spark, data_dir, "directory_terms")),
        broadcast_limit,
    )


def load_archive_models(
    spark: SparkSession, data_dir: str
) -> tuple[OnnxModel, OnnxModel]:
    """Load the pretrained entity recognizer and subword tagger from ``entity/`` and ``token/`` in ``model_files``."""
    files = read_table(spark, data_dir, "model_files")
    return tuple(
        OnnxModel(files.where(files["path"].startswith(prefix)))
        for prefix in ("entity/", "token/")
    )


def build_archive_redactor(spark: SparkSession, data_dir: str) -> Redactor:
    """Build a redactor for all four categories from the archive's lexicon."""
    return Redactor.from_lexicon(load_archive_lexicon(spark, data_dir))


def resolve_output_location(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new directory in the shared scratch space, which lasts as long as the application."""
    return output or new_scratch_path(spark, "output")


def overwrite_table(df: DataFrame, output: str | None) -> DataFrame:
    """Overwrite the table at ``output`` with ``df`` and return the stored result."""
    return replace_output(df, resolve_output_location(df.sparkSession, output))
