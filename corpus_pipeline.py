"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns a subset of its input rows unchanged, including any extra
columns. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkmask.llm.corpus import read_table
from inkmask.llm.decontamination import drop_contaminated
from inkmask.llm.exact_dedup import DigestIndex
from inkmask.llm.jaccard_join import drop_near_duplicates
from inkmask.llm.quality import train_quality_model
from inkmask.llm.queries import (
    PAGE_METADATA_COLUMNS,
    SENTENCEPIECE_MODEL,
    resolve_tokenizer_path,
)
from inkmask.llm.segmentation import sample_segmentations
from inkmask.session import with_default_settings
from inkmask.sources.archive import repartition_if_small
from inkmask.sources.scratch import materialize, release, releasing, new_scratch_path

# Spark's Arrow batches default to 64 MB. Each is copied several times off-heap, where executor memory is limited.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty or blank texts and rows rejected by a co-trained classifier.

    Duplicate rows are either all kept or all dropped.
    """
    docs = _prepared(docs)
    return train_quality_model(
        docs, read_table(docs.sparkSession, sf_dir, "labels"), PAGE_METADATA_COLUMNS
    ).keep_good(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, index_path: str | None = None
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null is treated as empty. If ``index_path`` points to an index from earlier runs, also drop the texts those runs
    kept, and add the new texts to the index.
    """
    return DigestIndex(
        spark, index_path or new_scratch_path(spark, "digests")
    ).drop_duplicates(_prepared(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Texts with no words are never clustered.
    """
    return drop_near_duplicates(_prepared(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text contains a benchmark passage. Null and empty texts never match."""
    docs = _prepared(docs)
    return drop_contaminated(docs, read_table(docs.sparkSession, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to three distinct encodings per row, each validated by decoding.

    A null or empty text gets a single encoding with no token ids.
    """
    return sample_segmentations(
        _prepared(docs), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, index_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read.

    Runs that share an ``index_path`` never emit the same text twice.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    stage_options = {"exact_dedup": {"index_path": index_path}}
    for name, stage in STAGES:
        with releasing() as retain:
            docs = retain(
                materialize(stage(spark, docs, sf_dir, **stage_options.get(name, {})))
            )
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _prepared(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` across all cores and use small Arrow batches, without modifying the caller's session."""
    return repartition_if_small(with_default_settings(docs, _SMALL_ARROW_BATCH_CONF))
