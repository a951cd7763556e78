"""Entry points that run each operator on a full table in a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.llm.corpus import read_documents, read_table
from inkmask.llm.decontamination import flag_contaminated
from inkmask.llm.exact_dedup import DigestIndex
from inkmask.llm.jaccard_join import near_duplicate_groups
from inkmask.llm.language_model import score_documents
from inkmask.llm.lexical_search import SearchIndex
from inkmask.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    train_personal_data_model,
)
from inkmask.llm.quality import train_quality_model
from inkmask.llm.segmentation import sample_segmentations
from inkmask.llm.sharding import assign_shards
from inkmask.llm.token_counts import count_tokens
from inkmask.sources import hadoop
from inkmask.sources.scratch import new_scratch_path

PAGE_METADATA_COLUMNS = ("lang", "source", "n_chars")
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Pass the folder of the tokenizers, or name it in TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, using a model co-trained from ``labels``."""
    docs = read_documents(spark, data_dir)
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels"), PAGE_METADATA_COLUMNS
    ).score(docs)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context window of ``limit`` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy, using the digest index at ``index_path`` or a new one.

    All documents are added to the index in two batches: first the older half by id, then the rest.
    """
    docs = read_documents(spark, data_dir)
    [[median_id]] = docs.agg(F.percentile_approx("doc_id", 0.5)).collect()
    is_older = F.coalesce(F.col("doc_id") <= F.lit(median_id), F.lit(False))
    index = DigestIndex(spark, index_path or new_scratch_path(spark, "digests"))
    return index.backfill([docs.where(is_older), docs.where(~is_older)])


def sharded_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 256
) -> DataFrame:
    """Assign each document a lookup table slot and a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), range(n_shards))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a recurrent model trained on a 90% split of the documents."""
    return score_documents(
        read_documents(spark, data_dir),
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0,
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with their scores and a round-trip check."""
    return sample_segmentations(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and edge count, using 5-word shingles and a Jaccard cutoff of 0.8."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from ``benchmark``, even with a few words changed."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def ranked_documents(
    spark: SparkSession, data_dir: str, k: int = 10, index_path: str | None = None
) -> DataFrame:
    """Index all documents and return the top ``k`` by BM25 score for each item in ``benchmark``."""
    index = SearchIndex.build(read_documents(spark, data_dir), index_path)
    return index.search(read_table(spark, data_dir, "benchmark"), k)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern-matched PII counts by kind, a digest of those spans, and all detected spans.

    Spans are formatted as ``kind:start:end``, and ``n_learned`` counts those found by the span model. If the directory
    contains ``emails`` and ``gold_labels``, the model also learns names, addresses and phone formats from them.
    """
    docs = read_documents(spark, data_dir)
    labelled_emails = None
    if all(
        hadoop.exists(spark, f"{data_dir}/{name}.parquet")
        for name in ("emails", "gold_labels")
    ):
        labels = (
            read_table(spark, data_dir, "gold_labels")
            .where("fold = 'train'")
            .select("mail_id", "spans")
        )
        labelled_emails = (
            read_table(spark, data_dir, "emails")
            .select("mail_id", "text")
            .join(labels, "mail_id")
        )
    model = train_personal_data_model(
        read_table(spark, data_dir, "documents"), labelled_emails
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(name: str, spans: Column, excluding: Column) -> Column:
        return (F.size(spans) - F.size(excluding)).cast("long").alias(f"n_{name}")

    return find_personal_data(docs, model).select(
        "doc_id",
        *(
            count_spans(
                kind,
                pattern_spans,
                excluding=F.array_remove(pattern_spans["kind"], kind),
            )
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        count_spans("learned", F.col("spans"), excluding=pattern_spans),
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start_char, s.end_char)
        ),
        ",",
    )
