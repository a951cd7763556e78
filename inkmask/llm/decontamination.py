"""Detect benchmark passages in a corpus using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words at the 1 positions of a mask such as ``11101011``; words at the 0 positions may
differ. Corpus seeds are joined with benchmark seeds, and the words around each hit are then compared.
A Bloom filter of the benchmark seeds discards almost all of the corpus before that join.

A *passage* is a seed with its surrounding words. Each passage is compared once, however many items contain it, and
matches are then joined back to those items. To avoid skew, the hits of a boilerplate seed are never shuffled to one
task: they stay in place if the benchmark is small enough to broadcast, and are salted by document otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.llm.corpus import drop_rows, select_id_and_text, row_fingerprint
from inkmask.llm.spaced_seeds import SEED_SCHEMA, SpacedSeeds
from inkmask.llm.tokens import slice_batches
from inkmask.operators.bloom import BloomFilter
from inkmask.operators.skew import lookup_join
from inkmask.sources.scratch import materialize, releasing

DEFAULT_SEEDS = SpacedSeeds()
# Padding values for positions beyond the ends of a text. They differ so that padding never counts as a match.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row (``key``, ``item_id``, ``start_word``, ``end_word``) per document span that overlaps an item.

    ``benchmark`` has the columns ``item_id`` and ``text``, and can be any size. Words are case-insensitive runs of
    letters and digits, or single characters in scripts without spaces. Offsets are zero-based; the end is exclusive.
    Every item with at least one word is searched for, so filter out items short enough to match by chance.
    A passage shared by several items is reported for each. Texts are never truncated, texts without words have no
    overlaps, and duplicate rows are reported once.
    """
    overlaps = _compute_overlaps(docs, benchmark, seeds, key, text)
    return overlaps.select(
        F.col("doc_id").alias(key), "item_id", "start_word", "end_word"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs``, summarizing its :func:`find_overlaps` results.

    Rows with null or duplicate keys are evaluated independently on their full text, and other columns are ignored.
    An empty benchmark flags nothing, and empty ``docs`` give empty output.

    Returns:
        ``key``, ``contaminated``, ``n_items``, ``overlap_words`` (the length of the longest overlap, or 0) and the
        ``item_id`` of that overlap, with ties going to the smallest id.
    """
    length = F.col("end_word") - F.col("start_word")
    with releasing() as keep:
        overlap_stats = (
            _compute_overlaps(docs, benchmark, seeds, key, text)
            .groupBy("handle", "item_id")
            .agg(F.max(length).alias("length"))
            .groupBy("handle")
            .agg(
                F.count("*").alias("n_items"),
                F.max("length").alias("overlap_words"),
                F.min_by("item_id", F.struct(-F.col("length"), "item_id")).alias(
                    "item_id"
                ),
            )
        )
        overlap_stats = keep(materialize(overlap_stats))
    doc_keys = docs.select(
        F.col(key).alias("doc_id"), row_fingerprint(key, text).alias("handle")
    )
    return doc_keys.join(overlap_stats, "handle", "left").select(
        F.col("doc_id").alias(key),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("overlap_words", F.lit(0)).alias("overlap_words"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    with releasing() as keep:
        hits = _find_verified_hits(
            docs, _build_passage_index(benchmark, seeds), seeds, key, text
        )
        contaminated = keep(materialize(hits.select("handle").distinct()))
    return drop_rows(docs, contaminated, key, text)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, key: str, text: str
) -> DataFrame:
    passages = _build_passage_index(benchmark, seeds)
    hits = _find_verified_hits(docs, passages, seeds, key, text)
    passage_items = passages.select("passage", "item_id", "item_position")
    verified = F.col("verified")
    context_start = F.col("position") - seeds.reach
    return (
        lookup_join(hits, passage_items, "passage", spread_by="handle")
        .groupBy(
            "doc_id", "handle", "item_id", F.col("position") - F.col("item_position")
        )
        .agg(
            F.min(
                context_start + F.bit_count(verified.bitwiseXOR(verified - 1)) - 1
            ).alias("start_word"),
            F.max(context_start + F.length(F.bin(verified))).alias("end_word"),
        )
    )


def _build_passage_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Materialize one row per seed of each item, with its ``passage`` hash and the matching word count ``needed``."""
    lengths = range(1, seeds.window + 1)
    masks = [
        [seeds.all_masks.index(mask) for mask in seeds.masks_for(length)]
        for length in lengths
    ]
    min_matches = [length - seeds.tolerated(length) for length in lengths]
    length = F.least("n_words", F.lit(seeds.window)).cast("int")
    items = select_id_and_text(benchmark, "item_id", "text")
    all_mask_ids = range(len(seeds.all_masks))
    return materialize(
        _extract_seeds(
            items,
            seeds,
            all_mask_ids,
            _BEYOND_ITEM,
            lambda hashes: np.arange(len(hashes)),
        )
        .where(F.array_contains(F.element_at(F.lit(masks), length), F.col("mask")))
        .withColumnsRenamed(
            {
                "doc_id": "item_id",
                "position": "item_position",
                "context": "item_context",
            }
        )
        .withColumn("needed", F.element_at(F.lit(min_matches), length))
        .withColumn("passage", F.xxhash64("seed", "item_context", "needed"))
    )


def _find_verified_hits(
    docs: DataFrame, passages: DataFrame, seeds: SpacedSeeds, key: str, text: str
) -> DataFrame:
    """Return the document-passage seed hits that lie in an overlap, with a ``verified`` bitmask of matching words."""
    distinct_passages = materialize(
        passages.select("seed", "passage", "item_context", "needed").distinct()
    )
    n_seeds, masks = passages.agg(F.count("*"), F.collect_set("mask")).first()
    bloom_filter = BloomFilter(distinct_passages.select("seed"), n_seeds)
    texts = select_id_and_text(
        docs, key, text, row_fingerprint(key, text).alias("handle")
    )
    hits = materialize(
        _extract_seeds(texts, seeds, masks, _BEYOND_DOCUMENT, bloom_filter.probe).drop(
            "mask", "n_words"
        )
    )
    return (
        lookup_join(hits, distinct_passages, "seed", spread_by="handle")
        .withColumn("agreeing", F.explode(F.array(_match_bitmask(seeds))))
        .withColumn("verified", _verified_bitmask(seeds))
        .where("verified != 0")
        .select("doc_id", "handle", "position", "passage", "verified")
    )


def _match_bitmask(seeds: SpacedSeeds) -> Column:
    """Return a bitmask of the positions around a hit where the document and the item have the same word."""
    bits = (
        F.shiftleft(
            (F.col("context")[offset] == F.col("item_context")[offset]).cast("long"),
            offset,
        )
        for offset in range(seeds.reach + seeds.window)
    )
    return reduce(Column.bitwiseOR, bits)


def _verified_bitmask(seeds: SpacedSeeds) -> Column:
    """Return the ``agreeing`` bits that lie in a window with at least ``needed`` matches."""
    windows = (
        F.col("agreeing").bitwiseAND((1 << seeds.window) - 1 << shift)
        for shift in range(seeds.reach + 1)
    )
    matching_windows = (
        F.when(F.bit_count(bits) >= F.col("needed"), bits).otherwise(0)
        for bits in windows
    )
    return reduce(Column.bitwiseOR, matching_windows)


def _extract_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    masks: Sequence[int],
    pad_value: int,
    selector: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            result
            for batch in slice_batches(batches)
            for result in seeds.find(batch, masks, pad_value, selector)
        )

    return texts.mapInArrow(
        find_seeds, f"{texts.drop('text').schema.toDDL()}, {SEED_SCHEMA}"
    )
