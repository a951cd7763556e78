"""Merge a tagger's BIO begin and inside tags into entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkmask.operators.stored_spans import RANGE_COLUMNS, distinct_ranges

_BLOCK_BITS = 7


def merge_tags(spans: DataFrame, key: str) -> DataFrame:
    """Return one row per entity with the key, a 1-based ``entity_no``, ``kind``, offsets and ``n_tags``.

    A tag continues the previous tag's entity if both have the same kind and it either starts where that
    tag ends, like a subword token, or is an inside tag one character later. Any other tag starts a new
    entity, so malformed sequences are tolerated.

    Tags are numbered within short blocks of text, which distributes a skewed document across many tasks.
    """
    tags = distinct_ranges(spans.where(F.col("label").rlike(r"(?s)\A[BI]-.")), key)
    numbered = _assign_entity_numbers_by_block(tags, key)
    return numbered.groupBy(
        key, "entity_no", _entity_kind(F.col("label")).alias("kind")
    ).agg(
        F.min("start_char").alias("start_char"),
        F.max("end_char").alias("end_char"),
        F.count("*").alias("n_tags"),
    )


def _assign_entity_numbers(tags: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``entity_no``, the running count of entity starts in the partition, including the current tag."""
    window = Window.partitionBy(*partition_cols).orderBy(*RANGE_COLUMNS)
    tag = F.struct(*RANGE_COLUMNS)
    starts_entity = ~_continues_entity(tag, F.lag(tag).over(window))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tags.withColumn(
        "entity_no", F.count_if(starts_entity).over(running_window).cast("int")
    )


def _assign_entity_numbers_by_block(tags: DataFrame, key: str) -> DataFrame:
    """Number entities within short text blocks, then offset the numbers using a window over one row per block."""
    numbered = _assign_entity_numbers(
        tags.withColumn("block", F.shiftright("start_char", _BLOCK_BITS)), key, "block"
    )
    tag = F.struct(*RANGE_COLUMNS)
    n_entities = F.col("opened")
    window = Window.partitionBy(key).orderBy("block")
    n_continued = _continues_entity(F.col("first"), F.lag("last").over(window)).cast(
        "int"
    )
    block_offsets = (
        numbered.groupBy(key, "block")
        .agg(
            F.min(tag).alias("first"),
            F.max(tag).alias("last"),
            F.max("entity_no").alias("opened"),
        )
        .select(
            key,
            "block",
            (F.sum(n_entities - n_continued).over(window) - n_entities)
            .cast("int")
            .alias("shift"),
        )
    )
    return numbered.join(block_offsets, [key, "block"]).withColumn(
        "entity_no", F.col("entity_no") + F.col("shift")
    )


def _entity_kind(label: Column) -> Column:
    return F.substr(label, F.lit(3))


def _continues_entity(tag: Column, prev_tag: Column) -> Column:
    gap = tag["start_char"] - prev_tag["end_char"]
    is_adjacent = (gap == 0) | ((gap == 1) & tag["label"].startswith("I-"))
    return (
        prev_tag.isNotNull()
        & is_adjacent
        & (_entity_kind(tag["label"]) == _entity_kind(prev_tag["label"]))
    )
