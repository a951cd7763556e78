"""Near-duplicate grouping by the exact Jaccard similarity of word n-grams.

Three lossless reductions are applied before the similarity join in :mod:`inkmask.llm.fragment_join`:

1. Documents with too many unshared n-grams to meet the threshold are pruned. In most corpora only a few remain.
2. Documents with identical n-gram sets (``copies``) are collapsed into one set.
3. Sets of equal size that differ only in unshared n-grams, such as a template with an id filled in, have the same
   overlap with every other set. Each such equivalence class (``twins``) is also collapsed into one set.

Nothing is sampled or capped, so no similar pair is missed. N-grams are compared by their hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.llm.corpus import keep_rows, select_id_and_text, row_fingerprint
from inkmask.llm.fragment_join import link_similar_sets
from inkmask.llm.set_blocks import HASH_BITS, JoinSettings
from inkmask.llm.shingles import (
    NGRAMS_PER_FRAGMENT,
    count_unshared_ngrams,
    compute_shingle_sets,
)
from inkmask.llm.tokens import slice_batches
from inkmask.operators.bloom import BloomFilter
from inkmask.operators.components import connected_components
from inkmask.operators.skew import salted_join, split_join
from inkmask.sources.scratch import materialize, releasing


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    settings: JoinSettings = JoinSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row of ``docs`` to its connected component in the graph that links similar texts.

    A text's shingle set is its distinct ``width``-word n-grams, after splitting on ASCII whitespace and lowercasing
    A to Z. A shorter text forms a single n-gram. Null, empty and blank texts have no n-grams and are never linked.
    Texts are never truncated. Rows with null or duplicate keys are treated as ordinary documents, so duplicate rows
    link to each other. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``key``, ``n_shingles`` (the shingle set size), ``component_id`` (the smallest key in the group, null only if
        all are), ``n_links`` (the number of other linked rows) and ``kept`` (true for one row with that smallest key).
    """
    groups = _compute_duplicate_groups(docs, width, settings, key, text)
    return groups.select(
        F.col("doc_id").alias(key),
        F.col("size").alias("n_shingles"),
        *groups.columns[-3:],
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    settings: JoinSettings = JoinSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows :func:`near_duplicate_groups` keeps, with all columns. Duplicate blank rows are kept once."""
    return keep_rows(
        docs, _compute_duplicate_groups(docs, width, settings, key, text), key, text
    )


def _compute_duplicate_groups(
    docs: DataFrame, width: int, settings: JoinSettings, key: str, text: str
) -> DataFrame:
    texts = select_id_and_text(
        docs, key, text, row_fingerprint(key, text).alias("handle")
    )
    rows = materialize(_with_set_digests(texts, width))
    with releasing() as retain:
        candidate_sets = materialize(_find_candidate_sets(rows, texts, width, settings))
        ranked = materialize(
            _with_ngram_ranks(
                candidate_sets, _build_postings(candidate_sets, texts, width), settings
            )
        )
        representatives = retain(
            materialize(_with_group_representatives(ranked, settings))
        )
    return salted_join(
        rows, representatives, "digest", spread_by="row", how="left"
    ).selectExpr(
        "doc_id",
        "handle",
        "size",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "leader IS NULL OR row = leader.row AS kept",
    )


def _with_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Replace each text with the ``size`` and ``digest`` of its shingle set, and add a unique ``row`` id."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ngrams, offsets = compute_shingle_sets(batch["text"], width)
            digests = [
                blake2b(ngrams[start:end], digest_size=16).hexdigest()
                for start, end in pairwise(offsets.tolist())
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "handle": batch["handle"],
                "size": np.diff(offsets),
                "digest": digests,
            }
            yield pa.record_batch(columns)

    set_digests = texts.mapInArrow(
        compute_digests, "doc_id BIGINT, handle STRING, size BIGINT, digest STRING"
    )
    return set_digests.withColumn("row", F.monotonically_increasing_id())


def _find_candidate_sets(
    rows: DataFrame, texts: DataFrame, width: int, settings: JoinSettings
) -> DataFrame:
    """Return each distinct set that shares enough n-grams to link, with its count of ``copies`` and ``first`` row."""
    size = F.col("size")
    n_shared = F.expr("size - coalesce(n_unshared, 0)")
    unshared_counts = count_unshared_ngrams(
        texts,
        width,
        math.ceil((rows.agg(F.sum(size)).first()[0] or 1) / NGRAMS_PER_FRAGMENT),
    )
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "handle", "row")
    )
    return (
        split_join(
            rows,
            unshared_counts,
            "doc_id",
            spread_by="row",
            how="left",
            rows_per_part=settings.rows_per_part,
        )
        .where((size > 0) & settings.links(n_shared, size + n_shared))
        .groupBy("digest", "size")
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
    )


def _build_postings(
    candidate_sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return one (``row``, ``gram``) per n-gram of each set. A Bloom filter drops other texts before the shuffle."""
    first_rows = candidate_sets.select("first.handle", "first.row")
    bloom_filter = BloomFilter(first_rows.select(F.xxhash64("handle")))

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(bloom_filter.probe(batch["hash"].to_numpy())).drop_columns(
                "hash"
            )
            for batch in batches
        )

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ngrams, offsets = compute_shingle_sets(batch["text"], width)
            ngram_lists = pa.ListArray.from_arrays(offsets, ngrams.view(np.int64))
            yield pa.record_batch({"row": batch["row"], "grams": ngram_lists})

    hashed = texts.select("handle", "text", F.xxhash64("handle").alias("hash"))
    candidate_texts = (
        hashed.mapInArrow(prefilter, "handle STRING, text STRING")
        .dropDuplicates(["handle"])
        .join(first_rows, "handle")
    )
    shingle_sets = materialize(
        candidate_texts.mapInArrow(extract_shingles, "row BIGINT, grams ARRAY<BIGINT>")
    )
    return shingle_sets.select("row", F.explode("grams").alias("gram"))


def _with_ngram_ranks(
    candidate_sets: DataFrame, postings: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add the sorted ``ranks`` of each set's shared n-grams, rarest first, and the ``name`` of its equivalence class."""
    rank = F.shiftleft(F.floor(F.log2("count")), HASH_BITS) + F.shiftrightunsigned(
        "gram", 64 - HASH_BITS
    )
    ngram_counts = materialize(
        postings.groupBy("gram").count().where("count > 1")
    ).hint("merge")
    shared_postings = split_join(
        postings,
        ngram_counts,
        "gram",
        "row",
        rows_per_part=settings.rows_per_part,
        counted_in="count",
    )
    ranks = shared_postings.groupBy("row").agg(F.sort_array(F.collect_list(rank)))
    ranked = candidate_sets.join(
        ranks.toDF("row", "ranks"), F.col("first.row") == F.col("row"), "left"
    ).drop("row")
    return ranked.withColumn("name", F.md5(F.struct("size", "ranks").cast("string")))


def _with_group_representatives(ranked: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set's ``leader`` (the first row of its group) and the ``n_links`` of each row with that set."""
    n_shared = F.size("ranks").cast("long")
    size = F.col("size")
    equivalence_classes = materialize(
        ranked.where(settings.links(n_shared, size + n_shared))
        .groupBy("name")
        .agg(F.sum("copies"), F.min("first"), F.first(size), F.first("ranks"))
        .toDF("name", "weight", "first", "size", "ranks")
    )
    links = link_similar_sets(equivalence_classes, settings)
    components = connected_components(
        links.select("name", "partner"), settings.rows_per_part
    ).toDF("name", "root")
    linked_classes = materialize(
        equivalence_classes.select(
            "name",
            "weight",
            "first",
            settings.links(n_shared, 2 * size).alias("twins_link"),
        )
        .join(
            links.groupBy("name").agg(F.sum("n_links").alias("n_outside")),
            "name",
            "left",
        )
        .join(components, "name", "left")
        .where("twins_link OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "name"))
    )
    # Both join keys can be skewed: one root may cover a huge component, and one name may cover very many sets.
    representatives = materialize(
        linked_classes.groupBy("root").agg(
            F.min("first").alias("leader"), F.count("*").alias("n_names")
        )
    )
    assignments = split_join(
        linked_classes,
        representatives,
        "root",
        "name",
        rows_per_part=settings.rows_per_part,
        counted_in="n_names",
    )
    return split_join(
        ranked,
        assignments.drop("first"),
        "name",
        "digest",
        "left",
        settings.rows_per_part,
    ).selectExpr(
        "digest",
        "coalesce(leader, first) AS leader",
        "if(twins_link, weight, copies) - 1 + coalesce(n_outside, 0) AS n_links",
    )
