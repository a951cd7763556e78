"""Incremental exact deduplication of document batches against a persistent digest index."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.llm.corpus import keep_rows, select_id_and_text, row_fingerprint
from inkmask.operators.skew import salted_join
from inkmask.session import with_default_settings
from inkmask.sources import hadoop
from inkmask.sources.scratch import materialize, release

# Each bucket is merged by a single task. This many digests take about 200 MB.
DIGESTS_PER_BUCKET = 5_000_000
_ASCII_WHITESPACE = " \t\n\v\f\r"
# Directory prefixes for the first batch and for all later batches. The bucket count is appended to each.
_BASE, _ADDED = "buckets-", "added-"
# Without this, Spark re-sorts a bucket even if it consists of a single sorted file.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), _ASCII_WHITESPACE, text
    )
    return F.unhex(F.sha2(normalized, 256))


class DigestIndex:
    """A Parquet index under ``path`` that maps the digest of every text seen so far to its canonical document.

    The files are bucketed and sorted by digest, so a batch is merged with the index in one scan and only the batch
    is shuffled. The first batch forms the base, which is merged in its stored order; later ones are stored separately.

    The first batch also fixes the number of ``buckets``. By default there is one for every ``digests_per_bucket``
    digests in that batch, and at least one per shuffle partition. The directory is self-describing, so no persistent
    catalog is needed. Only one job may write to an index at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        digests_per_bucket: int = DIGESTS_PER_BUCKET,
    ):
        self.spark = spark
        self.path = hadoop.qualify_path(spark, path)
        self._asked_buckets = buckets
        self._digests_per_bucket = digests_per_bucket
        if buckets and self.buckets not in (None, buckets):
            raise ValueError(
                f"The index at {path} has {self.buckets} buckets, not {buckets}."
            )

    @property
    def buckets(self) -> int | None:
        """The number of buckets, or None before the first batch is added."""
        base_dirs = [
            name
            for name in hadoop.list_child_names(self.spark, self.path)
            if name.startswith(_BASE)
        ]
        return int(base_dirs[0].removeprefix(_BASE)) if base_dirs else None

    def deduplicate(
        self,
        docs: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        supersede: bool = False,
    ) -> DataFrame:
        """Add a batch to the index and flag which of its rows to keep.

        Texts are compared in full regardless of length, ignoring whitespace; null, empty and blank texts are all
        equal. A text that is already indexed keeps its existing canonical document. Among rows with a new text, the
        one with the most characters is kept, with ties broken by smallest key (nulls last); of identical rows, only
        one is kept. Adding a batch is idempotent, so a partially failed job can safely be rerun. Other columns are
        ignored, and empty input produces empty output.

        Args:
            supersede: whether a row replaces an indexed document that it outranks under the same ordering.

        Returns:
            ``key``, ``keep_id`` (the key of the canonical row), ``group_size`` (the number of rows in this batch with
            that text), ``kept`` and ``text_sha256``.
        """
        return self._add(docs, key, text, supersede).select(
            F.col("doc_id").alias(key),
            "keep_id",
            "group_size",
            "kept",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def backfill(
        self, batches: Sequence[DataFrame], *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add batches in order with ``supersede`` enabled, and return the :meth:`deduplicate` result for their union.

        This lets a large corpus be indexed incrementally, so a failure loses only the batch in progress.
        """
        batch_results = (
            self.deduplicate(docs, key=key, text=text, supersede=True).withColumn(
                "delivery", F.lit(batch_index)
            )
            for batch_index, docs in enumerate(batches)
        )
        rows = materialize(reduce(DataFrame.union, batch_results).drop("group_size"))
        digest_stats = rows.groupBy("text_sha256").agg(
            F.max_by("keep_id", "delivery").alias("keep_id"),
            F.count("*").alias("group_size"),
            F.max(F.when(F.col("kept"), F.col("delivery"))).alias("last_kept"),
        )
        joined = salted_join(
            rows.drop("keep_id"), digest_stats, "text_sha256", spread_by=key
        )
        is_kept = F.expr("kept AND delivery = last_kept").alias("kept")
        return joined.select(key, "keep_id", "group_size", is_kept, "text_sha256")

    def drop_duplicates(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Like :meth:`deduplicate`, but return only the kept rows, with all their columns."""
        return keep_rows(docs, self._add(docs, key, text, supersede=False), key, text)

    def copy_to(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Write a compacted, base-only copy of the index to ``path``, rebucketed for its current size.

        Each batch adds a file to every bucket and makes the buckets larger, so compaction speeds up merges on an
        index that has grown substantially. Call this again to complete a partially failed copy. If ``path`` already
        holds an index, the two are merged there and the target's documents take precedence. This index is unchanged.
        """
        target_index = DigestIndex(self.spark, path, buckets, self._digests_per_bucket)
        entries = self._read(_BASE).union(self._read(_ADDED))
        best_entries = materialize(
            entries.groupBy("digest").agg(F.min("entry").alias("claim"))
        )
        release(best_entries, target_index._append_new(best_entries, supersede=False))
        return target_index

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add an ``indexed`` column with the ``keep_id`` and ``keep_chars`` stored for each ``digest``, or null.

        Uses a left sort-merge join so that a single scan yields both the unmatched rows and the matched documents.
        """
        base = self._read(_BASE)
        delta = self._read(_ADDED).groupBy("digest").agg(F.min("entry").alias("newer"))
        joined = with_default_settings(df, _BUCKET_ORDERING_CONF).repartition(
            self.buckets, "digest"
        )
        for index_df in (base, delta):
            joined = joined.join(index_df.hint("merge"), "digest", "left")
        return joined.withColumn("indexed", F.coalesce("newer", "entry")).drop(
            "newer", "entry"
        )

    def _add(self, docs: DataFrame, key: str, text: str, supersede: bool) -> DataFrame:
        fingerprints = materialize(
            select_id_and_text(
                docs, key, text, row_fingerprint(key, text).alias("handle")
            ).select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                "handle",
                F.length("text").alias("n_chars"),
                text_digest(F.col("text")).alias("digest"),
            )
        )
        sort_key = F.struct(
            _dedup_priority("doc_id", "n_chars").alias("claim"), "handle", "row"
        )
        groups = fingerprints.groupBy("digest").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        groups = materialize(
            groups.selectExpr(
                "digest", "group_size", "best.claim", "best.row AS best_row"
            )
        )
        resolved = self._append_new(groups, supersede)
        release(groups)

        joined = salted_join(fingerprints, resolved, "digest", spread_by="row")
        return joined.selectExpr(
            "*", "keeper.keep_id", "keeper = claim AND row = best_row AS kept"
        )

    def _append_new(self, candidates: DataFrame, supersede: bool) -> DataFrame:
        """Append each unique ``digest`` whose ``claim`` is new or supersedes. Return all rows with their ``keeper``."""
        buckets = (
            self.buckets or self._asked_buckets or self._buckets_for(candidates.count())
        )
        hadoop.make_folder(self.spark, base_dir := f"{self.path}/{_BASE}{buckets}")
        is_new = F.isnull("indexed") | F.lit(supersede) & (
            F.col("claim") < F.col("indexed")
        )
        canonical = F.when(is_new, F.col("claim")).otherwise(F.col("indexed"))
        resolved = materialize(
            self.look_up(candidates)
            .withColumns({"is_new": is_new, "keeper": canonical})
            .drop("indexed")
        )
        new_entries = resolved.where("is_new").select(
            "digest", "claim.keep_id", "claim.keep_chars"
        )
        with self._as_table(
            _ADDED if hadoop.exists(self.spark, f"{base_dir}/_SUCCESS") else _BASE
        ) as table:
            new_entries.repartition(buckets, "digest").write.insertInto(table)
        return resolved

    def _read(self, dir_prefix: str) -> DataFrame:
        with self._as_table(dir_prefix) as table:
            return self.spark.table(table).select(
                "digest", _dedup_priority("keep_id", "keep_chars").alias("entry")
            )

    @contextmanager
    def _as_table(self, dir_prefix: str) -> Iterator[str]:
        """Yield the name of a temporary external table over an index directory. Its DataFrames stay valid on exit."""
        if (buckets := self.buckets) is None:
            raise FileNotFoundError(f"There is no index at {self.path}.")
        hadoop.make_folder(
            self.spark, table_dir := f"{self.path}/{dir_prefix}{buckets}"
        )
        table_name = (
            f"`{self.spark.catalog.currentDatabase()}`.digest_index_{uuid4().hex}"
        )
        location = table_dir.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT, keep_chars INT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _buckets_for(self, n_digests: int) -> int:
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(shuffle_partitions, math.ceil(n_digests / self._digests_per_bucket))


def _dedup_priority(key: str, length_col: str) -> Column:
    """Build a struct that sorts the preferred document first: longest text, then smallest key with nulls last."""
    sort_fields = (-F.col(length_col)).alias("shortness"), F.isnull(key).alias(
        "unnamed"
    )
    return F.struct(
        *sort_fields, F.col(key).alias("keep_id"), F.col(length_col).alias("keep_chars")
    )
