"""A stream join buffer, partitioned by event time and key so a batch finds matches without scanning all history."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.sources import hadoop
from inkmask.streaming.job import time_slot

_FOLDERS_PER_BATCH = 64
_CELLS_PER_SPAN = 4096
_RANGES_PER_FILTER = 32
_SHARED_PARTITION = "shared"


@dataclass(frozen=True)
class Inbox:
    """Rows buffered under ``path`` by *cell*: one ``period`` of the ``time`` column and one hash bucket of ``key``.

    Each cell normally gets its own partition. To avoid one small file per cell for backfills or scattered late rows,
    a batch with many cells writes the sparse ones to a partition shared by a wide span of cells. It is sorted by cell
    so readers can skip data using file statistics. ``period`` and ``buckets`` must not change across restarts.
    """

    path: str
    key: str
    time: str
    period: timedelta
    buckets: int

    def add(self, df: DataFrame) -> set[int]:
        """Append rows with a non-null event time and return their cells. The time range bounds the cell count."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets))
        events = df.where(F.isnotnull(self.time))
        events = events.withColumn(
            "cell", time_slot(self.time, self.period) * self.buckets + bucket
        )
        cell_counts = dict(events.groupBy("cell").count().collect())
        min_rows = (
            sum(cell_counts.values()) / _FOLDERS_PER_BATCH
            if len(cell_counts) > _FOLDERS_PER_BATCH
            else 0
        )
        has_own_partition = F.col("cell").isin(
            [cell for cell, count in cell_counts.items() if count >= min_rows]
        )
        partition_cols = {
            "span": F.floor(F.col("cell") / _CELLS_PER_SPAN),
            "folder": F.when(has_own_partition, F.col("cell").cast("string")).otherwise(
                _SHARED_PARTITION
            ),
        }
        sorted_df = (
            events.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, "cell")
        )
        sorted_df.write.partitionBy(*partition_cols).mode("append").parquet(self.path)
        return set(cell_counts)

    def shifted(
        self, cells: Iterable[int], period_offsets: Collection[int]
    ) -> set[int]:
        """Return ``cells`` shifted in time by each of ``period_offsets``, within the same buckets."""
        return {
            cell + offset * self.buckets for cell in cells for offset in period_offsets
        }

    def read(self, cells: Collection[int], batch: DataFrame) -> DataFrame:
        """Read rows in ``cells`` (and possibly others) whose key appears in ``batch``, using the batch's schema."""
        spark = batch.sparkSession
        partition_names = {f"folder={name}" for name in (*cells, _SHARED_PARTITION)}
        spans = sorted(
            {f"{self.path}/span={cell // _CELLS_PER_SPAN}" for cell in cells}
        )
        paths = [
            f"{span}/{name}"
            for span in spans
            for name in hadoop.list_child_names(spark, span)
            if name in partition_names
        ]
        if not paths:
            return batch.limit(0)
        reader = spark.read.schema(f"{batch.schema.toNullable().toDDL()}, cell BIGINT")
        candidates = (
            reader.parquet(*map(hadoop.literal, paths))
            .where(_build_range_predicate(sorted(cells)))
            .drop("cell")
        )
        return candidates.join(batch.select(self.key).distinct(), self.key, "left_semi")


def _build_range_predicate(cells: list[int]) -> str:
    """Build a SQL predicate that covers all the sorted ``cells`` and excludes the widest gaps between them."""
    widest_gaps = sorted(pairwise(cells), key=lambda gap: gap[0] - gap[1])[
        : _RANGES_PER_FILTER - 1
    ]
    bounds = [
        cells[0],
        *(cell for gap in sorted(widest_gaps) if gap[1] - gap[0] > 1 for cell in gap),
        cells[-1],
    ]
    return " OR ".join(
        f"cell BETWEEN {low} AND {high}" for low, high in zip(bounds[::2], bounds[1::2])
    )
