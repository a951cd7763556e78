"""Materialize rows in a bucketed table so that join results can be attached without shuffling the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from inkmask.sources.scratch import BUCKETED_TABLE, materialize_bucketed

ROW_ID = "_row"
# monotonically_increasing_id() stores the partition ID above this many low-order bits.
ROW_BITS = 33
ROWS_PER_BLOCK = 1024
BYTES_PER_BUCKET = 64 << 20
BUCKET_KEY = "_home"
_MAX_BUCKETS = 100_000
_TABLE_RELATION_NODES = (
    "LogicalRelation",
    "HiveTableRelation",
    "DataSourceV2ScanRelation",
)
_UNKNOWN_SIZE = 2**63 - 1


class BucketedRows:
    """A DataFrame materialized as a bucketed scratch table, with a unique ID per row in the ``ROW_ID`` column.

    The input needs no unique or non-null column. IDs are assigned in the task that writes the rows, so a task
    retry cannot make them inconsistent with downstream results.

    All rows in a partition share the same bucket key, so each task writes one file without a shuffle. Findings are
    later shuffled to the bucket that holds their row.
    """

    def __init__(self, rows: DataFrame):
        self._n_buckets = _buckets_for(rows)
        self._home = _row_bucket_key(rows.sparkSession, self._n_buckets)
        keyed_df = rows.withColumn(ROW_ID, F.monotonically_increasing_id()).withColumn(
            BUCKET_KEY, self._home
        )
        self.table = materialize_bucketed(keyed_df, self._n_buckets, BUCKET_KEY)

    @property
    def each_row(self) -> WindowSpec:
        """A window over the records derived from one row of ``table``. It requires no shuffle."""
        return Window.partitionBy(BUCKET_KEY, ROW_ID)

    def with_findings(
        self, findings: DataFrame, item: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a sorted, non-null array of the ``item`` of each finding with the row's ``ROW_ID``."""
        aggregated_df = (
            findings.withColumn("_address", self._home)
            .repartition(self._n_buckets, "_address")
            .groupBy("_address", ROW_ID)
            .agg(F.sort_array(F.collect_list(item)).alias("_findings"))
        )
        # A join would shuffle both sides by bucket key and row ID. A window over their union only needs them to be
        # co-partitioned by bucket key, which Spark detects once renaming has removed the column's table qualifier.
        union_df = self.table.withColumnRenamed(BUCKET_KEY, "_address").unionByName(
            aggregated_df, allowMissingColumns=True
        )
        row_findings = F.first("_findings", ignorenulls=True).over(
            Window.partitionBy("_address", ROW_ID)
        )
        result_df = union_df.withColumn(
            output_col, F.coalesce(row_findings, F.array())
        ).where(F.isnull("_findings"))
        return result_df.drop(ROW_ID, "_address", "_findings")

    def with_shared_findings(
        self,
        findings: DataFrame,
        item: Column,
        value: Column,
        combine: Callable[[pa.Array, pa.Array], pa.Array],
        output_col: str,
        data_type: str,
    ) -> DataFrame:
        """Like :meth:`with_findings`, for findings that apply to every row in a block.

        The ``ROW_ID`` of each finding must be the :func:`block_start_row_id` of its block. For each block, ``combine``
        receives every row's ``value`` and every finding's ``item``, and returns the values of ``output_col``.
        """
        row_struct = F.struct(
            *(
                f"`{name.replace('`', '``')}`"
                for name in self.table.drop(ROW_ID, BUCKET_KEY).columns
            )
        )
        rows_df = self.table.select(
            BUCKET_KEY, block_start_row_id(), row_struct, value
        ).toDF("_address", "_block", "_own", "_value")
        items_df = findings.select(self._home, ROW_ID, item).toDF(
            "_address", "_block", "_item"
        )
        union_df = rows_df.unionByName(
            items_df.repartition(self._n_buckets, "_address"), allowMissingColumns=True
        )
        schema = union_df.select(
            "_own", F.lit(None).cast(data_type).alias("_combined")
        ).schema

        def combine_block(block: pa.Table) -> pa.Table:
            block_rows = block.filter(block["_own"].is_valid())
            shared_items = block["_item"].drop_null()
            combined = combine(
                block_rows["_value"].combine_chunks(), shared_items.combine_chunks()
            )
            return pa.table(
                [block_rows["_own"], combined], schema=to_arrow_schema(schema)
            )

        combined_df = union_df.groupBy("_address", "_block").applyInArrow(
            combine_block, schema
        )
        return (
            combined_df.select("_own.*", "_combined")
            .withColumn(output_col, F.col("_combined"))
            .drop("_combined")
        )


def block_start_row_id() -> Column:
    """Return the first ``ROW_ID`` of the row's block, a run of consecutive rows with the same bucket key."""
    return F.col(ROW_ID) - F.col(ROW_ID) % ROWS_PER_BLOCK


def _buckets_for(rows: DataFrame) -> int:
    """Return the bucket count: at least one per core, scaled by the largest source table's size, not its file count.

    Rows read from a bucketed scratch table keep that table's parallelism, regardless of what was joined to them.
    """
    n_bucketed_files = sum(f"/{BUCKETED_TABLE}-" in file for file in rows.inputFiles())
    n_buckets = n_bucketed_files or math.ceil(
        max(_iter_table_sizes(rows), default=0) / BYTES_PER_BUCKET
    )
    return min(
        max(n_buckets, rows.sparkSession.sparkContext.defaultParallelism), _MAX_BUCKETS
    )


def _iter_table_sizes(rows: DataFrame) -> Iterator[int]:
    """Yield the size in bytes of each table scanned by ``rows``. Spark's estimates for other nodes are unreliable."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() in _TABLE_RELATION_NODES
            and (size := int(str(leaf.stats().sizeInBytes()))) < _UNKNOWN_SIZE
        ):
            yield size


def _row_bucket_key(spark: SparkSession, n_buckets: int) -> Column:
    """Map each row's partition ID to a bucket key, using keys that hash to distinct buckets.

    Raw partition IDs would collide, overloading some buckets and leaving about a third empty.
    """
    candidates_df = spark.range(16 * n_buckets, numPartitions=1)
    bucket_keys = [
        str(key)
        for _, key in candidates_df.groupBy(F.pmod(F.hash("id"), F.lit(n_buckets)))
        .min("id")
        .collect()
    ]
    partition_id = F.shiftright(ROW_ID, ROW_BITS).cast("int")
    return F.split(F.lit(",".join(bucket_keys)), ",").cast("ARRAY<BIGINT>")[
        partition_id % len(bucket_keys)
    ]
