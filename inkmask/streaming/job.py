"""Streaming reads of archive tables, and a job runner with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkmask.sources.archive import SCHEMAS
from inkmask.sources.scratch import releasing

_TASKS_PER_CORE = 2


def read_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the declared archive schema for ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def time_slot(time_col: str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` for a ``TIMESTAMP_NTZ`` column."""
    return F.call_function(
        "div", F.col(time_col) - F.expr("TIMESTAMP_NTZ '0001-01-01'"), F.lit(duration)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and output reader.

    Progress is checkpointed to ``<output>/checkpoint``, next to the tables. On restart, Spark replays the
    unfinished batch with the same id, and the tables skip it if it is already committed.

    Attributes:
        result: reads the current output. Requires at least one committed batch.
        compact: merges the per-batch deltas to speed up reads. It rewrites the output, so it does not run as part
            of a batch; call it periodically while the job is stopped.
    """

    stream: DataFrame
    output: str
    store_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    compact: Callable[[], None] = lambda: None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.foreachBatch(self._store_in_few_tasks)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def catch_up(self, *, compact: bool = False) -> DataFrame:
        """Process all available data, stop, optionally compact, and return the output."""
        self.start(availableNow=True).awaitTermination()
        if compact:
            self.compact()
        return self.result()

    def _store_in_few_tasks(self, batch: DataFrame, batch_id: int) -> None:
        """Coalesce and write the batch, so small batches avoid a task and a file per fixed state store partition."""
        n_cores = batch.sparkSession.sparkContext.defaultParallelism
        with releasing():
            self.store_batch(batch.coalesce(_TASKS_PER_CORE * n_cores), batch_id)
