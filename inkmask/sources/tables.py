"""Tables with atomic writes, for streaming and resumable jobs.

A table is a folder of numbered generations, each produced by one ordinary Spark write::

    redacted/00000001-full/      snapshot that supersedes all earlier generations
    redacted/00000002-delta/     appends to the earlier generations

A generation is committed once Spark writes its ``_SUCCESS`` marker. An interrupted job therefore leaves the
previous table state readable, and nothing is ever deleted. Only one job may write to a table at a time. Outputs
that each run fully overwrites use plain files instead; see :mod:`inkmask.sources.outputs`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkmask.sources import hadoop

_GENERATION_NAME = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|delta)(?:-batch(?P<batch>\d+))?"
)


class Generation(NamedTuple):
    """A single write to a table. ``batch_id`` identifies the micro-batch that produced it, if any."""

    number: int
    is_full: bool
    batch_id: int | None
    path: str


class Table:
    """A table that can be overwritten or appended to.

    A write with a ``batch_id`` is skipped if that micro-batch is already committed, which makes replaying a
    batch after a failure idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._finished())

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._scan(self.current())

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(rows, "full", batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        return self._write(rows, "delta", batch_id)

    def compact(
        self, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Apply ``merge`` to the current rows and rewrite them as a single generation to speed up reads."""
        if not all(generation.is_full for generation in self.current()):
            self.replace(merge(self.read()))

    def current(self) -> list[Generation]:
        """Return the generations that make up the current table state, newest first."""
        generations = []
        for generation in self._finished():
            generations.append(generation)
            if generation.is_full:
                break
        return generations

    def superseded(self) -> list[str]:
        """Return the paths of superseded or abandoned generations, for a retention job to delete."""
        current = self.current()
        latest_number = current[0].number if current else 0
        return [
            g.path
            for g in self._started()
            if g.number < latest_number and g not in current
        ]

    def _write(self, rows: DataFrame, kind: str, batch_id: int | None) -> DataFrame:
        if (
            batch_id is not None
            and self._last_batch
            and self._last_batch.batch_id == batch_id
        ):
            # Evaluate the replayed batch anyway: streaming state only advances if the batch is consumed.
            rows.write.format("noop").mode("append").save()
            return self._scan([self._last_batch])
        self._last_number += 1
        path = f"{self.path}/{self._last_number:08d}-{kind}" + (
            "" if batch_id is None else f"-batch{batch_id}"
        )
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        generation, self._schema = (
            Generation(self._last_number, kind == "full", batch_id, path),
            rows.schema,
        )
        if batch_id is not None:
            self._last_batch = generation
        return self._scan([generation])

    @cached_property
    def _last_number(self) -> int:
        """The highest generation number. Listed once, then tracked in memory to keep the cost per write constant."""
        return max((generation.number for generation in self._started()), default=0)

    @cached_property
    def _last_batch(self) -> Generation | None:
        return next(
            (
                generation
                for generation in self._finished()
                if generation.batch_id is not None
            ),
            None,
        )

    def _scan(self, generations: list[Generation]) -> DataFrame:
        if not generations:
            raise FileNotFoundError(f"No finished table at {self.path}")
        paths = [hadoop.literal(generation.path) for generation in generations]
        return self.spark.read.load(paths, format="parquet", schema=self._schema)

    def _started(self) -> list[Generation]:
        matches = map(
            _GENERATION_NAME.fullmatch,
            sorted(hadoop.list_child_names(self.spark, self.path), reverse=True),
        )
        return [
            Generation(
                number=int(match["number"]),
                is_full=match["kind"] == "full",
                batch_id=int(match["batch"]) if match["batch"] else None,
                path=f"{self.path}/{match[0]}",
            )
            for match in matches
            if match
        ]

    def _finished(self) -> Iterator[Generation]:
        return (
            g
            for g in self._started()
            if hadoop.is_file(self.spark, f"{g.path}/_SUCCESS")
        )


class KeyedTable(Table):
    """A table with one row per key: the highest by the ``order`` columns if given, otherwise the last written.

    An upsert writes only its own rows, without reading the table. Deltas are merged on read, and permanently by
    :meth:`compact`.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, order: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.key = key
        self.order = order

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Insert or update ``rows``, which must have unique keys, and return the written rows."""
        return self.append(rows, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Only the delta keys are joined with the large base generation."""
        generations = self.current()
        base = self._scan(generations[-1:])
        deltas = generations[:-1]
        if not deltas:
            return base
        changes = self._scan(deltas).withColumn("_file", F.col("_metadata.file_path"))
        changed_keys = changes.select(self.key)
        if self.order:
            changes = changes.unionByName(
                base.join(changed_keys, self.key, "left_semi"), allowMissingColumns=True
            )
        version_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(*map(F.desc, [*self.order, "_file"]))
        )
        latest_rows = (
            changes.withColumn("_age", version_rank)
            .where("_age = 1")
            .select(base.columns)
        )
        return latest_rows.unionByName(base.join(changed_keys, self.key, "left_anti"))
