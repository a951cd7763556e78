"""Scratch space on shared storage, where intermediate results survive executor loss.

Each application creates its own subfolder in the shared folder and removes it on exit.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from inkmask.sources import hadoop

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BUCKETED_TABLE = "bucketed"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("tables to release")
_active_writers: Counter[SparkSession] = Counter()
_active_writers_lock = Lock()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path accessible to all executors. Data written there lasts until the application exits."""
    shared_folder = _get_shared_folder(spark).rstrip("/")
    if shared_folder not in _app_scratch_folders:
        app_folder = hadoop.make_temporary_folder(
            spark, f"{shared_folder}/inkmask-{uuid4().hex}"
        )
        if not _is_local_mode(spark) and hadoop.qualify_path(
            spark, app_folder
        ).startswith("file:"):
            _check_shared_mount(spark, app_folder)
        _app_scratch_folders[shared_folder] = app_folder
    return f"{_app_scratch_folders[shared_folder]}/{name}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return that table, truncating the lineage.

    Upstream shuffle files are no longer needed and are cleaned up immediately. The ``partition_by`` column moves
    to the end of the schema, and filters on it benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, partitionBy=partition_by)
    return _register_table(
        spark.read.schema(df.schema).parquet(hadoop.literal(path)), path
    )


def materialize_bucketed(df: DataFrame, n_buckets: int, bucket_col: str) -> DataFrame:
    """Like :func:`materialize`, but with bucketing that Spark can use on read. Leaves no catalog entry."""
    spark = df.sparkSession
    path = hadoop.qualify_path(spark, new_scratch_path(spark, BUCKETED_TABLE))
    table_name = f"inkmask_{uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        df.write.bucketBy(n_buckets, bucket_col).saveAsTable(
            table_name, "parquet", path=path
        )
    try:
        return _register_table(spark.table(table_name), path)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. Call this only once nothing reads from them."""
    for table in tables:
        hadoop.remove(table.sparkSession, _table_paths.pop(table))


@contextmanager
def releasing() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the scratch tables created in this scope on exit, except those passed to the yielded function."""
    created_tables: list[DataFrame] = []
    outer_tables = _scoped_tables.get([])

    def retain(table: DataFrame) -> DataFrame:
        created_tables.remove(table)
        outer_tables.append(table)
        return table

    token = _scoped_tables.set(created_tables)
    try:
        yield retain
    finally:
        _scoped_tables.reset(token)
        release(*(table for table in created_tables if table in _table_paths))


def build_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Return the DataFrame from ``build``, releasing intermediate tables that only precede the ones it reads."""
    with releasing() as retain:
        df = build()
        tables = [table for table in _scoped_tables.get() if table in _table_paths]
        input_folders = (
            {folder for file in df.inputFiles() for folder in file.rsplit("/", 3)[1:3]}
            if tables
            else set()
        )
        is_input = [
            posixpath.basename(_table_paths[table]) in input_folders for table in tables
        ]
        for index, table in enumerate(tables):
            if is_input[index] or not any(is_input[index:]):
                retain(table)
    return df


def _register_table(table: DataFrame, path: str) -> DataFrame:
    _table_paths[table] = path
    _scoped_tables.get([]).append(table)
    return table


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to its warehouse directory."""
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    warehouse = hadoop.qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.startswith("file:") and not _is_local_mode(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return warehouse


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _check_shared_mount(spark: SparkSession, folder: str) -> None:
    """Verify that a local path is a shared mount. Otherwise, writes from other nodes would be silently lost."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    path = f"{folder}/probe"
    spark.range(n_tasks, numPartitions=n_tasks).write.parquet(path)
    if (
        sum(name.startswith("part-") for name in hadoop.list_child_names(spark, path))
        != n_tasks
    ):
        raise ValueError(
            f"Not every executor can reach {folder}. Set {SHARED_FOLDER_SETTING} to a shared folder."
        )
    hadoop.remove(spark, path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session already configures it explicitly.

    The setting is session-wide, so it stays on while any thread writes a scratch table and is unset by the last one.
    """
    with _active_writers_lock:
        if (
            owns_setting := spark in _active_writers
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        ):
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if owns_setting:
            with _active_writers_lock:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
