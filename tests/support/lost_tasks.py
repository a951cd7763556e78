"""Fault injection for Spark: one task in every write fails after emitting its rows and is retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from inkmask.session import build_session


def run_with_task_failures(job, folder):
    """Run ``job(spark, folder)`` and return its result and the number of injected task failures.

    The job runs in a separate process because the shared test session never retries tasks.
    """
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run, job, folder).result()


def reorder_per_attempt(df):
    """Reorder the rows of ``df`` on each task attempt to simulate nondeterministic ordering after a shuffle."""

    def reorder(batches):
        rng = np.random.default_rng(TaskContext.get().taskAttemptId())
        return (batch.take(rng.permutation(len(batch))) for batch in batches)

    return df.mapInArrow(reorder, df.schema)


def _run(job, folder):
    (failures_dir := folder / "losses").mkdir()

    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == task.attemptNumber() == 0:
            (failures_dir / str(task.taskAttemptId())).touch()
            raise OSError("This loss is made up for the test.")

    DataFrame.write = property(
        lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
    )
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[2,2]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return job(spark, folder), len(list(failures_dir.iterdir()))
