"""Monitoring jobs for the live feed and released copies."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkmask.functions.reports import label_counts
from inkmask.operators.redactor import Redactor
from inkmask.operators.rows import explode_structs
from inkmask.sources.tables import Table
from inkmask.streaming.job import StreamJob, time_slot
from inkmask.streaming.redaction import deduplicate_deliveries


def count_daily_labels(feed: DataFrame, redactor: Redactor, output: str) -> StreamJob:
    """Count sensitive entities and the deliveries containing them, per day and label, in the ``counts`` table.

    A delivery is counted on its ``changed_at`` date, however late it arrives. Each batch appends partial counts,
    which are summed on read.
    """
    counts = Table(feed.sparkSession, f"{output}/counts")

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "label").agg(
            F.sum("n").alias("n"), F.sum("n_deliveries").alias("n_deliveries")
        )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        with_entities = redactor.find_entities(batch)
        day = F.col("changed_at").cast("date").alias("day")
        new_counts = explode_structs(
            with_entities, label_counts("entities"), day
        ).withColumn("n_deliveries", F.lit(1))
        counts.append(sum_counts(new_counts), batch_id)

    stream = deduplicate_deliveries(feed.select("delivery_id", "changed_at", "text"))
    return StreamJob(
        stream,
        output,
        store_batch,
        lambda: sum_counts(counts.read()),
        partial(counts.compact, sum_counts),
    )


def watch_leaks(
    releases: DataFrame,
    redactor: Redactor,
    output: str,
    gap: timedelta = timedelta(hours=12),
) -> StreamJob:
    """Sessionize releases with unmasked sensitive values into per-mailbox incidents, in the ``incidents`` table.

    Inactivity longer than ``gap`` ends an incident, and a late release may merge two incidents. Each batch appends
    its own incidents without reading the table. Incidents from different batches are merged on read, and
    permanently on compaction.
    """
    incidents = Table(releases.sparkSession, f"{output}/incidents")
    merge = partial(merge_incidents, gap=gap)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        leaking_releases = redactor.find_entities(batch).where(F.size("entities") > 0)
        new_incidents = leaking_releases.selectExpr(
            "mailbox",
            "release_id AS incident_id",
            "released_at AS first_at",
            "released_at AS last_at",
            "1 AS n_releases",
            "size(entities) AS n_leaks",
        )
        incidents.append(merge(new_incidents), batch_id)

    def read_result() -> DataFrame:
        return merge(incidents.read()).selectExpr(
            "incident_id",
            "mailbox",
            "date(first_at) AS first_day",
            "bigint(last_at - first_at) AS duration_seconds",
            "n_releases",
            "n_leaks",
        )

    stream = releases.select("release_id", "mailbox", "released_at", "text")
    return StreamJob(
        stream, output, store_batch, read_result, partial(incidents.compact, merge)
    )


def merge_incidents(incidents: DataFrame, gap: timedelta) -> DataFrame:
    """Merge incidents in the same mailbox that are at most ``gap`` apart.

    Incidents starting in the same time slot of length ``gap`` always merge, so they are pre-aggregated first.
    The window function then processes only one row per slot, even for high-volume mailboxes.
    """
    aggregations = (
        F.min("incident_id").alias("incident_id"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_releases").alias("n_releases"),
        F.sum("n_leaks").alias("n_leaks"),
    )
    mailbox_window = Window.partitionBy("mailbox").orderBy("slot")
    previous_end = F.max("last_at").over(
        mailbox_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        incidents.groupBy("mailbox", time_slot("first_at", gap).alias("slot"))
        .agg(*aggregations)
        .withColumn("follows_pause", F.col("first_at") - previous_end > F.lit(gap))
        .withColumn("pauses", F.count_if("follows_pause").over(mailbox_window))
        .groupBy("mailbox", "pauses")
        .agg(*aggregations)
        .drop("pauses")
    )
