"""Mask a mail stream by joining it with entities that arrive later from a separate model service."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.functions.masking import mask_spans
from inkmask.labels import ENTITY_LABELS
from inkmask.operators.skew import salted_join
from inkmask.operators.stored_spans import RANGE_COLUMNS, with_covered_ranges
from inkmask.sources.tables import KeyedTable
from inkmask.streaming.inbox import Inbox
from inkmask.streaming.job import StreamJob

_MIN_PERIOD = timedelta(minutes=10)


def mask_with_model_stream(
    mails: DataFrame,
    entities: DataFrame,
    output: str,
    patience: timedelta = timedelta(hours=1),
    n_buckets: int = 4,
) -> StreamJob:
    """Mask each mail by offset and release it once the model has responded within ``patience`` of its receipt.

    Masked mails are upserted into the ``released`` table, and ``quarantine`` tracks which mails are still held.
    The deadline applies to a response's event time, not its arrival time. A watermark would drop late data, so both
    streams are buffered in an :class:`Inbox`, which stores unmasked text. A batch reads only about two ``patience``
    intervals around its own rows (for a late row, only one hash bucket of those) and writes only the affected mails.
    ``patience`` and ``n_buckets`` must not change across restarts.
    """
    spark = mails.sparkSession
    period = max(patience, _MIN_PERIOD)
    inbox = Inbox(f"{output}/inbox", "mail_id", "at", period, n_buckets)
    released = KeyedTable(spark, f"{output}/released", "mail_id")
    quarantine = KeyedTable(spark, f"{output}/quarantine", "mail_id")

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch is appended again. This is safe because duplicate rows do not change the masking.
        mail_cells = inbox.shifted(inbox.add(batch), (-1, 0))
        redacted = _redact_answered_mails(
            inbox.read(mail_cells, batch)
            .where("is_mail")
            .select("mail_id", "at", "text")
            .distinct(),
            inbox.read(inbox.shifted(mail_cells, (0, 1)), batch)
            .where("NOT is_mail")
            .drop("text"),
            patience,
        )
        newly_released = released.upsert(redacted, batch_id).selectExpr(
            "mail_id", "false AS is_held"
        )
        changes = newly_released.union(
            batch.where("is_mail").selectExpr("mail_id", "true")
        )
        quarantine.upsert(
            changes.groupBy("mail_id").agg(F.bool_and("is_held").alias("is_held")),
            batch_id,
        )

    def read_result() -> DataFrame:
        held = (
            quarantine.read().where("is_held").selectExpr("mail_id", "'held' AS status")
        )
        masked = released.read().selectExpr(
            "mail_id", "'released' AS status", "redacted"
        )
        return masked.unionByName(held, allowMissingColumns=True)

    def compact() -> None:
        released.compact()
        quarantine.compact(lambda df: df.where("is_held"))

    events = mails.selectExpr(
        "mail_id", "true AS is_mail", "received_at AS at", "text"
    ).unionByName(
        entities.selectExpr(
            "mail_id", "false AS is_mail", "tagged_at AS at", *RANGE_COLUMNS
        ),
        allowMissingColumns=True,
    )
    return StreamJob(events, output, store_batch, read_result, compact)


def _redact_answered_mails(
    mails: DataFrame, responses: DataFrame, patience: timedelta
) -> DataFrame:
    """Return (mail_id, redacted) for mails with a model response of any label within ``patience`` of receipt."""
    received_at = F.col("received_at")
    receipt_times = mails.select("mail_id", F.col("at").alias("received_at"))
    on_time = salted_join(
        responses, receipt_times, "mail_id", spread_by="start_char"
    ).where(F.col("at").between(received_at, received_at + F.lit(patience)))
    matched = mails.select("mail_id", "text").join(
        on_time.select("mail_id").distinct(), "mail_id", "left_semi"
    )
    with_ranges = with_covered_ranges(
        matched, on_time.where(F.col("label").isin(*ENTITY_LABELS)), "mail_id", "ranges"
    )
    return with_ranges.select("mail_id", mask_spans("text", "ranges").alias("redacted"))
