"""Streaming redaction of files and mails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.functions.reports import output_path, span_counts, format_statistics_block
from inkmask.operators.incremental import select_newer_versions
from inkmask.operators.redactor import Redactor
from inkmask.sources.archive import VERSION_ORDER
from inkmask.sources.files import OK, decode_documents
from inkmask.sources.tables import KeyedTable, Table
from inkmask.streaming.job import StreamJob


def redact_file_stream(
    files: DataFrame, redactor: Redactor, output: str, output_dir: str = "out"
) -> StreamJob:
    """Decode and redact a stream of (path, content) rows into the ``documents`` table.

    Files that cannot be read or decoded go to the ``quarantine`` table. ``output_dir`` is the folder reported in
    the statistics blocks. The result is the union of both tables.
    """
    documents = Table(files.sparkSession, f"{output}/documents")
    quarantine = Table(files.sparkSession, f"{output}/quarantine")
    report = format_statistics_block(output_path("path", F.lit(output_dir))).alias(
        "report"
    )

    def store_batch(decoded: DataFrame, batch_id: int) -> None:
        is_ok = F.col("status") == OK
        redacted = redactor.redact(decoded.where(is_ok))
        documents.append(
            redacted.select("path", "status", "redacted", report), batch_id
        )
        quarantine.append(decoded.where(~is_ok).select("path", "status"), batch_id)

    def read_result() -> DataFrame:
        return documents.read().unionByName(quarantine.read(), allowMissingColumns=True)

    return StreamJob(decode_documents(files), output, store_batch, read_result)


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``delivery_id``.

    A duplicate can arrive at any time, so the state store retains every delivery id (but no other columns).
    Large feeds need the RocksDB state store, which the library's session settings enable.
    """
    return feed.dropDuplicates(["delivery_id"])


def redact_feed(feed: DataFrame, redactor: Redactor, output: str) -> StreamJob:
    """Redact each delivery in the mail feed exactly once and append it to the ``deliveries`` table."""
    deliveries = Table(feed.sparkSession, f"{output}/deliveries")

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        redacted = redactor.redact(batch)
        counts = span_counts("entities", "tokens")
        deliveries.append(
            redacted.select("delivery_id", "mail_id", "redacted", *counts), batch_id
        )

    stream = deduplicate_deliveries(feed.select("delivery_id", "mail_id", "text"))
    return StreamJob(stream, output, store_batch, deliveries.read)


def upsert_feed(feed: DataFrame, redactor: Redactor, output: str) -> StreamJob:
    """Redact the latest version of each mail and upsert it into the ``mails`` table.

    Each batch writes its own latest versions without reading the table, regardless of table size. Duplicates and
    late-arriving older versions are discarded when the table merges rows by change time.
    """
    mails = KeyedTable(feed.sparkSession, f"{output}/mails", "mail_id", VERSION_ORDER)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        redacted = redactor.redact(
            select_newer_versions(batch, None, "mail_id", VERSION_ORDER)
        )
        mails.upsert(
            redacted.select("mail_id", *VERSION_ORDER, "mailbox", "redacted"), batch_id
        )

    def read_result() -> DataFrame:
        return mails.read().drop("changed_at")

    return StreamJob(
        feed.drop("arrived_at"), output, store_batch, read_result, mails.compact
    )
