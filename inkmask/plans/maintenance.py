"""Jobs that resume, update and repair stored redactions."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.masking import count_changed, count_masked_only_in
from inkmask.functions.reports import FILE_PREFIX, parse_statistics_block
from inkmask.operators import incremental
from inkmask.operators.lexicon import Lexicon
from inkmask.operators.redactor import Redactor
from inkmask.operators.skew import salted_join
from inkmask.plans.common import (
    build_archive_redactor,
    resolve_output_location,
    overwrite_table,
)
from inkmask.plans.redaction import redact_archive
from inkmask.sources.archive import VERSION_ORDER, read_repartitioned, read_table
from inkmask.sources.scratch import materialize
from inkmask.sources.tables import KeyedTable, Table


def redact_resumably(
    mails: DataFrame, redactor: Redactor, table: Table, rows_per_chunk: int
) -> Iterator[int]:
    """Redact and append the emails missing from ``table``, yielding after each chunk is written."""

    def redact_chunk(chunk: DataFrame) -> DataFrame:
        return redactor.redact(chunk).select("mail_id", "mailbox", "redacted")

    return incremental.append_in_chunks(
        mails, "mail_id", redact_chunk, table, rows_per_chunk
    )


def redact_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Exercise recovery in :func:`redact_resumably` by stopping halfway and restarting twice.

    The second run redacts only the missing emails and the third writes nothing, so the table matches that of
    an uninterrupted run.
    """
    mails = read_repartitioned(spark, data_dir)
    redactor = build_archive_redactor(spark, data_dir)
    table = Table(spark, resolve_output_location(spark, output))
    rows_per_chunk = max(math.ceil(mails.count() / 2), 1)
    next(redact_resumably(mails, redactor, table, rows_per_chunk), None)
    for _ in range(2):
        list(redact_resumably(mails, redactor, table, rows_per_chunk))
    return table.read()


def rerun_replacing_outputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Exercise overwriting a run: mask only phones, then all categories, into the same ``mails`` and ``stats``.

    Both directories are then read as an external consumer would. Returns each stored email with the number of
    statistics blocks for its output file and the sum of their counts. No data from the first run should remain.
    """
    output = resolve_output_location(spark, output)
    paths = f"{output}/mails", f"{output}/stats"
    redact_archive(spark, data_dir, *paths, phones=True)
    redact_archive(
        spark, data_dir, *paths, names=True, dates=True, phones=True, address=True
    )

    out_path = F.substr(
        F.substring_index("value", "\n", 1), F.lit(len(FILE_PREFIX) + 1)
    ).alias("out_path")
    n_reported = F.aggregate(
        parse_statistics_block("value"),
        F.lit(0).cast("bigint"),
        lambda acc, line: acc + line["n"],
    )
    blocks_by_path = spark.read.text(paths[1], lineSep="\n\n").groupBy(out_path)
    totals = blocks_by_path.agg(
        F.count("*").alias("n_blocks"), F.sum(n_reported).alias("n_reported")
    )
    mails = salted_join(
        spark.read.parquet(paths[0]),
        totals,
        "out_path",
        spread_by="mail_id",
        how="left",
    )
    return mails.select(
        "mail_id", "redacted", "out_path", "n_blocks", "n_reported"
    ).fillna(0)


def upsert_redacted_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the redacted archive table if it does not exist, then upsert the feed of new and edited emails.

    Only emails with a newer version are redacted and written, so replaying a feed is idempotent.
    ``action`` records whether an email was kept, replaced or inserted.
    """
    redactor = build_archive_redactor(spark, data_dir)
    table = KeyedTable(spark, resolve_output_location(spark, output), "mail_id")

    def redact_mails(mails: DataFrame) -> DataFrame:
        return redactor.redact(mails).select(
            "mail_id", "mailbox", *VERSION_ORDER, "action", "redacted"
        )

    mails = read_repartitioned(spark, data_dir)
    if not table.exists():
        null_version_cols = {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "delivery_id": F.lit(None).cast("bigint"),
        }
        table.replace(
            redact_mails(
                mails.withColumns({**null_version_cols, "action": F.lit("kept")})
            )
        )

    feed = read_table(spark, data_dir, "mail_feed")
    changes = incremental.select_newer_versions(
        feed, table.read(), "mail_id", VERSION_ORDER
    )
    archived_ids = read_table(spark, data_dir, "emails").select(
        "mail_id", F.lit("replaced").alias("action")
    )
    table.upsert(
        redact_mails(
            changes.join(archived_ids, "mail_id", "left").fillna({"action": "inserted"})
        )
    )
    return table.read().drop("changed_at")


def refresh_after_lexicon_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    added_since: str = "2023-01-01",
) -> DataFrame:
    """Upsert and return the emails whose redaction changes with the terms added on or after ``added_since``.

    If the table does not exist, it is first populated using the previous lexicon. Only emails containing a
    new term are reprocessed. A new term can also unmask text by shadowing another term.
    """
    entries = read_table(spark, data_dir, "lexicon")
    is_new = F.coalesce(
        F.col("added_on") >= F.lit(added_since).cast("date"), F.lit(False)
    )
    mails = read_repartitioned(spark, data_dir)
    table = KeyedTable(spark, resolve_output_location(spark, output), "mail_id")
    if not table.exists():
        baseline = Redactor.from_lexicon(entries.where(~is_new)).redact(mails)
        table.replace(baseline.select("mail_id", "redacted"))

    affected_mails = incremental.filter_affected_by_terms(
        mails, Lexicon(entries.where(is_new))
    )
    changes = materialize(
        Redactor.from_lexicon(entries)
        .redact(affected_mails)
        .join(table.read().withColumnRenamed("redacted", "stored"), "mail_id")
        .where("redacted != stored")
        .select(
            "mail_id",
            "redacted",
            count_masked_only_in("redacted", "stored").alias("n_newly_masked"),
            count_masked_only_in("stored", "redacted").alias("n_newly_visible"),
        )
    )
    table.upsert(changes.select("mail_id", "redacted"))
    return changes


def repair_legacy_outputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-redact and store released copies to mask remaining leaks, without using the original emails."""
    releases = read_repartitioned(spark, data_dir, "legacy_outputs")
    repaired = build_archive_redactor(spark, data_dir).redact(releases)
    n_added = count_changed("text", "redacted").alias("n_added")
    return overwrite_table(
        repaired.select("release_id", F.col("redacted").alias("repaired"), n_added),
        output,
    )


def redact_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each email repeatedly until it converges, and report what the extra iterations masked."""
    return incremental.redact_until_stable(
        read_repartitioned(spark, data_dir),
        "mail_id",
        build_archive_redactor(spark, data_dir),
    )
