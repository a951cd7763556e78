"""Incremental updates to a table of redacted documents, without reprocessing completed work."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count, pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.functions.masking import MASK, count_changed
from inkmask.operators.batches import iter_text_windows
from inkmask.operators.lexicon import Lexicon
from inkmask.operators.redactor import Redactor
from inkmask.sources.archive import repartition_if_small
from inkmask.sources.scratch import materialize
from inkmask.sources.tables import Table


def append_in_chunks(
    docs: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    rows_per_chunk: int,
) -> Iterator[int]:
    """Apply ``transform`` to the documents missing from ``table`` and append them in chunks, yielding after each.

    Each chunk is committed separately, so an interruption loses at most one chunk and a rerun resumes with the
    rest. Chunks are ranges of the integer ``key``, which lets the scan skip the files of other chunks.
    """
    pending = (
        docs.join(table.read().select(key), key, "left_anti")
        if table.exists()
        else docs
    )
    n_chunks = math.ceil(pending.count() / rows_per_chunk)
    if n_chunks == 0 and table.exists():
        return
    bounds = []
    if n_chunks > 1:
        quantiles = [i / n_chunks for i in range(1, n_chunks)]
        bounds = sorted(
            set(pending.agg(F.percentile_approx(key, quantiles)).collect()[0][0])
        )
    for chunk_number, (lower, upper) in enumerate(pairwise([None, *bounds, None]), 1):
        chunk = pending if lower is None else pending.where(F.col(key) > lower)
        table.append(
            transform(chunk if upper is None else chunk.where(F.col(key) <= upper))
        )
        yield chunk_number


def select_newer_versions(
    versions: DataFrame, stored: DataFrame | None, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest of ``versions`` for each key, unless ``stored`` already has the same or a newer version.

    Versions are compared by the ``order_by`` columns; a stored row with nulls in them is treated as the oldest.
    Map-side aggregation leaves one row per key in each task before the shuffle, so frequently edited documents
    do not cause skew.
    """
    value_cols = [column for column in versions.columns if column != key]
    latest = versions.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    latest = latest.select(key, "_latest.*")
    if stored is None:
        return latest
    return (
        latest.join(
            stored.select(key, F.struct(*order_by).alias("_stored")), key, "left"
        )
        .where(F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored")))
        .drop("_stored")
    )


def filter_affected_by_terms(
    docs: DataFrame, terms: Lexicon, text: str = "text"
) -> DataFrame:
    """Return the documents whose redaction might change if ``terms`` were added to or removed from a lexicon.

    Masking can split a word, so terms are matched as case-insensitive substrings. If there are too many
    terms to broadcast, all documents are returned.
    """
    if terms.local_entries is None:
        return docs
    if not terms.local_entries:
        return docs.where(F.lit(False))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for term, _, _ in terms.local_entries:
        automaton.add_word(term.partition(MASK)[0].casefold())
    automaton.make_automaton()
    broadcast = docs.sparkSession.sparkContext.broadcast(automaton)
    max_term_len = max(automaton.values())

    def is_affected(doc: str) -> bool:
        # Case folding needs up to 16 bytes per character, so scan in windows. It never shortens the text.
        return any(
            any(broadcast.value.iter(window.casefold()))
            for window, _, _ in iter_text_windows(doc, max_term_len)
        )

    @F.arrow_udf("boolean")
    def contains_any_term(texts: pa.Array) -> pa.Array:
        return pa.array([is_affected(t or "") for t in texts.to_pylist()], pa.bool_())

    return docs.where(contains_any_term(text))


def redact_until_stable(
    docs: DataFrame, key: str, redactor: Redactor, text: str = "text"
) -> DataFrame:
    """Repeat redaction until it reaches a fixed point, since masking part of a word can expose a name in the rest.

    Returns the key, ``redacted``, ``n_rounds`` (the rounds that changed the text) and ``n_extra`` (the
    characters masked after the first round). Each round only reprocesses the documents that the previous one changed.
    """
    pending = docs.select(
        key, F.col(text).alias("before"), F.lit(0).cast("bigint").alias("n_extra")
    )
    converged_dfs = []
    for round_index in count():
        n_changed = count_changed("before", "redacted")
        round_df = materialize(
            redactor.redact(pending, text="before").select(
                key,
                "redacted",
                (F.col("n_extra") + (n_changed if round_index else 0)).alias("n_extra"),
                (n_changed > 0).alias("changed"),
            )
        )
        unchanged = round_df.where("NOT changed")
        converged_dfs.append(
            unchanged.select(
                key, "redacted", F.lit(round_index).alias("n_rounds"), "n_extra"
            )
        )
        if round_df.where("changed").isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        pending = (
            repartition_if_small(round_df)
            .where("changed")
            .select(key, F.col("redacted").alias("before"), "n_extra")
        )
