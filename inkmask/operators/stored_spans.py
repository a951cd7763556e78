"""Join spans stored by an external model, one per row, back to their documents.

Stored rows are untrusted, and a faulty service may have written any number of them for one document.
They are first deduplicated on all columns, which distributes a skewed document across all partitions,
and then validated against the document. Only spans that fit the text are collected into an array.

Both sides of these joins grow with the archive, and they compress so well that Spark would underestimate
their size. Join hints prevent either side from being broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.functions.masking import MASK, values_may_occur
from inkmask.functions.spans import is_valid_range, with_surfaces
from inkmask.operators.pages import with_pages
from inkmask.operators.recognizer import ColumnRecognizer
from inkmask.operators.rows import with_column_evaluated_once
from inkmask.operators.skew import salted_join
from inkmask.sources.scratch import materialize

RANGE_COLUMNS = ("start_char", "end_char", "label")
VALUES_PER_GROUP = 20_000
_BLOCK_BITS = 8


def distinct_ranges(spans: DataFrame, key: str) -> DataFrame:
    """Return the distinct labelled, non-empty ranges in the stored spans."""
    is_valid = (
        is_valid_range(F.col("start_char"), F.col("end_char"))
        & F.col("label").isNotNull()
    )
    return spans.where(is_valid).select(key, *RANGE_COLUMNS).distinct()


def with_stored_ranges(
    docs: DataFrame, sources: Mapping[str, DataFrame], key: str, text_col: str = "text"
) -> DataFrame:
    """Add one column per source with the document's distinct labelled ranges that lie entirely within its text."""
    ranges = reduce(
        DataFrame.union,
        (
            distinct_ranges(spans, key).withColumn("source", F.lit(name))
            for name, spans in sources.items()
        ),
    )
    in_bounds = _with_text_lengths(ranges, docs, key, text_col, "end_char").where(
        "end_char <= _length"
    )
    exprs = {
        name: F.when(F.col("source") == name, F.struct(*RANGE_COLUMNS))
        for name in sources
    }
    return _with_collected_arrays(docs, in_bounds, key, exprs)


def with_covered_ranges(
    docs: DataFrame, spans: DataFrame, key: str, output_col: str, text_col: str = "text"
) -> DataFrame:
    """Add ``output_col`` with ranges covering the same text positions as ``spans``, at most one per start offset."""
    widest_ranges = (
        spans.where("start_char < end_char")
        .groupBy(key, F.greatest("start_char", F.lit(0)).alias("start_char"))
        .agg(F.max("end_char").alias("end_char"))
    )
    in_bounds = _with_text_lengths(
        widest_ranges, docs, key, text_col, "start_char"
    ).where("start_char < _length")
    return _with_collected_arrays(
        docs, in_bounds, key, {output_col: F.struct("start_char", "end_char")}
    )


def with_stored_values(
    docs: DataFrame,
    spans: DataFrame,
    key: str,
    text_col: str = "text",
    values_per_group: int = VALUES_PER_GROUP,
) -> DataFrame:
    """Add ``n_values`` (the count of distinct non-empty surfaces) and ``values`` (at least those that can match).

    Values are sorted by their first stored start offset, nulls last, and then by code point. A skewed document's
    values are first hashed into groups, and each group is checked once against the text to drop impossible matches.
    """
    # Counting rows reads only the key column. If no document is skewed, the values need just one shuffle.
    n_groups = F.ceil(F.count("*") / values_per_group).alias("n_groups")
    skewed_keys = spans.groupBy(key).agg(n_groups).where("n_groups > 1")
    if skewed_keys.isEmpty():
        collected = _collect_values(_distinct_values(spans.repartition(key), key), key)
    else:
        # Materialize the skewed keys so that Spark knows their size and can broadcast them.
        skewed_keys = materialize(skewed_keys)
        values = _distinct_values(spans, key)
        non_skewed = _collect_values(values.join(skewed_keys, key, "left_anti"), key)
        collected = non_skewed.union(
            _collect_skewed_values(docs, values, skewed_keys, key, text_col)
        )
    sorted_values = collected.select(
        key, F.sort_array("entries")["surface"].alias("values"), "n_values"
    )
    return docs.join(sorted_values.hint("merge"), key, "left").fillna(0, ["n_values"])


def stored_entity_recognizer(ranges_col: str) -> ColumnRecognizer:
    """Return a recognizer that reads its spans from a column added by :func:`with_stored_ranges`."""
    return ColumnRecognizer(lambda text: with_surfaces(text, ranges_col))


def stored_token_recognizer(ranges_col: str) -> ColumnRecognizer:
    """Like :func:`stored_entity_recognizer`, but exclude fully masked ranges, which a tagger would never see."""
    return ColumnRecognizer(
        lambda text: F.filter(
            with_surfaces(text, ranges_col),
            lambda tag: F.replace(tag["surface"], F.lit(MASK)) != "",
        )
    )


def validate_entities(
    spans: DataFrame, docs: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct stored entity, with ``n_rows`` and the first ``status`` that applies.

    The statuses are ``no_text``, ``missing_field``, ``bad_range``, ``surface_mismatch`` and ``ok``.
    """
    start = F.col("start_char")
    end = F.col("end_char")
    entities = spans.groupBy(key, *RANGE_COLUMNS, "surface").agg(
        F.count("*").alias("n_rows")
    )
    status = (
        F.when(F.isnull("_length"), "no_text")
        .when(
            start.isNull() | end.isNull() | F.isnull("label") | F.isnull("surface"),
            "missing_field",
        )
        .when(~is_valid_range(start, end, F.col("_length")), "bad_range")
        .when(
            F.substring("page", start - F.col("page_start") + 1, end - start)
            != F.col("surface"),
            "surface_mismatch",
        )
        .otherwise("ok")
    )
    lengths = docs.select(key, F.length(text_col).alias("_length")).hint("merge")
    with_lengths = salted_join(
        entities.hint("merge"), lengths, key, spread_by="start_char", how="left"
    )
    return with_pages(with_lengths, docs, key, "left", text_col).select(
        *entities.columns, status.alias("status")
    )


def _distinct_values(spans: DataFrame, key: str) -> DataFrame:
    return (
        spans.where(F.col("surface") != "")
        .groupBy(key, "surface")
        .agg(F.min("start_char").alias("first_start"))
    )


def _collect_values(values: DataFrame, *group_cols: str) -> DataFrame:
    entry = F.struct(
        F.isnull("first_start").alias("unplaced"), "first_start", "surface"
    )
    return values.groupBy(*group_cols).agg(
        F.collect_list(entry).alias("entries"), F.count("*").alias("n_values")
    )


def _collect_skewed_values(
    docs: DataFrame, values: DataFrame, skewed_keys: DataFrame, key: str, text_col: str
) -> DataFrame:
    salted = values.join(skewed_keys, key).withColumn(
        "group", F.pmod(F.xxhash64("surface"), F.col("n_groups"))
    )
    replicated = docs.join(skewed_keys, key).select(
        key, text_col, F.expr("explode(sequence(0, n_groups - 1)) AS group")
    )
    groups = _collect_values(salted, key, "group").join(
        replicated.hint("merge"), [key, "group"]
    )
    flagged = with_column_evaluated_once(
        groups, "may_occur", values_may_occur(text_col, "entries.surface")
    )
    candidates = F.filter("entries", lambda _, index: F.col("may_occur")[index])
    return flagged.groupBy(key).agg(
        F.flatten(F.collect_list(candidates)), F.sum("n_values")
    )


def _with_text_lengths(
    spans: DataFrame, docs: DataFrame, key: str, text_col: str, offset_col: str
) -> DataFrame:
    """Add the text's ``_length`` to each span, dropping spans whose ``offset_col`` is outside the text's blocks.

    The join key includes a short block of the text, which distributes a skewed document across many tasks.
    """
    blocks = F.explode(F.sequence(F.lit(0), F.shiftright("_length", _BLOCK_BITS)))
    lengths = docs.select(key, F.length(text_col).alias("_length")).withColumn(
        "_block", blocks
    )
    return spans.withColumn("_block", F.shiftright(offset_col, _BLOCK_BITS)).join(
        lengths.hint("merge"), [key, "_block"]
    )


def _with_collected_arrays(
    docs: DataFrame, spans: DataFrame, key: str, exprs: Mapping[str, Column]
) -> DataFrame:
    arrays = spans.groupBy(key).agg(
        *(
            F.sort_array(F.collect_list(expr)).alias(name)
            for name, expr in exprs.items()
        )
    )
    joined = docs.join(arrays.hint("merge"), key, "left")
    return joined.withColumns({name: F.coalesce(name, F.array()) for name in exprs})
