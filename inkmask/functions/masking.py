"""Mask text by offset or by value, and compute masking metrics.

Masking replaces each code point with one mask character, so text length is preserved and offsets
found in a masked text are valid in the original. Null text stays null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from inkmask.functions.binding import ColumnLike, apply_sql, let_sql
from inkmask.functions.long_text import Text, pack_texts, unpack_texts
from inkmask.functions.matching import find_spans
from inkmask.functions.patterns import LETTER_OR_DIGIT, NOT_LETTER_OR_DIGIT, Rule
from inkmask.functions.spans import substrings_sql
from inkmask.functions.value_scan import MASK, mask_in_parts, may_occur

# Texts larger than this many bytes are read and written in chunks.
_LONG_TEXT = 1 << 18


def mask_range(text: ColumnLike, start: ColumnLike, end: ColumnLike) -> Column:
    """Mask a single range, clamped to the text bounds. A null, empty or reversed range masks nothing."""
    return apply_sql(
        let_sql(
            low="least(greatest(r.start_char, 0), length(text))",
            width="if(r.start_char < r.end_char, least(greatest(r.end_char, 0), length(text)) - low, 0)",
            result=f"overlay(text, repeat('{MASK}', width), low + 1, width)",
        ),
        text=text,
        r=F.named_struct(F.lit("start_char"), start, F.lit("end_char"), end),
    )


def mask_spans(text: ColumnLike, spans: ColumnLike) -> Column:
    """Mask exactly the character positions covered by ``spans``.

    Spans need only ``start_char`` and ``end_char``. They may be overlapping, duplicated, unordered or
    out of bounds. With starts and ends sorted independently, the unmasked segments are exactly the gaps
    between each end and the next start, so the result is built in a single pass.
    """
    return apply_sql(
        let_sql(
            n="length(text)",
            ranges="""
                filter(coalesce(spans, array()),
                       s -> s.start_char < s.end_char AND s.start_char < n AND s.end_char > 0)""",
            gaps="""
                zip_with(array(0) || sort_array(transform(ranges, s -> least(s.end_char, n))),
                         sort_array(transform(ranges, s -> greatest(s.start_char, 0))) || array(n),
                         (low, high) -> named_struct('start_char', low, 'end_char', greatest(low, high)))""",
            pieces=f"""
                transform({substrings_sql("text", "gaps")}, (visible, i) ->
                    if(i = 0, visible, repeat('{MASK}', gaps[i].start_char - gaps[i - 1].end_char) || visible))""",
            result="if(text IS NULL, NULL, array_join(pieces, ''))",
        ),
        text=text,
        spans=spans,
    )


def mask_values(
    text: ColumnLike, values: ColumnLike, *, longest_first: bool = False
) -> Column:
    """Mask every occurrence of each value in order, matching against the text as masked so far.

    Matching is case-sensitive and includes substrings of longer words. Order matters: masking "Ann" before
    "Ann Lee" leaves "Lee" visible. ``longest_first`` avoids this with a stable sort by descending length.

    Built-in functions would need one scan per value, so this uses an Arrow UDF that scans once for all values.
    Spark cannot pass an expression with nested lambdas to an Arrow UDF, so add such inputs with
    ``with_column_evaluated_once``.
    """

    def mask_document(
        document: Text | None, row_values: list[str | None]
    ) -> Iterable[str]:
        distinct_values = list(filter(None, dict.fromkeys(row_values)))
        if longest_first:
            distinct_values.sort(key=len, reverse=True)
        return mask_in_parts(document or "", distinct_values)

    @F.arrow_udf("string")
    def mask_by_value(texts: pa.Array, value_lists: pa.Array) -> pa.Array:
        return pack_texts(
            (mask_document(*row) for row in _iter_rows(texts, value_lists)), like=texts
        )

    return mask_by_value(text, values)


def values_may_occur(text: ColumnLike, values: ColumnLike) -> Column:
    """Return, for each value, whether it could match in ``text`` at any step of masking by value.

    ``values`` must not contain nulls.
    """

    @F.arrow_udf("ARRAY<BOOLEAN>")
    def search_values(texts: pa.Array, value_lists: pa.Array) -> pa.Array:
        match_flags = [
            may_occur(document or "", row_values)
            for document, row_values in _iter_rows(texts, value_lists)
        ]
        return pa.array(match_flags, pa.list_(pa.bool_()))

    return search_values(text, values)


def _iter_rows(
    texts: pa.Array, value_lists: pa.Array
) -> Iterator[tuple[Text | None, list[str | None]]]:
    """Iterate over (text, values) pairs, treating a null list as empty."""
    flat_values = value_lists.flatten().to_pylist()
    offsets = accumulate(
        (length or 0 for length in value_lists.value_lengths().to_pylist()), initial=0
    )
    return zip(
        unpack_texts(texts, _LONG_TEXT),
        (flat_values[start:end] for start, end in pairwise(offsets)),
    )


def value_occurrence_stats(text: ColumnLike, values: ColumnLike) -> Column:
    """Return (surface, n_detected, n_occurrences, n_inside_word) for each distinct value, matched independently.

    ``n_detected`` is the number of times the value appears in ``values``. An occurrence is inside a word
    if it is immediately preceded or followed by a letter or digit.
    """
    # The gap between adjacent occurrences is empty, so the neighbouring character comes from the value itself.
    adjacent_chars_sql = """
        right(if(i > 1 AND gaps[i - 1] = '', s, gaps[i - 1]), 1)
        || left(if(i < size(gaps) - 1 AND gaps[i] = '', s, gaps[i]), 1)"""
    stats_sql = let_sql(
        gaps=r"split(text, r'\Q' || replace(s, r'\E', r'\E\\E\Q') || r'\E')",
        result=f"""
            named_struct(
                'surface', s,
                'n_detected', size(strings) - size(array_remove(strings, s)),
                'n_occurrences', size(gaps) - 1,
                'n_inside_word', size(filter(gaps, (_, i) -> i > 0 AND ({adjacent_chars_sql}) RLIKE r'{LETTER_OR_DIGIT}')))""",
    )
    return apply_sql(
        f"transform(array_distinct(strings), s -> {stats_sql})",
        text=text,
        strings=values,
    )


def find_masked_spans(text: ColumnLike) -> Column:
    """Return a span for each maximal run of mask characters."""
    return find_spans(text, [Rule("MASKED", f"{MASK}+")])


def count_masked(text: ColumnLike) -> Column:
    """Count the mask characters, returning 0 for null text."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(MASK)))
    return F.coalesce((removed_bytes / len(MASK.encode())).cast("bigint"), F.lit(0))


def count_changed(before: ColumnLike, after: ColumnLike) -> Column:
    """Count the changed characters, assuming ``after`` is ``before`` with additional masking applied."""
    return count_masked(after) - count_masked(before)


def count_masked_only_in(text: ColumnLike, other: ColumnLike) -> Column:
    """Count the positions masked in ``text`` but not in ``other``. Both must have the same length."""
    return F.when(F.equal_null(text, other), 0).otherwise(
        count_changed(other, mask_spans(other, find_masked_spans(text)))
    )


def count_alphanumeric(text: ColumnLike) -> Column:
    """Count the letters and digits."""
    return F.length(F.regexp_replace(text, f"{NOT_LETTER_OR_DIGIT}+", "")).cast(
        "bigint"
    )


def first_altered_position(original: ColumnLike, copy: ColumnLike) -> Column:
    """Return the first offset within both texts where ``copy`` is unmasked and differs from ``original``."""
    common_length = F.least(F.length(original), F.length(copy))
    return apply_sql(
        """
        if(expected != actual,
           int(array_position(zip_with(split(expected, ''), split(actual, ''), (e, a) -> e = a), false)) - 1,
           NULL)""",
        expected=F.left(mask_spans(original, find_masked_spans(copy)), common_length),
        actual=F.left(copy, common_length),
    )
