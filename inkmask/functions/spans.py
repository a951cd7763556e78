"""Filter and validate spans, and extract their text.

A span is a labelled range of a text. Offsets are zero-based code point indices and the end is exclusive. A
document's spans are stored in an array column on the same row as its text, so nothing here requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkmask.functions.binding import ColumnLike, apply_sql, let_sql
from inkmask.functions.patterns import LETTER_OR_DIGIT, NOT_LETTER_OR_DIGIT
from inkmask.labels import PERSON

SPAN_FIELDS = "start_char INT, end_char INT, label STRING, surface STRING"
SPANS_SCHEMA = f"ARRAY<STRUCT<{SPAN_FIELDS}>>"

# Either a fixed collection of labels for all rows, or an ARRAY<STRING> column of per-row labels.
Labels = Collection[str] | Column

# Slicing UTF-8 requires a linear scan to the offset, so texts over this many bytes are sliced as fixed-width UTF-32.
_LONG_TEXT = 4096


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_SCHEMA)


def label_array(labels: Labels) -> Column:
    """Return ``labels`` as an ARRAY<STRING> column."""
    return (
        labels
        if isinstance(labels, Column)
        else F.lit(list(labels)).cast("ARRAY<STRING>")
    )


def filter_spans_by_label(spans: ColumnLike, labels: Labels) -> Column:
    """Return the spans whose label exactly matches one of ``labels``."""
    return apply_sql(
        "filter(spans, span -> array_contains(labels, span.label))",
        spans=spans,
        labels=label_array(labels),
    )


def to_bio_tags(spans: ColumnLike) -> Column:
    """Split each span into BIO-tagged word spans: ``B-`` for the first word and ``I-`` for the rest, plus PER or LOC.

    Each surface must begin with a letter or digit, as lexicon terms do.
    """
    word_spans_sql = let_sql(
        parts=f"regexp_extract_all(span.surface, r'{LETTER_OR_DIGIT}+|{NOT_LETTER_OR_DIGIT}+', 0)",
        result=f"""
            transform(
                transform(sequence(0, size(parts) - 1, 2),
                          n -> span.start_char + length(array_join(slice(parts, 1, n), ''))),
                (word_start, i) -> named_struct(
                    'start_char', word_start, 'end_char', word_start + length(parts[2 * i]),
                    'label', concat(if(i = 0, 'B-', 'I-'), if(span.label = '{PERSON}', 'PER', 'LOC')),
                    'surface', parts[2 * i]))""",
    )
    return apply_sql(
        f"flatten(transform(spans, span -> {word_spans_sql}))", spans=spans
    )


def with_surfaces(text: ColumnLike, ranges: ColumnLike) -> Column:
    """Convert labelled ranges to spans by adding the substring each covers. Ranges must start within ``text``."""
    return apply_sql(
        f"""
        zip_with(ranges, {substrings_sql("text", "ranges")}, (r, surface) -> named_struct(
            'start_char', r.start_char, 'end_char', r.end_char, 'label', r.label, 'surface', surface))""",
        text=text,
        ranges=ranges,
    )


def is_valid_range(
    start: Column, end: Column, text_length: Column | None = None
) -> Column:
    """Return whether a range is non-empty, non-negative and, if ``text_length`` is given, within bounds."""
    is_valid = (start >= 0) & (start < end)
    return is_valid if text_length is None else is_valid & (end <= text_length)


def filter_valid_spans(text: ColumnLike, spans: ColumnLike) -> Column:
    """Return the spans that are valid ranges of ``text``, deduplicated and in text order."""
    return apply_sql(
        let_sql(
            valid="sort_array(filter(spans, s -> 0 <= s.start_char AND s.start_char < s.end_char AND s.end_char <= n))",
            # Deduplicate by comparing adjacent elements, because array_distinct is quadratic for structs.
            result="filter(valid, (s, i) -> i = 0 OR s != valid[i - 1])",
        ),
        spans=spans,
        n=F.length(text),
    )


def substrings_sql(text: str, ranges: str) -> str:
    """Build SQL that slices the SQL variable ``text`` by each of ``ranges``, in time linear in the text length."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return let_sql(
        wide=f"if(octet_length({text}) > {_LONG_TEXT}, encode({text}, 'UTF-32'), NULL)",
        result=f"""
            transform({ranges}, r -> if(wide IS NULL,
                substring({text}, r.start_char + 1, r.end_char - r.start_char),
                decode(X'0000FEFF' || substring(wide, 4 * r.start_char + 1, 4 * (r.end_char - r.start_char)),
                       'UTF-32')))""",
    )
