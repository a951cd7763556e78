"""Build output file paths, and format and parse per-document statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkmask.functions.binding import ColumnLike, apply_sql, sql_string_literal, let_sql

OUTPUT_SUFFIX = ".censored"

# A statistics block is one file line followed by one count line per label.
FILE_PREFIX = "File: "
COUNT_LINE_FORMAT = "%s: %d occurrences\n"

# Count lines from legacy tools may also list offsets: "DATE: {'count': 1, 'indices': [(6, 17)]} occurrences".
_NUMBER = "[0-9]{1,9}"
_OFFSET_PAIR = rf"\({_NUMBER}, {_NUMBER}\)"
_COUNT_LINE_PATTERN = (
    rf"\A([A-Z_-]+): (?:({_NUMBER})|\{{'count': ({_NUMBER}), 'indices': \[({_OFFSET_PAIR}(?:, {_OFFSET_PAIR})*+)\]\}})"
    r" occurrences\z"
)


def output_path(path: ColumnLike, output_dir: ColumnLike) -> Column:
    """Return the redacted file's path: ``output_dir``, the input name without its last extension, and ``.censored``.

    A leading or trailing dot in the file name is not treated as an extension separator.
    """
    stem = F.regexp_replace(
        F.substring_index(path, "/", -1), r"(?s)(?<=.)\.[^.]+\z", ""
    )
    return F.concat(
        F.regexp_replace(output_dir, r"(?<=[^/])\z", "/"), stem, F.lit(OUTPUT_SUFFIX)
    )


def span_counts(*array_cols: str) -> list[Column]:
    """Return an ``n_<name>`` column with the size of each named array column."""
    return [F.size(name).cast("bigint").alias(f"n_{name}") for name in array_cols]


def label_counts(spans: ColumnLike) -> Column:
    """Return a (label, n) struct per distinct label in ``spans``, in order of first appearance."""
    return apply_sql(
        """
        transform(array_distinct(labels), label -> named_struct(
            'label', label, 'n', bigint(size(labels) - size(array_remove(labels, label)))))""",
        labels=F.transform(spans, lambda span: span["label"]),
    )


def label_offsets(spans: ColumnLike) -> Column:
    """Return a (label, n, offsets) struct per distinct label in ``spans``, with offsets like "6-17,107-112"."""
    entry_sql = let_sql(
        hits="filter(spans, span -> span.label = label)",
        result="""
            named_struct('label', label, 'n', bigint(size(hits)), 'offsets',
                array_join(transform(hits, hit -> concat(hit.start_char, '-', hit.end_char)), ','))""",
    )
    return apply_sql(
        f"transform(array_distinct(spans.label), label -> {entry_sql})", spans=spans
    )


def format_statistics_block(
    out_path: ColumnLike,
    entities: ColumnLike = "entities",
    tokens: ColumnLike = "tokens",
) -> Column:
    """Format a document's file line, then its first-pass (entity) and second-pass (token) count lines."""
    counts = F.concat(label_counts(entities), label_counts(tokens))
    lines = F.transform(
        counts,
        lambda count: F.format_string(COUNT_LINE_FORMAT, count["label"], count["n"]),
    )
    return F.concat(F.lit(FILE_PREFIX), out_path, F.lit("\n"), F.array_join(lines, ""))


def parse_statistics_block(block: ColumnLike) -> Column:
    """Parse each well-formed count line into a (line_no, out_path, label, n, offsets) struct, skipping other lines."""

    def extract_group(index: int) -> str:
        return (
            f"regexp_extract(line, {sql_string_literal(_COUNT_LINE_PATTERN)}, {index})"
        )

    offsets_sql = f"translate(replace(replace({extract_group(4)}, '), (', ';'), ', ', '-'), ';()', ',')"
    return apply_sql(
        let_sql(
            out_path=f"""
                substring(get(filter(lines, line -> startswith(line, '{FILE_PREFIX}')), 0),
                          {len(FILE_PREFIX) + 1})""",
            parsed=f"""
                transform(lines, (line, i) -> named_struct(
                    'line_no', i + 1, 'out_path', out_path, 'label', {extract_group(1)},
                    'n', try_cast({extract_group(2)} || {extract_group(3)} AS BIGINT),
                    'offsets', if(contains(line, '['), {offsets_sql}, NULL)))""",
            result="filter(parsed, entry -> entry.n IS NOT NULL)",
        ),
        lines=F.split(block, "\n"),
    )
