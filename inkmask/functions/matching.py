"""Regex matching over text columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from inkmask.functions.binding import ColumnLike, apply_sql, sql_string_literal, let_sql
from inkmask.functions.engines import (
    has_engine_dependent_characters_sql,
    pattern_sql,
    to_python_pattern,
    is_jvm_compatible,
    get_prefilter_literals,
)
from inkmask.functions.patterns import Rule
from inkmask.functions.spans import SPAN_FIELDS, SPANS_SCHEMA

# Appending to an array in aggregate() copies it at each step, so offsets are only stored once per block of pieces.
_PIECES_PER_BLOCK = 16


def find_spans(
    text: ColumnLike, rules: Sequence[Rule], *, with_rule_id: bool = False
) -> Column:
    """Return the non-empty matches of each rule, ordered by rule and then by position.

    Each rule is matched independently, and null text yields no spans. Rules run in the JVM when compatible and
    fall back to Python otherwise, with identical results. A pattern outside the supported dialect raises
    ``InvalidPattern`` immediately, before any job runs.
    """
    if not rules:
        return F.array().cast(_spans_schema(with_rule_id))
    rule_groups = groupby(
        rules,
        lambda rule: (
            _scan_in_jvm if is_jvm_compatible(rule.pattern) else _scan_in_python
        ),
    )
    span_arrays = [scan(text, list(group), with_rule_id) for scan, group in rule_groups]
    return F.concat(*span_arrays) if len(span_arrays) > 1 else span_arrays[0]


def find_surfaces(text: ColumnLike, rule: Rule) -> Column:
    """Return the strings matched by one rule in text order, for callers that do not need offsets."""
    if not is_jvm_compatible(rule.pattern):
        return find_spans(text, [rule])["surface"]
    pattern = pattern_sql(rule.pattern, has_engine_dependent_characters_sql("text"))
    return apply_sql(f"regexp_extract_all(coalesce(text, ''), {pattern}, 0)", text=text)


def _spans_schema(with_rule_id: bool) -> str:
    return (
        f"ARRAY<STRUCT<{SPAN_FIELDS}, rule_id BIGINT>>"
        if with_rule_id
        else SPANS_SCHEMA
    )


def _scan_in_python(
    text: ColumnLike, rules: Sequence[Rule], with_rule_id: bool
) -> Column:
    spans_type = DataType.fromDDL(_spans_schema(with_rule_id))
    compiled_rules = [
        (
            to_python_pattern(rule.pattern),
            get_prefilter_literals(rule.pattern) or [""],
            rule,
        )
        for rule in rules
    ]

    def scan_text(value: str) -> list[tuple]:
        return [
            (*match.span(), rule.label, match[0], *(rule.rule_id,) * with_rule_id)
            for pattern, literals, rule in compiled_rules
            if any(literal in value for literal in literals)
            for match in pattern.finditer(value)
            if match[0]
        ]

    @F.arrow_udf(spans_type)
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(value or "") for value in texts.to_pylist()],
            to_arrow_type(spans_type),
        )

    return scan_texts(text)


def _scan_in_jvm(text: ColumnLike, rules: Sequence[Rule], with_rule_id: bool) -> Column:
    """Find the spans matching ``rules`` using only built-in Spark functions.

    Spark does not expose match offsets, so each scan wraps its matches in a delimiter (``fence``) and splits
    on it: "at 9 or 10" becomes the pieces "at ", "9", " or ", "10" and "". Every second piece is a match, and
    its start offset is the total length of the preceding pieces.
    """
    scans = ", ".join(map(_scan_sql, rules))
    return apply_sql(
        let_sql(
            disputed=has_engine_dependent_characters_sql("text"),
            # Delimit with a control character. If the text contains it, append the text's hash to avoid a collision.
            fence="if(contains(text, char(14)), char(14) || sha2(text, 256), char(14))",
            scans=f"filter(array({scans}), scan -> size(scan.pieces) > 1)",
            result=f"flatten(transform(scans, scan -> {_matches_sql(with_rule_id)}))",
        ),
        text=text,
    )


def _scan_sql(rule: Rule) -> str:
    """Build SQL that scans ``text`` with one rule and returns a (label, rule_id, pieces) struct."""
    delimited = f"regexp_replace(text, {pattern_sql(rule.pattern, 'disputed')}, fence || '$0' || fence)"
    prefilter = (
        " OR ".join(
            f"contains(text, {sql_string_literal(literal)})"
            for literal in get_prefilter_literals(rule.pattern)
        )
        or "true"
    )
    rule_id = "NULL" if rule.rule_id is None else int(rule.rule_id)
    return f"""
        named_struct('label', {sql_string_literal(rule.label)}, 'rule_id', bigint({rule_id}),
                     'pieces', if({prefilter}, split({delimited}, fence), array()))"""


def _matches_sql(with_rule_id: bool) -> str:
    """Build SQL that converts the pieces of the SQL variable ``scan`` to spans."""
    block_size = _PIECES_PER_BLOCK
    add_length = "(total, j) -> total + lengths[j]"
    rule_id_field = ", 'rule_id', scan.rule_id" if with_rule_id else ""
    return let_sql(
        lengths="transform(scan.pieces, piece -> length(piece))",
        block_starts=f"""
            if(size(lengths) <= {block_size}, array(0),
               aggregate(sequence({block_size}, size(lengths), {block_size}), array(0), (starts, i) ->
                   starts || array(aggregate(sequence(i - {block_size}, i - 1), element_at(starts, -1), {add_length}))))""",
        result=f"""
            transform(sequence(1, size(lengths) - 2, 2), i -> aggregate(
                sequence(i - i % {block_size}, i - 1), block_starts[int(i DIV {block_size})], {add_length},
                match_start -> named_struct(
                    'start_char', match_start, 'end_char', match_start + lengths[i],
                    'label', scan.label, 'surface', scan.pieces[i]{rule_id_field})))""",
    )
