"""Detect and resolve overlapping spans within a document.

Two spans overlap if they share a position; adjacent spans do not. Small groups of spans are compared
pairwise. Long documents are first split into such groups, which keeps the cost close to linear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkmask.functions.binding import ColumnLike, apply_sql, let_sql

_SPANS_PER_GROUP = 32
_SPANS_PER_SEARCH = 128


def resolve_overlaps(*span_arrays: ColumnLike) -> Column:
    """Merge span arrays into non-overlapping spans in text order.

    Spans are prioritised by array (earlier arguments first), then by descending length, start offset, label
    and any remaining fields. Selection is greedy: a span is kept unless it overlaps one already kept, so a
    dropped span never excludes another.
    """
    return apply_sql(
        let_sql(
            ranked="""
                flatten(transform(arrays, (spans, rank) ->
                    transform(coalesce(spans, array()), span -> named_struct('span', span, 'rank', rank))))""",
            runs=f"if(size(ranked) <= {_SPANS_PER_GROUP}, array(ranked), {_group_overlapping_sql('ranked')})",
            result=f"flatten(transform(runs, run -> {_resolve_overlaps_sql('run')}))",
        ),
        arrays=F.array(*span_arrays),
    )


def with_overlapping(spans: ColumnLike, others: ColumnLike) -> Column:
    """Return a (span, others) struct per span, listing the spans in ``others`` that overlap it.

    Consecutive spans are batched into one search, so this is fastest when ``spans`` is in text order.
    """
    batch_pairs_sql = let_sql(
        members=f"transform(sequence(first, least(first + {_SPANS_PER_SEARCH}, size(spans)) - 1), i -> spans[i])",
        reach="named_struct('start_char', array_min(members.start_char), 'end_char', array_max(members.end_char))",
        nearby=f"filter(others, other -> {_overlap_sql('other', 'reach')})",
        result=f"""
            transform(members, span ->
                named_struct('span', span, 'others', filter(nearby, other -> {_overlap_sql("other", "span")})))""",
    )
    batch_starts_sql = f"filter(sequence(0, size(spans), {_SPANS_PER_SEARCH}), first -> first < size(spans))"
    return apply_sql(
        f"flatten(transform({batch_starts_sql}, first -> {batch_pairs_sql}))",
        spans=spans,
        others=others,
    )


def span_contains(outer: Column, inner: Column) -> Column:
    """Return whether ``outer`` fully contains ``inner``."""
    return (outer["start_char"] <= inner["start_char"]) & (
        inner["end_char"] <= outer["end_char"]
    )


def _overlap_sql(a: str, b: str) -> str:
    return f"{a}.start_char < {b}.end_char AND {b}.start_char < {a}.end_char"


def _group_overlapping_sql(entries: str) -> str:
    """Build SQL that splits (span, rank) entries into groups, in text order, at offsets that no span crosses."""
    can_split = f"i - element_at(seen.cuts, -1) >= {_SPANS_PER_GROUP} AND ordered[i].span.start_char >= seen.reach"
    return let_sql(
        ordered=f"sort_array({entries})",
        cuts=f"""
            aggregate(
                sequence(0, size(ordered) - 1),
                named_struct('reach', 0, 'cuts', array(0)),
                (seen, i) -> named_struct(
                    'reach', greatest(seen.reach, ordered[i].span.end_char),
                    'cuts', if({can_split}, seen.cuts || array(i), seen.cuts)),
                seen -> seen.cuts || array(size(ordered)))""",
        result="""
            transform(sequence(1, size(cuts) - 1), c ->
                transform(sequence(cuts[c - 1], cuts[c] - 1), i -> ordered[i]))""",
    )


def _resolve_overlaps_sql(entries: str) -> str:
    """Build SQL that greedily selects non-overlapping spans from (span, rank) entries, sorted in text order."""
    return let_sql(
        queue=f"""
            sort_array(transform({entries}, entry -> named_struct(
                'rank', entry.rank, 'shortness', entry.span.start_char - entry.span.end_char,
                'span', entry.span))).span""",
        result=f"""
            sort_array(aggregate(queue, slice(queue, 1, 0), (kept, span) ->
                if(exists(kept, winner -> {_overlap_sql("winner", "span")}), kept, kept || array(span))))""",
    )
