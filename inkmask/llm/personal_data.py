"""Detection and masking of personal data (PII) in a corpus, using validated regex patterns and a span model.

The patterns detect email addresses, IP addresses, card numbers and international phone numbers. Their matches,
together with any human-reviewed texts, also provide training labels for a semi-Markov conditional random field. The
model adds what the patterns miss: names, street addresses, national phone formats, and numbers whose match was
rejected because it extended into adjacent text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.functions.masking import mask_spans
from inkmask.llm.corpus import sanitize_text, unique_column_name
from inkmask.llm.span_model import Span, SpanModel, train_span_model
from inkmask.operators.rows import with_column_evaluated_once
from inkmask.sources.archive import repartition_if_small
from inkmask.sources.scratch import materialize, releasing

MAX_LABELLED = 4_000
_LABELS_SCHEMA = "ARRAY<STRUCT<kind STRING, start_char INT, end_char INT>>"
_SPAN_FIELDS = {"kind": pa.string(), "start_char": pa.int32(), "end_char": pa.int32()}


class ValidatedPattern(NamedTuple):
    """A regex ``pattern`` whose leftmost non-overlapping matches are kept only if they pass ``check``.

    ``only_from`` is a regex prefix that does not affect the results. It stops the scan from restarting at every
    character of a long run.
    """

    kind: str
    pattern: str
    check: Callable[[str], bool] = bool
    only_from: str = ""


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    """Check that the match has 16 to 19 digits and passes the Luhn checksum."""
    if len(match) < 16 or not 16 <= len(digits := _extract_digits(match)) <= 19:
        return False
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(reversed(digits)))
        % 10
        == 0
    )


PATTERNS = (
    ValidatedPattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        only_from=r"(?:\G|(?<![A-Za-z0-9._%+-]))",
    ),
    ValidatedPattern(
        "ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip_address, only_from=r"(?<![0-9])"
    ),
    ValidatedPattern("card", r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    ValidatedPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in PATTERNS)
KINDS = (*PATTERN_KINDS, "person", "address")


def train_personal_data_model(
    docs: DataFrame,
    reviewed: DataFrame | None = None,
    *,
    text: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> SpanModel:
    """Train a span model on up to ``max_labelled`` distinct texts each from ``docs`` and ``reviewed``, sampled by hash.

    Texts from ``docs`` are labelled by the patterns only. This teaches the model what ordinary text in the corpus looks
    like, but lowers its recall for names in text that differs from the reviewed examples. Null and duplicate texts are
    ignored, and a model trained without examples detects nothing.

    Args:
        reviewed: ``text`` and its annotated ``spans`` (start_char, end_char, label). Only labels in ``KINDS``
            (case-insensitive) are used. Pattern matches are added to these annotations.
    """
    sample_df = _sample_by_hash(
        docs.select(sanitize_text(text), F.array().cast(_LABELS_SCHEMA)), max_labelled
    )
    if reviewed is not None:
        valid_spans = F.filter(
            "spans",
            lambda s: F.lower(s["label"]).isin(*KINDS)
            & (s["start_char"] < s["end_char"]),
        )
        spans = F.transform(
            valid_spans,
            lambda s: F.struct(F.lower(s["label"]), s["start_char"], s["end_char"]),
        )
        examples = reviewed.select(
            sanitize_text("text"), F.coalesce(spans.cast(_LABELS_SCHEMA), F.array())
        )
        sample_df = sample_df.union(_sample_by_hash(examples, max_labelled))

    @F.arrow_udf(_LABELS_SCHEMA)
    def add_pattern_labels(texts: pa.Array, annotations: pa.Array) -> pa.Array:
        rows = zip(annotations.to_pylist(), _find_validated_matches(texts))
        labels = [
            [tuple(span.values()) for span in annotated] + matches
            for annotated, matches in rows
        ]
        return pa.array(labels, pa.list_(pa.struct(_SPAN_FIELDS)))

    with releasing():
        labelled_df = repartition_if_small(materialize(sample_df)).withColumn(
            "spans", add_pattern_labels("text", "spans")
        )
        return train_span_model(labelled_df, KINDS)


def find_personal_data(
    docs: DataFrame, model: SpanModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``key`` and personal data ``spans``, sorted by kind (in ``KINDS`` order), then by start.

    A span is (kind, start_char, end_char, by_pattern), with offsets in code points. All pattern matches are kept, and
    model spans are added unless fully covered by them. Null and empty texts have no spans. Texts are scanned in full,
    in linear time. Duplicate rows and null keys are passed through, other columns are ignored, and there is no shuffle.
    """
    spans_df = with_column_evaluated_once(
        docs.select(key, text).toDF("key", "text"),
        "spans",
        _detect_spans(docs, model, "text"),
    )
    return spans_df.select(F.col("key").alias(key), "spans")


def mask_personal_data(
    docs: DataFrame, model: SpanModel, *, text: str = "text"
) -> DataFrame:
    """Replace each character in the :func:`find_personal_data` spans with a block character. Null text stays null."""
    spans_col = unique_column_name(docs, "spans")
    spans_df = with_column_evaluated_once(
        docs, spans_col, _detect_spans(docs, model, text)
    )
    return spans_df.withColumn(text, mask_spans(text, spans_col)).drop(spans_col)


def _detect_spans(docs: DataFrame, model: SpanModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.kinds, model.weights)
    )
    kinds = list(dict.fromkeys([*KINDS, *model.kinds]))

    @F.arrow_udf(
        "ARRAY<STRUCT<kind STRING, start_char INT, end_char INT, by_pattern BOOLEAN>>"
    )
    def find_spans(texts: pa.Array) -> pa.Array:
        rows = map(
            _combine_spans,
            _find_validated_matches(texts),
            SpanModel(*broadcast_model.value).find(texts),
        )
        sorted_spans = [
            sorted(spans, key=lambda span: (kinds.index(span[0]), span))
            for spans in rows
        ]
        return pa.array(
            sorted_spans, pa.list_(pa.struct(_SPAN_FIELDS | {"by_pattern": pa.bool_()}))
        )

    return find_spans(sanitize_text(text))


def _find_validated_matches(texts: pa.Array) -> list[list[Span]]:
    """Return the validated pattern matches for each text. Only texts with a match are converted to Python strings."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pattern, is_valid, prefix in PATTERNS:
        finditer = regex.compile(prefix + pattern).finditer
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans[row] += [
                (kind, *match.span())
                for match in finditer(texts[row].as_py())
                if is_valid(match[0])
            ]
    return spans


def _combine_spans(
    pattern_spans: list[Span], learned: list[Span]
) -> list[tuple[str, int, int, bool]]:
    if pattern_spans and learned:
        is_covered = np.zeros(max(end for _, _, end in pattern_spans + learned), bool)
        for _, start, end in pattern_spans:
            is_covered[start:end] = True
        learned = [
            (kind, start, end)
            for kind, start, end in learned
            if not is_covered[start:end].all()
        ]
    return [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in learned),
    ]


def _sample_by_hash(examples: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows, prefiltering by hash to about twice that many to keep the shuffle small."""
    text_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 48))
    threshold = (2 * limit << 48) // max(examples.count(), 2 * limit, 1)
    return (
        examples.toDF("text", "spans")
        .where(text_hash < threshold)
        .distinct()
        .orderBy(text_hash, "spans")
        .limit(limit)
    )
