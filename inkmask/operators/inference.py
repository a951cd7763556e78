"""Distributed batch inference over documents with a user-supplied model."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.functions.spans import SPANS_SCHEMA
from inkmask.operators.batches import SPAN_TYPE

Model = Callable[[str], Any]
Span = tuple[int, int, str, str]

# Accepted field names for an entity's start, end and label, in order of preference.
_ITEM_FIELDS = (
    ("start_char", "start"),
    ("end_char", "end"),
    ("label_", "label", "entity", "entity_group"),
)

_WORD_PATTERN = re.compile(r"[^ \t\r\n]+")

# Short inputs such as name candidates repeat often, so each worker keeps an LRU cache of their predictions.
_MAX_CACHED_TEXT_LENGTH = 100
_MAX_CACHED_PREDICTIONS = 100_000


@dataclass(frozen=True)
class ModelRecognizer:
    """A recognizer that wraps any callable that takes a string.

    The model may return its entities directly, or an object or mapping that lists them under ``ents``.
    An entity is a ``(start, end, label)`` tuple, or an object or mapping with the conventional names
    for those fields. Null text is never passed to the model.

    Attributes:
        load: builds the model. It is called at most once per task, and a worker reuses the model for as
            long as it runs tasks of the same step.
        max_words: the maximum number of words per model call, split on spaces, tabs and line breaks.
            Longer texts are processed in overlapping windows.
        context_words: the number of context words on each side of a window's central region.
    """

    load: Callable[[], Model]
    max_words: int | None = None
    context_words: int = 32

    def __post_init__(self) -> None:
        if self.max_words is not None and self.max_words <= 2 * self.context_words:
            raise ValueError(
                "max_words must leave room for context_words on both sides."
            )

    def annotate(self, docs: DataFrame, text: str, output_col: str) -> DataFrame:
        get_predictor = self._once_per_worker(docs)

        @F.arrow_udf(SPANS_SCHEMA)
        def run_model(texts: pa.Array) -> pa.Array:
            predict = get_predictor()
            return pa.array(
                [[] if t is None else predict(t) for t in texts.to_pylist()],
                pa.list_(SPAN_TYPE),
            )

        return docs.withColumn(output_col, run_model(text))

    def annotate_phrases(
        self, docs: DataFrame, phrases: str, output_col: str
    ) -> DataFrame:
        get_predictor = self._once_per_worker(docs)

        @F.arrow_udf(SPANS_SCHEMA)
        def run_model_on_phrases(phrase_lists: pa.Array) -> pa.Array:
            predict = get_predictor()
            return pa.array(
                [
                    _predict_per_phrase(predict, p or [])
                    for p in phrase_lists.to_pylist()
                ],
                pa.list_(SPAN_TYPE),
            )

        return docs.withColumn(output_col, run_model_on_phrases(phrases))

    def _once_per_worker(
        self, docs: DataFrame
    ) -> Callable[[], Callable[[str], list[Span]]]:
        # Broadcast values persist across tasks on a worker, so an empty list can serve as a per-worker model cache.
        model_cache = docs.sparkSession.sparkContext.broadcast([])

        def get_predictor() -> Callable[[str], list[Span]]:
            if not model_cache.value:
                model_cache.value.append(self._build())
            return model_cache.value[0]

        return get_predictor

    def _build(self) -> Callable[[str], list[Span]]:
        model = self.load()

        def predict(text: str) -> list[Span]:
            if self.max_words is None:
                return parse_model_spans(model(text), text)
            return _predict_in_windows(model, text, self.max_words, self.context_words)

        cached_predict = lru_cache(_MAX_CACHED_PREDICTIONS)(predict)
        return lambda text: (
            cached_predict(text)
            if len(text) <= _MAX_CACHED_TEXT_LENGTH
            else predict(text)
        )


def parse_model_spans(prediction: Any, text: str) -> list[Span]:
    """Convert model output to spans sorted by offset, clipping them to the text and dropping incomplete entities."""
    entities = (
        prediction["ents"]
        if isinstance(prediction, Mapping)
        else getattr(prediction, "ents", prediction)
    )
    spans = []
    for entity in entities:
        start, end, label = (
            entity
            if type(entity) in (tuple, list)
            else (_get_field(entity, n) for n in _ITEM_FIELDS)
        )
        if None not in (start, end, label):
            start = max(int(start), 0)
            end = min(int(end), len(text))
            if start < end:
                spans.append((start, end, label, text[start:end]))
    return sorted(spans)


def _get_field(entity: Any, names: tuple[str, ...]) -> Any:
    is_mapping = isinstance(entity, Mapping)
    for name in names:
        if name in entity if is_mapping else hasattr(entity, name):
            return entity[name] if is_mapping else getattr(entity, name)
    raise ValueError(f"The model reported an item without any of the fields {names}.")


def _predict_in_windows(
    model: Model, text: str, max_words: int, context_words: int
) -> list[Span]:
    """Run the model on overlapping windows, keeping each span only from the window whose central region it starts in."""
    word_starts = (
        [word.start() for word in _WORD_PATTERN.finditer(text)]
        if len(text) > 2 * max_words
        else []
    )
    if len(word_starts) <= max_words:
        return parse_model_spans(model(text), text)

    def char_offset(word_index: int) -> int:
        return (
            0
            if word_index <= 0
            else word_starts[word_index] if word_index < len(word_starts) else len(text)
        )

    stride = max_words - 2 * context_words
    spans = []
    for first_word in range(0, len(word_starts), stride):
        window_start = char_offset(first_word - context_words)
        window = text[window_start : char_offset(first_word + stride + context_words)]
        window_spans = _shift_spans(
            parse_model_spans(model(window), window), window_start
        )
        spans += [
            span
            for span in window_spans
            if char_offset(first_word) <= span[0] < char_offset(first_word + stride)
        ]
    return spans


def _predict_per_phrase(
    predict: Callable[[str], list[Span]], phrases: list[str]
) -> list[Span]:
    spans, offset = [], 0
    for phrase in phrases:
        spans += _shift_spans(predict(phrase), offset)
        offset += len(phrase) + 1
    return spans


def _shift_spans(spans: list[Span], offset: int) -> list[Span]:
    return [
        (start + offset, end + offset, label, surface)
        for start, end, label, surface in spans
    ]
