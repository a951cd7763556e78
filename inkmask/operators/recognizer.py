"""Recognizer interfaces used by the redaction passes, backed by a lexicon, a model or cached results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.functions.spans import SPANS_SCHEMA


class Recognizer(Protocol):
    """Finds spans in full texts."""

    def annotate(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, a non-null array of the spans found in ``text_col``."""


class PhraseRecognizer(Recognizer, Protocol):
    """A recognizer that can also annotate short phrases independently, without their context."""

    def annotate_phrases(
        self, docs: DataFrame, phrases_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the spans found in every string of the array column ``phrases_col``.

        Offsets are relative to the phrases concatenated with a one-character separator.
        """


@dataclass(frozen=True)
class ColumnRecognizer:
    """A recognizer that wraps a function mapping a text column to a column of spans."""

    find: Callable[[Column], Column]

    def annotate(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        return docs.withColumn(output_col, self.find(F.col(text_col)))


@dataclass(frozen=True)
class BatchRecognizer:
    """A phrase recognizer that wraps a function mapping an Arrow array of texts to one list of spans per text."""

    find: Callable[[pa.Array], pa.Array]
    spans_type: str = SPANS_SCHEMA

    def annotate(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        @F.arrow_udf(self.spans_type)
        def find_in_texts(texts: pa.Array) -> pa.Array:
            return self.find(texts)

        return docs.withColumn(output_col, find_in_texts(text_col))

    def annotate_phrases(
        self, docs: DataFrame, phrases_col: str, output_col: str
    ) -> DataFrame:
        @F.arrow_udf(self.spans_type)
        def find_in_phrases(phrase_lists: pa.Array) -> pa.Array:
            # Duplicate phrases are common, so deduplicate each batch before running the recognizer.
            encoded = phrase_lists.flatten().dictionary_encode()
            return _regroup_phrase_spans(
                self.find(encoded.dictionary).take(encoded.indices), phrase_lists
            )

        return docs.withColumn(output_col, find_in_phrases(phrases_col))


@dataclass(frozen=True)
class RefinedRecognizer:
    """A recognizer that post-processes the spans of another recognizer."""

    recognizer: Recognizer
    refine: Callable[[Column], Column]

    def annotate(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        return self.recognizer.annotate(docs, text_col, output_col).withColumn(
            output_col, self.refine(F.col(output_col))
        )


def _regroup_phrase_spans(spans: pa.Array, phrase_lists: pa.Array) -> pa.Array:
    """Group per-phrase spans by phrase list, shifting offsets as if each list were joined by a one-character separator."""
    n_phrases = phrase_lists.value_lengths().fill_null(0).to_numpy()
    n_spans = spans.value_lengths().to_numpy()
    list_offsets = np.append(0, n_phrases.cumsum())
    char_offsets = np.append(
        0, np.cumsum(pc.utf8_length(phrase_lists.flatten()).to_numpy() + 1)
    )
    shifts = (
        (char_offsets[:-1] - char_offsets[list_offsets[:-1]].repeat(n_phrases))
        .repeat(n_spans)
        .astype(np.int32)
    )
    starts, ends, *other_fields = spans.flatten().flatten()
    fields = [pc.add(starts, shifts), pc.add(ends, shifts), *other_fields]
    shifted_spans = pa.StructArray.from_arrays(fields, spans.type.value_type.names)
    return pa.ListArray.from_arrays(
        np.append(0, n_spans.cumsum())[list_offsets], shifted_spans
    )
