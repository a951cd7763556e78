"""The three-pass redaction pipeline."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.functions.masking import mask_spans, mask_values
from inkmask.functions.matching import find_spans, find_surfaces
from inkmask.functions.overlaps import resolve_overlaps
from inkmask.functions.patterns import DATE_PHRASE, FORMAT_RULES, NAME_CANDIDATE, Rule
from inkmask.functions.spans import (
    Labels,
    label_array,
    empty_spans,
    filter_spans_by_label,
)
from inkmask.labels import ALL_LABELS, PERSON, PLACE_LABELS, TAG_PREFIXES
from inkmask.operators.lexicon import Lexicon
from inkmask.operators.recognizer import PhraseRecognizer, Recognizer
from inkmask.operators.rows import with_column_evaluated_once
from inkmask.sources.scratch import build_with_cleanup

# Categories that no built-in rule detects, mapped to their entity labels and token tags.
_LABELS_REQUIRING_RECOGNIZER = {
    "names": ((PERSON,), ("B-PER", "I-PER")),
    "places": (PLACE_LABELS, ("B-LOC", "I-LOC")),
}


@dataclass(frozen=True, eq=False)
class Redactor:
    """Masks personal data in three passes, each operating on the output of the previous one.

    1. Entities: rule matches and recognised entities, masked by value.
    2. Tokens: single words tagged as part of a name or place, masked by offset.
    3. Names: sequences of capitalised words, recognised again without their context, masked by value.

    The methods accept any DataFrame with a text column and preserve its rows and columns. No key is required, and
    duplicate rows are allowed. The text is never shuffled. With a broadcast lexicon or a model nothing is materialized
    either, so the methods also work on streaming DataFrames.

    Attributes:
        labels: the labels to mask, as a collection or as an ARRAY<STRING> column for per-row selection.
        rules: patterns whose matches take precedence over recognised entities.
        weak_rules: patterns whose matches have the same precedence as recognised entities.
        added_labels: the labels of rules added by :meth:`with_rules`, which are always selected.
    """

    entity_recognizer: Recognizer | None = None
    token_recognizer: Recognizer | None = None
    name_recognizer: PhraseRecognizer | None = None
    labels: Labels = ALL_LABELS
    rules: Sequence[Rule] = FORMAT_RULES
    weak_rules: Sequence[Rule] = (DATE_PHRASE,)
    added_labels: Sequence[str] = ()

    def __post_init__(self) -> None:
        has_name_pass = self.name_recognizer is not None and self._always_selects(
            {PERSON}
        )
        for category, (labels, tags) in _LABELS_REQUIRING_RECOGNIZER.items():
            has_token_pass = self.token_recognizer is not None and self._may_select(
                tags
            )
            has_recognizer = (
                self.entity_recognizer is not None or has_token_pass or has_name_pass
            )
            if not has_recognizer and self._may_select(
                {*labels, *tags} - {*self.added_labels}
            ):
                raise ValueError(
                    f"Masking {category} needs a lexicon or a model in a pass that runs."
                )

    @classmethod
    def from_lexicon(
        cls, lexicon: Lexicon | DataFrame | None, labels: Labels = ALL_LABELS
    ) -> Redactor:
        """Create a redactor that detects names and places with a lexicon. Dates and phone numbers do not need one."""
        if lexicon is None:
            return cls(labels=labels)
        if isinstance(lexicon, DataFrame):
            lexicon = Lexicon(lexicon)
        return cls(
            lexicon.entity_recognizer(),
            lexicon.token_recognizer(),
            lexicon.name_recognizer(),
            labels,
        )

    @classmethod
    def from_models(
        cls,
        entity_model: PhraseRecognizer,
        token_model: Recognizer | None = None,
        labels: Labels = ALL_LABELS,
        *,
        date_phrases: bool = True,
    ) -> Redactor:
        """Create a redactor that uses an entity model in the first and third passes and a token model in the second.

        Disable ``date_phrases`` if the entity model already detects dates such as "next week".
        """
        return cls(
            entity_model,
            token_model,
            entity_model,
            labels,
            weak_rules=[DATE_PHRASE] if date_phrases else [],
        )

    def selecting(self, labels: Labels) -> Redactor:
        """Return a copy of this redactor that masks the given labels.

        The labels of added rules stay selected. Those rules take precedence in overlaps, so deselecting them would
        expose the entities they overlap.
        """
        if isinstance(labels, Column):
            return replace(
                self, labels=F.concat(labels, label_array(self.added_labels))
            )
        return replace(self, labels=tuple(dict.fromkeys([*labels, *self.added_labels])))

    def with_rules(self, rules: Sequence[Rule]) -> Redactor:
        """Return a copy of this redactor with the given rules added and their labels selected."""
        added_labels = (*self.added_labels, *(rule.label for rule in rules))
        return replace(
            self, rules=(*self.rules, *rules), added_labels=added_labels
        ).selecting(self.labels)

    def redact(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Run all three passes, adding ``entities``, ``redacted`` and ``tokens``."""

        def run_first_two_passes() -> DataFrame:
            return self.redact_tokens(
                self.redact_entities(docs, text=text), text="redacted"
            )

        # A join-based pass materializes its input, after which the previous pass's scratch table can be dropped.
        return build_with_cleanup(
            lambda: self.redact_names(
                build_with_cleanup(run_first_two_passes), text="redacted"
            )
        )

    def find_entities(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``entities``: the non-overlapping spans that the first pass masks, ordered by offset.

        Overlaps are resolved before filtering by label, so a person's name inside a longer company
        name is not reported as an entity.
        """
        annotated_df = _annotate(self.entity_recognizer, docs, text)
        low_priority_spans = F.concat(find_spans(text, self.weak_rules), "_found")
        entities = filter_spans_by_label(
            resolve_overlaps(find_spans(text, self.rules), low_priority_spans),
            self.labels,
        )
        return with_column_evaluated_once(annotated_df, "entities", entities).drop(
            "_found"
        )

    def redact_entities(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Run the first pass, adding ``entities`` and ``redacted``."""
        entities_df = self.find_entities(docs, text=text)
        return with_column_evaluated_once(
            entities_df, "redacted", mask_values(text, "entities.surface")
        )

    def find_tokens(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``tokens``: the tagged words that the second pass masks, ordered by offset."""
        recognizer = self.token_recognizer
        if isinstance(self.labels, Column):
            has_bio_tag = F.exists(
                self.labels, lambda label: F.left(label, F.lit(2)).isin(*TAG_PREFIXES)
            )
            docs = docs.withColumn("_to_tag", F.when(has_bio_tag, F.col(text)))
            text = "_to_tag"
        elif not any(label.startswith(TAG_PREFIXES) for label in self.labels):
            recognizer = None
        annotated_df = _annotate(recognizer, docs, text)
        return with_column_evaluated_once(
            annotated_df, "tokens", filter_spans_by_label("_found", self.labels)
        ).drop("_found", "_to_tag")

    def redact_tokens(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Run the second pass, adding ``tokens`` and ``redacted``."""
        return with_column_evaluated_once(
            self.find_tokens(docs, text=text), "redacted", mask_spans(text, "tokens")
        )

    def redact_names(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Run the third pass, adding ``redacted``.

        The pass applies only to rows where PERSON is selected, and masks confirmed entities of any selected label.
        """
        if self.name_recognizer is None or not self._may_select({PERSON}):
            return docs.withColumn("redacted", F.col(text))
        candidates = find_surfaces(text, NAME_CANDIDATE)
        if isinstance(self.labels, Column):
            candidates = F.when(
                F.array_contains(self.labels, PERSON), candidates
            ).otherwise(F.array())
        candidates_df = docs.withColumn("_candidates", candidates)
        annotated_df = self.name_recognizer.annotate_phrases(
            candidates_df, "_candidates", "_found"
        )
        confirmed_df = with_column_evaluated_once(
            annotated_df,
            "_values",
            filter_spans_by_label(resolve_overlaps("_found"), self.labels)["surface"],
        )
        masked_df = with_column_evaluated_once(
            confirmed_df, "redacted", mask_values(text, "_values")
        )
        return masked_df.drop("_candidates", "_found", "_values")

    def _may_select(self, labels: Collection[str]) -> bool:
        return isinstance(self.labels, Column) or self._always_selects(labels)

    def _always_selects(self, labels: Collection[str]) -> bool:
        return not isinstance(self.labels, Column) and any(
            label in labels for label in self.labels
        )


def _annotate(recognizer: Recognizer | None, docs: DataFrame, text: str) -> DataFrame:
    if recognizer is None:
        return docs.withColumn("_found", empty_spans())
    return recognizer.annotate(docs, text, "_found")
