"""Dictionary-based recognition of names and places from a table of known terms."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from contextvars import Context
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.functions.masking import MASK
from inkmask.functions.overlaps import resolve_overlaps
from inkmask.functions.spans import to_bio_tags
from inkmask.labels import PERSON, PLACE_LABELS
from inkmask.operators.bloom import SHARD_BYTES
from inkmask.operators.recognizer import Recognizer, RefinedRecognizer
from inkmask.operators.term_join import TermIndex, TermJoin
from inkmask.operators.term_lookup import is_matchable_term, make_term_finder

logger = logging.getLogger(__name__)

# Memory budget for a broadcast lexicon's index in each Python worker (about half a million terms).
BROADCAST_LIMIT_BYTES = 160 * 1024 * 1024
_INDEX_BYTES_PER_ENTRY = 300


class Lexicon:
    """A dictionary of known terms with the columns ``term``, ``label`` and ``tier``.

    A term matches where it appears verbatim in the text with no letter or digit directly before
    or after it. The tier is the term's confidence level and determines which passes use it:

    1. unambiguous phrases, used by every pass;
    2. single words such as family names, used only by the case-insensitive token pass;
    3. ambiguous words such as given names, accepted only inside a capitalised name candidate.

    The lexicon is broadcast if its estimated size is at most ``broadcast_limit`` bytes. Otherwise it is joined with
    the substrings that pass a Bloom filter, which grows with the lexicon in shards of ``shard_bytes``. Both strategies
    give the same result, and neither shuffles the documents.
    """

    def __init__(
        self,
        entries: DataFrame,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
        shard_bytes: int = SHARD_BYTES,
    ):
        self.entries = (
            entries.select("term", "label", "tier")
            .dropna()
            .where(F.col("tier").isin(1, 2, 3))
        )
        self.broadcast_limit = broadcast_limit
        self.shard_bytes = shard_bytes

    def matcher(
        self,
        tiers: Collection[int],
        labels: Collection[str] | None = None,
        *,
        ignore_case: bool = False,
    ) -> TermMatcher:
        """Return a recognizer that finds all matches for the given tiers and labels, including overlapping ones."""
        return TermMatcher(self, tiers, labels, ignore_case)

    def entity_recognizer(self) -> TermMatcher:
        """Return the first-pass recognizer, which matches full names and places."""
        return self.matcher([1])

    def token_recognizer(self) -> Recognizer:
        """Return the second-pass recognizer, which BIO-tags each word of a name or place, ignoring case."""
        term_matcher = self.matcher([1, 2], [PERSON, *PLACE_LABELS], ignore_case=True)
        return RefinedRecognizer(
            term_matcher, lambda spans: to_bio_tags(resolve_overlaps(spans))
        )

    def name_recognizer(self) -> TermMatcher:
        """Return the third-pass recognizer, which confirms name candidates."""
        return self.matcher([1, 3])

    @cached_property
    def local_entries(self) -> list[tuple[str, str, int]] | None:
        """The matchable entries collected to the driver, or None if the lexicon exceeds the broadcast limit."""
        entry_size = (
            F.octet_length("term") + F.octet_length("label") + _INDEX_BYTES_PER_ENTRY
        )
        if (
            self.entries.agg(F.sum(entry_size)).collect()[0][0] or 0
        ) > self.broadcast_limit:
            return None
        entries = zip(
            *(column.to_numpy().tolist() for column in self.entries.toArrow().columns)
        )
        if not (
            matchable_entries := [
                entry for entry in entries if is_matchable_term(entry[0])
            ]
        ):
            logger.warning(
                "The lexicon has no usable term, so it finds no name or place."
            )
        return matchable_entries

    @cached_property
    def index(self) -> TermIndex:
        """The materialized term index that every pass joins with when the lexicon exceeds the broadcast limit."""
        return TermIndex.build(self.entries, kept=["tier"])


@dataclass(frozen=True)
class TermMatcher:
    """A recognizer that matches the lexicon terms with the given tiers and labels."""

    lexicon: Lexicon
    tiers: Collection[int]
    labels: Collection[str] | None
    ignore_case: bool

    def annotate(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        if self.lexicon.local_entries is not None:
            return docs.withColumn(output_col, self._find_terms(text_col))
        return self._join.annotate(docs, text_col, output_col)

    def annotate_phrases(
        self, docs: DataFrame, phrases_col: str, output_col: str
    ) -> DataFrame:
        # Lexicon matching is context-independent, so the phrases can be searched as one MASK-delimited string.
        concatenated_df = docs.withColumn(
            "_joined_phrases", F.array_join(phrases_col, MASK)
        )
        annotated_df = self.annotate(
            concatenated_df, "_joined_phrases", output_col
        ).drop("_joined_phrases")
        return annotated_df.withColumn(
            output_col,
            F.filter(output_col, lambda span: ~span["surface"].contains(MASK)),
        )

    @cached_property
    def _join(self) -> TermJoin:
        term_filter = F.col("tier").isin(list(self.tiers))
        if self.labels is not None:
            term_filter &= F.col("label").isin(list(self.labels))

        def build_term_join() -> TermJoin:
            terms = self.lexicon.index.where(term_filter)
            return TermJoin(
                terms,
                ignore_case=self.ignore_case,
                shard_bytes=self.lexicon.shard_bytes,
            )

        # Run in a fresh context so the scratch tables are not cleaned up with the step that first uses them.
        return Context().run(build_term_join)

    @cached_property
    def _find_terms(self) -> Callable[[str], Column]:
        entries = (
            (term, label)
            for term, label, tier in self.lexicon.local_entries
            if tier in self.tiers and (self.labels is None or label in self.labels)
        )
        return make_term_finder(
            self.lexicon.entries.sparkSession, entries, ignore_case=self.ignore_case
        )
