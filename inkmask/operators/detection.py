"""Detectors that return one row per span, with the document key, offsets, label and surface text."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.functions.matching import find_spans
from inkmask.functions.overlaps import resolve_overlaps
from inkmask.functions.patterns import DATE, DATE_PHRASE, NAME_CANDIDATE, PHONE, Rule
from inkmask.functions.spans import filter_spans_by_label
from inkmask.labels import ENTITY_LABELS, PERSON, PLACE_LABELS
from inkmask.operators.lexicon import Lexicon
from inkmask.operators.phrase_table import PhraseTable
from inkmask.operators.recognizer import Recognizer
from inkmask.operators.rows import explode_structs
from inkmask.operators.skew import lookup_join
from inkmask.sources.scratch import materialize


def detect_phones(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Detect phone numbers in the built-in formats."""
    return explode_structs(docs, find_spans(text, [PHONE]), key)


def detect_dates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Detect dates in the built-in numeric and month-name formats. Dates are not validated, so 45/45/2001 matches."""
    return explode_structs(docs, find_spans(text, [DATE]), key)


def tag_date_phrases(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Tag weekdays, relative date phrases and standalone years, which the date formats do not cover."""
    return explode_structs(docs, find_spans(text, [DATE_PHRASE]), key)


def detect_rules(
    docs: DataFrame,
    key: str,
    rules: Sequence[Rule],
    text: str = "text",
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return non-overlapping matches of ``rules``, with their ``rule_id`` and the document's ``keep`` columns."""
    return explode_structs(
        docs, resolve_overlaps(find_spans(text, rules, with_rule_id=True)), key, *keep
    )


def tag_persons(
    docs: DataFrame, key: str, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Tag full person names from tier 1 of the lexicon, preferring the longest match."""
    return tag_terms(docs, key, lexicon, [PERSON], text)


def tag_places(
    docs: DataFrame, key: str, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Tag towns, regions and buildings from tier 1 of the lexicon, preferring the longest match."""
    return tag_terms(docs, key, lexicon, PLACE_LABELS, text)


def tag_terms(
    docs: DataFrame,
    key: str,
    lexicon: Lexicon,
    labels: Collection[str],
    text: str = "text",
) -> DataFrame:
    """Tag tier 1 terms with the given ``labels``. Overlaps resolve to the longest match, then the earliest."""
    annotated = lexicon.matcher([1], labels).annotate(
        docs.select(key, text), text, "_found"
    )
    return explode_structs(annotated, resolve_overlaps("_found"), key)


def tag_tokens(
    docs: DataFrame, key: str, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Assign a BIO begin or inside tag to each token of a person or place name, ignoring case."""
    return apply_recognizer(docs, key, lexicon.token_recognizer(), text)


def apply_recognizer(
    docs: DataFrame, key: str, recognizer: Recognizer, text: str = "text"
) -> DataFrame:
    """Return a recognizer's raw spans, without label filtering or overlap resolution."""
    return explode_structs(
        recognizer.annotate(docs.select(key, text), text, "_found"), "_found", key
    )


def name_candidates(
    docs: DataFrame, key: str, text: str = "text", kind: str = "NAME"
) -> DataFrame:
    """Return unlabelled runs of capitalised words that might be names. Any ``kind`` but NAME returns no rows."""
    rules = [NAME_CANDIDATE] if kind == NAME_CANDIDATE.label else []
    return explode_structs(docs, find_spans(text, rules), key).drop("label")


def confirm_candidates(
    candidates: DataFrame,
    key: str,
    recognizer: Recognizer,
    labels: Collection[str] = ENTITY_LABELS,
) -> DataFrame:
    """Return the entities with the given ``labels`` inside each row of :func:`name_candidates`.

    The recognizer runs once per distinct candidate string, without the surrounding text. Pass a :class:`PhraseTable`
    with a path to cache its results across runs. ``candidate_start`` and the entity offsets are document offsets.
    """
    phrase_table = (
        recognizer if isinstance(recognizer, PhraseTable) else PhraseTable(recognizer)
    )
    candidate_start = F.col("candidate_start")
    phrases = materialize(
        candidates.select(key, "start_char", "surface").toDF(
            "_key", "candidate_start", "phrase"
        )
    )
    confirmed_spans = filter_spans_by_label(resolve_overlaps("spans"), labels)
    entities = explode_structs(
        phrase_table.answers(phrases.select("phrase")), confirmed_spans, "phrase"
    )
    return lookup_join(phrases, entities, "phrase", spread_by="_key").select(
        F.col("_key").alias(key),
        candidate_start,
        (candidate_start + F.col("start_char")).alias("start_char"),
        (candidate_start + F.col("end_char")).alias("end_char"),
        "label",
        "surface",
    )
