"""Reference detection and masking for single strings, written for clarity and sharing no code with the library."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from typing import NamedTuple

MASK_CHAR = "█"

CATEGORIES = {
    "names": {"PERSON", "B-PER", "I-PER"},
    "dates": {"DATE"},
    "phones": {"PHONE"},
    "address": {"ADDRESS", "GPE", "FAC", "LOC", "B-LOC", "I-LOC"},
}
ALL_LABELS = frozenset().union(*CATEGORIES.values())
TOKEN_TAGS = {"B-PER", "I-PER", "B-LOC", "I-LOC"}
SENSITIVE_LABELS = ALL_LABELS - TOKEN_TAGS
LOCATION_LABELS = {"GPE", "LOC", "FAC"}

_MONTHS = "january february march april may june july august september october november december".split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

PHONE = r"(?:\+\d[ -]?|\b\d-)?(?:\(?\b\d{3}\) *\d{3}-|\b\d{3}-\d{3}-|\b\d{3}\.\d{3}\.|\b\d{3}\s+\d{3}\s+)\d{4}\b"
DATE = (
    r"(?i)\b(?:\d{1,2} <M> \d{4}|<M>\.? \d{1,2}, \d{4}|<M>/\d{2}/\d{4}|\d{2}/\d{2}/(?:\d{4}|\d{2})"
    r"|\d{2}\.\d{2}\.\d{4}|<M>\.? \d{1,2})\b"
).replace(
    "<M>", f"(?:{'|'.join([*_MONTHS, 'sept', *(month[:3] for month in _MONTHS)])})"
)
DATE_PHRASE = (
    rf"(?i)(?<!\w)(?:{'|'.join(_WEEKDAYS)}|today|tomorrow|yesterday"
    r"|(?:this|next|last) (?:week|month|year)|19[0-9][0-9]|20[0-9][0-9])(?!\w)"
)
CANDIDATE = r"\b(?:[A-Z][a-z]+,?\s)?[A-Z][a-z]*\.?(?:\s|\s?[A-Z]-)?[A-Z]?[a-z]*\.?\b"
WORD = r"[^\W_]+"


class Span(NamedTuple):
    start: int
    end: int
    label: str
    surface: str


class RedactionResult(NamedTuple):
    """The text before and after each redaction pass, and the spans detected by the first two passes."""

    stages: list[str | None]
    entities: list[Span]
    tokens: list[Span]

    @property
    def redacted(self) -> str | None:
        return self.stages[-1]


def is_alnum(character: str) -> bool:
    return character != "" and unicodedata.category(character)[0] in "LN"


def find_regex_spans(pattern, text, label=""):
    return [
        Span(*match.span(), label, match[0])
        for match in re.finditer(pattern, text or "")
        if match[0]
    ]


def find_format_spans(text):
    return find_regex_spans(PHONE, text, "PHONE") + find_regex_spans(DATE, text, "DATE")


def titled_names(text):
    persons = find_regex_spans(r"\b(?:Mr|Ms|Mx|Dr)\.\s[A-Z][a-z]+\b", text, "PERSON")
    return persons + find_regex_spans(
        r"\b(?:Lake|Mount|Port)\s[A-Z][a-z]+\b", text, "LOC"
    )


def spans_overlap(a, b):
    return a[0] < b[1] and b[0] < a[1]


def resolve_overlaps(*groups):
    selected = []
    for group in groups:
        for span in sorted(group, key=lambda span: (span[0] - span[1], span)):
            if not any(spans_overlap(span, other) for other in selected):
                selected.append(span)
    return sorted(selected)


def shifted(span, offset):
    return span._replace(start=span.start + offset, end=span.end + offset)


def mask_by_value(text, values):
    for value in dict.fromkeys(values) if text else ():
        text = text.replace(value, MASK_CHAR * len(value))
    return text


def covered_positions(ranges, length):
    return {
        p
        for start, end, *_ in ranges
        if None not in (start, end)
        for p in range(max(start, 0), min(end, length))
    }


def mask_by_offset(text, ranges):
    if text is None:
        return None
    positions = covered_positions(ranges, len(text))
    return "".join(
        MASK_CHAR if p in positions else character for p, character in enumerate(text)
    )


def masked_positions(text):
    return {p for p, character in enumerate(text or "") if character == MASK_CHAR}


def count_changed_chars(before, after):
    return sum(a != b for a, b in zip(before or "", after or "", strict=True))


class TermMatcher:
    """Finds terms by checking every substring from the start of one word to the end of another."""

    def __init__(self, entries, ignore_case=False):
        self.fold = str.lower if ignore_case else str
        self.labels = defaultdict(set)
        for term, label in entries:
            if term and label is not None and is_alnum(term[0]) and is_alnum(term[-1]):
                self.labels[self.fold(term)].add(label)
        self.longest = max(map(len, self.labels), default=0)

    def find(self, text):
        words, matches = find_regex_spans(WORD, text), []
        for i, first_word in enumerate(words):
            for last_word in words[i : i + self.longest]:
                if last_word.end - first_word.start > self.longest:
                    break
                substring = text[first_word.start : last_word.end]
                for label in self.labels.get(self.fold(substring), ()):
                    matches.append(
                        Span(first_word.start, last_word.end, label, substring)
                    )
        return matches


class ReferenceRedactor:
    """Runs the three redaction passes using a lexicon of rows with ``term``, ``label`` and ``tier`` fields."""

    def __init__(self, lexicon):
        self.phrases = TermMatcher((e.term, e.label) for e in lexicon if e.tier == 1)
        self.in_candidates = TermMatcher(
            (e.term, e.label) for e in lexicon if e.tier in (1, 3)
        )
        names = (
            (e.term, e.label)
            for e in lexicon
            if e.tier in (1, 2) and e.label in {"PERSON", *LOCATION_LABELS}
        )
        self.any_case = TermMatcher(names, ignore_case=True)
        self._outcomes = {}

    def entities(self, text, labels=ALL_LABELS, rules=()):
        high_priority = find_format_spans(text) + [
            span
            for label, pattern in rules
            for span in find_regex_spans(pattern, text, label)
        ]
        low_priority = find_regex_spans(DATE_PHRASE, text, "DATE") + self.phrases.find(
            text
        )
        return [
            span
            for span in resolve_overlaps(high_priority, low_priority)
            if span.label in labels
        ]

    def tokens(self, text):
        return [
            shifted(word, name.start)._replace(
                label=("I-" if i else "B-")
                + ("LOC" if name.label in LOCATION_LABELS else "PER")
            )
            for name in resolve_overlaps(self.any_case.find(text))
            for i, word in enumerate(find_regex_spans(WORD, name.surface))
        ]

    def confirmed(self, text, labels=ALL_LABELS):
        return [
            (candidate.start, shifted(term, candidate.start))
            for candidate in find_regex_spans(CANDIDATE, text)
            for term in resolve_overlaps(self.in_candidates.find(candidate.surface))
            if term.label in labels
        ]

    def names_masked(self, text, labels=ALL_LABELS):
        return mask_by_value(
            text,
            (
                [term.surface for _, term in self.confirmed(text, labels)]
                if "PERSON" in labels
                else []
            ),
        )

    def run(self, text, labels=ALL_LABELS, rules=()):
        key = (text, frozenset(labels), tuple(rules))
        if key not in self._outcomes:
            entities = self.entities(text, labels, rules)
            entity_masked = mask_by_value(text, [entity.surface for entity in entities])
            tokens = [
                token for token in self.tokens(entity_masked) if token.label in labels
            ]
            token_masked = mask_by_offset(entity_masked, tokens)
            self._outcomes[key] = RedactionResult(
                [
                    text,
                    entity_masked,
                    token_masked,
                    self.names_masked(token_masked, labels),
                ],
                entities,
                tokens,
            )
        return self._outcomes[key]
