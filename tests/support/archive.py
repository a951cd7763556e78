"""Helpers for loading archive tables as Python rows and comparing DataFrames with expected rows."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict, namedtuple
from functools import cached_property

import pyarrow.parquet as pq

from tests.support import naive


class Archive:
    """Exposes each Parquet table in a folder as a lazily loaded attribute holding a list of named tuples."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        setattr(self, name, [row_type(**row) for row in table.to_pylist()])
        return getattr(self, name)

    @cached_property
    def redaction(self):
        return naive.ReferenceRedactor(self.lexicon)

    @cached_property
    def mails(self):
        return {mail.mail_id: mail for mail in self.emails}

    @cached_property
    def entities_of(self):
        return group_by_key(self.model_entities, lambda entity: entity.mail_id)

    @cached_property
    def tags_of(self):
        return group_by_key(self.token_tags, lambda tag: tag.mail_id)

    @cached_property
    def usable_rules(self):
        return [
            rule for rule in self.pattern_rules if expected_rule_status(rule) == "ok"
        ]

    @cached_property
    def latest_deliveries(self):
        sorted_deliveries = sorted(
            self.mail_feed,
            key=lambda delivery: (delivery.changed_at, delivery.delivery_id),
        )
        return list(
            {delivery.mail_id: delivery for delivery in sorted_deliveries}.values()
        )

    def text_of(self, mail_id):
        return self.mails[mail_id].text if mail_id in self.mails else None

    def redacted(self, text):
        return self.redaction.run(text).redacted

    def labelled(self, fold=None):
        """Return (mail, gold span tuples) for each hand-labelled email with non-null text."""
        return [
            (
                self.mails[gold.mail_id],
                [tuple(span.values()) for span in gold.spans if span],
            )
            for gold in self.gold_labels
            if fold in (None, gold.fold) and self.text_of(gold.mail_id) is not None
        ]

    def model_spans(self, mail):
        """Return spans for the stored entities that are within the bounds of the email's text."""
        ranges = valid_ranges(self.entities_of[mail.mail_id], len(mail.text or ""))
        return [
            naive.Span(start, end, label, mail.text[start:end])
            for start, end, label in ranges
        ]

    def rule_matches(self, text):
        """Return (start, end, label, surface, rule_id) for every match of every valid rule."""
        return [
            (*s, rule.rule_id)
            for rule in self.usable_rules
            for s in naive.find_regex_spans(rule.pattern, text, rule.label)
        ]

    def policy_labels(self, mailbox):
        """Return the labels masked by a mailbox's policy, or None if it has no policy."""
        policy = self._policies.get(mailbox)
        return policy and flagged_labels(policy) | set(policy.extra_labels or ()) - {
            None
        }

    @cached_property
    def _policies(self):
        return {policy.mailbox: policy for policy in self.mailbox_policies}


def flagged_labels(row):
    return {
        label
        for name, labels in naive.CATEGORIES.items()
        if getattr(row, f"mask_{name}")
        for label in labels
    }


def expected_rule_status(rule):
    if rule.label is None or rule.pattern is None:
        return "incomplete"
    try:
        return "matches_empty" if re.fullmatch(rule.pattern, "") else "ok"
    except re.error:
        return "invalid"


def valid_ranges(rows, length=float("inf")):
    """Return sorted, distinct (start, end, label) from rows or tuples, dropping null, empty or out-of-bounds spans."""
    ranges = {
        row if type(row) is tuple else (row.start_char, row.end_char, row.label)
        for row in rows
    }
    return sorted(r for r in ranges if None not in r and 0 <= r[0] < r[1] <= length)


def expected_output_path(path, folder="out"):
    name = path.split("/")[-1]
    dot = name.rfind(".")
    return f"{folder}/{name[:dot] if 0 < dot < len(name) - 1 else name}.censored"


def report(path, result):
    counts = [
        *Counter(e.label for e in result.entities).items(),
        *Counter(t.label for t in result.tokens).items(),
    ]
    return f"File: {path}\n" + "".join(
        f"{label}: {n} occurrences\n" for label, n in counts
    )


def decode(content):
    """Decode file content as UTF-8, normalize line endings and return (status, text)."""
    if content is None:
        return "unreadable", None
    try:
        return "ok", re.sub("\r\n?", "\n", content.decode())
    except UnicodeDecodeError:
        return "invalid_utf8", None


def parse_response(response):
    """Return a response's shape and its valid (item_no, start, end, label) items, or (None, []) if it is malformed."""
    try:
        payload = json.loads(response or "")
    except json.JSONDecodeError:
        return None, []
    if isinstance(payload, list):
        shape, items, field_names = "token", payload, ("start", "end", "entity")
    elif isinstance(payload, dict) and isinstance(payload.get("ents"), list):
        shape, items, field_names = (
            "entity",
            payload["ents"],
            ("start_char", "end_char", "label"),
        )
    else:
        return None, []
    rows = [
        (i, *map(item.get, field_names))
        for i, item in enumerate(items)
        if isinstance(item, dict)
    ]
    typed_rows = [row for row in rows if list(map(type, row[1:])) == [int, int, str]]
    return shape, [
        row
        for row in typed_rows
        if all(-(2**31) <= offset < 2**31 for offset in row[1:3])
    ]


def read_stats_blocks(folder):
    """Return the sorted statistics blocks from a folder's text files. Each must be followed by an empty line."""
    *blocks, rest = "".join(file.read_text() for file in folder.glob("*.txt")).split(
        "\n\n"
    )
    assert rest == ""
    return sorted(f"{block}\n" for block in blocks)


def confusion_counts(cases, labels):
    """Count true positives, false positives and false negatives over the alphanumerics in (text, redacted, gold) cases."""
    counts = Counter()
    for text, redacted, spans in cases:
        gold = naive.covered_positions(
            [span for span in spans if span[2] in labels], len(text)
        )
        counts.update(
            (redacted[p] == naive.MASK_CHAR, p in gold)
            for p, c in enumerate(text)
            if naive.is_alnum(c)
        )
    return counts[True, True], counts[True, False], counts[False, True]


def f1(tp, fp, fn):
    return ratio(2 * tp, 2 * tp + fp + fn)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def assert_rows(df, schema, expected):
    """Assert that ``df`` has exactly the given schema and expected rows, ignoring row order."""
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == schema
    actual, expected = (
        Counter(map(_normalize_row, rows)) for rows in (df.collect(), expected)
    )
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert not (
        missing or unexpected
    ), f"{len(missing)} missing: {missing[:3]}; {len(unexpected)} surplus: {unexpected[:3]}"


def _normalize_row(row):
    return tuple(
        round(value, 9) if isinstance(value, float) else value for value in row
    )
