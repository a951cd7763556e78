import re
from collections import Counter, defaultdict
from functools import partial
from itertools import count, pairwise

import pytest
import regex

from inkmask.operators.skew import MAX_LOOKUP_BYTES, lookup_join
from inkmask.plans import lexicon_upkeep
from tests.support import naive
from tests.support.archive import assert_rows, group_by_key, ratio, valid_ranges


def test_lexicon_term_usage(spark, archive):
    by_term = group_by_key(
        (entry for entry in archive.lexicon if entry.term is not None),
        lambda entry: entry.term,
    )
    exact = defaultdict(list)
    any_case = defaultdict(list)
    for mail_ids_by_term, ignore_case in ((exact, False), (any_case, True)):
        matcher = naive.TermMatcher(((term, term) for term in by_term), ignore_case)
        for mail in archive.emails:
            for hit in matcher.find(mail.text):
                mail_ids_by_term[hit.label].append(mail.mail_id)
    assert_rows(
        lexicon_upkeep.lexicon_term_usage(spark, archive.folder),
        "term string, n_labels bigint, n_exact bigint, n_mails bigint, n_any_case bigint",
        [
            (
                t,
                len({entry.label for entry in entries} - {None}),
                len(exact[t]),
                len(set(exact[t])),
                len(any_case[t]),
            )
            for t, entries in by_term.items()
        ],
    )


def test_unconfirmed_candidates(spark, archive):
    by_pair = defaultdict(list)
    for mail in archive.emails:
        for candidate in naive.find_regex_spans(
            naive.CANDIDATE, archive.redacted(mail.text)
        ):
            if pair := re.match("[A-Z][a-z]+ [A-Z][a-z]+", candidate.surface):
                by_pair[pair[0]].append((mail.mail_id, mail.mailbox))
    assert_rows(
        lexicon_upkeep.unconfirmed_candidates(spark, archive.folder),
        "pair string, n bigint, n_mails bigint, n_mailboxes bigint",
        [
            (pair, len(rows), *(len(set(column) - {None}) for column in zip(*rows)))
            for pair, rows in by_pair.items()
        ],
    )


def test_learn_lexicon(spark, archive):
    training = [
        (
            mail.text,
            [
                span
                for span in valid_ranges(gold, len(mail.text))
                if span[2] in {"PERSON", *naive.LOCATION_LABELS}
            ],
        )
        for mail, gold in archive.labelled("train")
    ]
    labels_by_term = defaultdict(Counter)
    in_gold_span = defaultdict(list)
    for text, spans in training:
        for start, end, label in spans:
            labels_by_term[text[start:end]][label] += 1
    matcher = naive.TermMatcher((term, "") for term in labels_by_term)
    for text, spans in training:
        for hit in matcher.find(text):
            in_gold_span[hit.surface].append(
                any(start <= hit.start and hit.end <= end for start, end, _ in spans)
            )
    reliability = {
        term: ratio(sum(hits), len(hits)) for term, hits in in_gold_span.items()
    }
    assert_rows(
        lexicon_upkeep.learn_lexicon(spark, archive.folder),
        "term string, label string, n_labelled bigint, n_occurrences bigint, reliability double",
        [
            (
                t,
                max(sorted(labels), key=labels.get),
                labels.total(),
                len(in_gold_span[t]),
                reliability.get(t),
            )
            for t, labels in labels_by_term.items()
        ],
    )


@pytest.mark.parametrize(
    "max_bytes", [MAX_LOOKUP_BYTES, 0], ids=["broadcast", "salted"]
)
def test_grow_name_lexicon(spark, archive, monkeypatch, max_bytes):
    monkeypatch.setattr(
        lexicon_upkeep, "lookup_join", partial(lookup_join, max_bytes=max_bytes)
    )
    words_by_cue = defaultdict(list)
    for mail in archive.emails:
        for cue, word in pairwise(naive.find_regex_spans(naive.WORD, mail.text)):
            if mail.text[cue.end : word.start] in (" ", ": ") and regex.fullmatch(
                r"\p{Lu}\p{Ll}{2,}", word.surface
            ):
                words_by_cue[mail.text[cue.start : word.start]].append(word.surface)
    words = [
        (word, entry.label)
        for entry in archive.lexicon
        for word in re.findall(naive.WORD, entry.term or "")
    ]
    lexicon_words, known_names = {word for word, _ in words}, {
        word for word, label in words if label == "PERSON"
    }
    expected = []
    for iteration in count(1):
        trusted = [
            s
            for s in words_by_cue.values()
            if len(s) >= 5 and 5 * sum(w in known_names for w in s) >= 4 * len(s)
        ]
        new_names = set().union(*trusted) - known_names - lexicon_words
        if not new_names:
            break
        known_names |= new_names
        expected += [(word, iteration) for word in new_names]
    assert iteration > 2
    assert_rows(
        lexicon_upkeep.grow_name_lexicon(spark, archive.folder),
        "word string, round_no int",
        expected,
    )
