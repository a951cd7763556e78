"""Test PII patterns against a reference scan, inference against brute force, and the model on held-out emails.

All addresses, numbers and names are synthetic.
"""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from inkmask.llm.corpus import read_table
from inkmask.llm.personal_data import (
    KINDS,
    find_personal_data,
    mask_personal_data,
    train_personal_data_model,
)
from inkmask.llm.queries import personal_data_report
from inkmask.llm.semi_markov import Lattice, viterbi_decode, viable_candidate_mask
from inkmask.llm.span_model import SpanModel, load_span_model, save_span_model
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
)

FRAGMENTS = [
    *"@@..--++  ()_%aé😀\n01",
    "255",
    "256",
    "0007",
    "1.2.3.",
    "x.org",
    "+1 202",
    "5550101",
]
FRAGMENTS += ["4111 1111 1111 1111"]


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_scan(text):
    text = text if text and re.search("[@0-9]", text) else ""
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


def enumerate_labellings(candidates, n_kinds, position, size):
    """Return every labelling from ``position`` onward, each as a list of (candidate index or None, label) segments."""
    if position == size:
        return [[]]
    first_segments = [(None, 0, position + 1)]
    first_segments += [
        (n, 1 + k, end)
        for n, (start, end) in enumerate(candidates)
        if start == position
        for k in range(n_kinds)
    ]
    return [
        [first[:2], *rest]
        for first in first_segments
        for rest in enumerate_labellings(candidates, n_kinds, first[2], size)
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir, tmp_path_factory):
    labels_df = read_table(spark, sample_dir, "gold_labels").where("fold = 'train'")
    labelled_df = read_table(spark, sample_dir, "emails").join(labels_df, "mail_id")
    path = str(tmp_path_factory.mktemp("model"))
    docs = read_table(spark, sample_dir, "documents")
    save_span_model(
        spark, train_personal_data_model(docs, labelled_df, max_labelled=600), path
    )
    return load_span_model(spark, path)


@pytest.mark.parametrize("seed", range(25))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    candidates = sorted(
        {(start, start + rng.integers(1, 4)) for start in rng.integers(1, 9, 7)}
    )
    scores = rng.normal(-1, 3, (len(candidates), 2))
    transitions = rng.normal(0, 1, (3, 3))
    transitions[0, 0] = 0
    labellings = enumerate_labellings(candidates, 2, 0, 12)
    counts = []
    for labelling in labellings:
        counts.append(
            (
                segment_counts := np.zeros_like(scores),
                transition_counts := np.zeros((3, 3)),
            )
        )
        for (_, prev_label), (candidate_idx, label) in pairwise(labelling):
            transition_counts[prev_label, label] += 1
            if label:
                segment_counts[candidate_idx, label - 1] = 1
    path_scores = np.array(
        [
            (segment_counts * scores).sum() + (transition_counts * transitions).sum()
            for segment_counts, transition_counts in counts
        ]
    )
    expected = [
        np.average(path_counts, axis=0, weights=np.exp(path_scores))
        for path_counts in zip(*counts)
    ]

    starts, ends = np.array(candidates).T
    segment_counts, transition_counts = Lattice(starts, ends).expectations(
        scores, transitions
    )
    assert np.allclose(segment_counts, expected[0]) and np.allclose(
        transition_counts.ravel()[1:], expected[1].ravel()[1:]
    )
    viable = np.flatnonzero(viable_candidate_mask(scores, transitions))
    best_path = viterbi_decode(
        starts[viable], ends[viable], scores[viable], transitions
    )
    assert [(viable[i], 1 + kind) for i, kind in best_path] == [
        s for s in labellings[path_scores.argmax()] if s[1]
    ]


def test_report_includes_reference_spans_and_rarely_flags_clean_documents(
    spark, sample_dir, sample_texts
):
    rows = personal_data_report(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        spans = reference_scan(sample_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert row.spans.count(":") == 2 * (len(serialized_spans) + row.n_learned)
    clean_rows = [
        row for row in rows if not re.search("[@0-9]", sample_texts[row.doc_id])
    ]
    assert sum(row.spans != "" for row in clean_rows) <= 0.01 * len(clean_rows)


def test_precision_and_recall_on_held_out_emails(sample_archive, model):
    emails = sample_archive.labelled("test")
    predicted_spans = {
        (n, *span)
        for n, spans in enumerate(
            model.find(pa.array([email.text for email, _ in emails]))
        )
        for span in spans
    }
    gold_spans = {
        (n, label.lower(), start, end)
        for n, (_, spans) in enumerate(emails)
        for start, end, label in spans
    }
    gold_spans |= {
        (n, *span)
        for n, (email, _) in enumerate(emails)
        for span in reference_scan(email.text)
    }
    for kind, min_precision, min_recall in [
        ("email", 0.95, 0.8),
        ("person", 0.85, 0.7),
        ("phone", 0.75, 0.7),
    ]:
        predicted, gold = (
            {span for span in spans if span[1] == kind}
            for spans in (predicted_spans, gold_spans)
        )
        assert len(predicted & gold) >= max(
            min_precision * len(predicted), min_recall * len(gold)
        ), (kind, len(predicted), len(gold))


def test_model_detects_spans_missed_by_patterns(spark, model):
    text = "😀\nX-From: Vranira Stolbeck\n\nCall 202-555-0101 or write to vs@mail.example today"
    [row] = find_personal_data(documents(spark, [(1, text)]), model).collect()
    assert [
        (span.kind, text[span.start_char : span.end_char], span.by_pattern)
        for span in row.spans
    ] == [
        ("email", "vs@mail.example", True),
        ("phone", "202-555-0101", False),
        ("person", "Vranira Stolbeck", False),
    ]


def test_predictions_are_independent_of_batching(sample_archive, model):
    texts = [email.text[100:400] for email, _ in sample_archive.labelled("test")] + [
        "",
        "Ann",
        "+",
        "1",
    ]
    assert model.find(pa.array(texts)) == [
        model.find(pa.array([text]))[0] for text in texts
    ]


def test_detects_and_masks_all_pattern_matches_in_edge_case_rows(spark, model):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.choice([3, 12, 400]))))
        for i in range(600)
    ]
    rows += [
        *edge_case_rows(),
        (600, "a@b.c_d@e.f"),
        (601, "Dear Ann, " * 9_000 + "ann@x.org"),
    ]
    docs = documents(spark, rows)
    detected_df = find_personal_data(docs, model)
    assert "Exchange" not in get_executed_plan(detected_df)
    spans = [row.spans for row in detected_df.collect()]
    assert [
        [span[:3] for span in doc_spans if span.by_pattern] for doc_spans in spans
    ] == [reference_scan(t) for _, t in rows]
    assert {
        span.kind for doc_spans in spans for span in doc_spans if span.by_pattern
    } == set(REFERENCE_DETECTORS)

    masked_df = mask_personal_data(docs.withColumnRenamed("score", "spans"), model)
    expected = Counter()
    for (doc_id, text), doc_spans in zip(rows, spans):
        masked_positions = {
            pos for span in doc_spans for pos in range(span.start_char, span.end_char)
        }
        expected[
            doc_id,
            text
            and "".join(
                "█" if pos in masked_positions else c for pos, c in enumerate(text)
            ),
            "extra",
        ] += 1
    assert collect_multiset(masked_df, "doc_id", "text", "spans") == expected


def test_scans_long_character_runs_in_linear_time(spark):
    texts = [f"{'z' * 10**6} a@b.c", f"{'7' * 10**6} 1.2.3.4", f"{'0' * 10**5}1.2.3.4"]
    results = find_personal_data(
        documents(spark, list(enumerate(texts))), SpanModel.untrained(KINDS)
    ).collect()
    assert [[span.kind for span in row.spans] for row in results] == [
        ["email"],
        ["ip"],
        ["ip"],
    ]


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_model_trained_without_examples_predicts_no_spans(spark, rows):
    docs = documents(spark, rows)
    detected_df = find_personal_data(docs, train_personal_data_model(docs))
    assert [row.spans for row in detected_df.collect()] == [[]] * len(rows)
